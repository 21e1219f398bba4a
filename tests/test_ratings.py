"""Test the iterative algorithms against direct reference calculations."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import board, create_df, match
from tests.compare import assert_rows_equal, get_executed_plan, sorted_rows
from tests.messy import MessyLeagueGenerator
from touchline.operators import equations, history, managers, ratings
from touchline.operators.components import connected_components
from touchline.operators.equations import solve
from touchline.session import changed_settings
from touchline.sources import storage
from touchline.sources.tables import Tables


def table(columns: list[str], records: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(columns, record)) for record in records])


def elo_by_hand(results: list[tuple]) -> list[tuple]:
    rating = defaultdict(lambda: 1500.0)
    peak_rating = defaultdict(lambda: 1500.0)
    match_counts = Counter()

    def get_matchweek_key(result):
        return result[1], result[3]

    for _, week_results in groupby(
        sorted(results, key=get_matchweek_key), key=get_matchweek_key
    ):
        rating_deltas = Counter()
        for (
            league,
            season,
            _,
            _,
            home,
            visitor,
            home_goals,
            visitor_goals,
        ) in week_results:
            home, visitor = (
                (league, team.removeprefix(f"{league}_{season}_"))
                for team in (home, visitor)
            )
            home_score = (np.sign(home_goals - visitor_goals) + 1) / 2
            for club, opponent, score in (
                (home, visitor, home_score),
                (visitor, home, 1 - home_score),
            ):
                rating_deltas[club] += 20 * (
                    score - 1 / (1 + 10 ** ((rating[opponent] - rating[club]) / 400))
                )
                match_counts[club] += 1
        for club, delta in rating_deltas.items():
            rating[club] += delta
            peak_rating[club] = max(peak_rating[club], rating[club])
    return [
        (*club, match_counts[club], rating[club], peak_rating[club])
        for club in match_counts
    ]


def colley_by_hand(results: list[tuple]) -> list[tuple]:
    teams = sorted({(*result[:3], team) for result in results for team in result[4:6]})
    adjacency = np.zeros((len(teams), len(teams)))
    rhs = np.ones(len(teams))
    for *division_key, _, home, visitor, home_goals, visitor_goals in results:
        pair = [teams.index((*division_key, team)) for team in (home, visitor)]
        adjacency[pair, pair[::-1]] += 1
        rhs[pair] += np.sign(home_goals - visitor_goals) * np.array([0.5, -0.5])
    match_counts = adjacency.sum(axis=1)
    rating = np.linalg.solve(np.diag(2 + match_counts) - adjacency, rhs)
    avg_opponent_rating = adjacency @ rating / match_counts
    return [
        (*team, int(match_counts[n]), rating[n], avg_opponent_rating[n])
        for n, team in enumerate(teams)
    ]


def make_linked_division_matches() -> list[dict]:
    rng = Random(6)
    # Each tuple is (league, division, clubs, matches per week). Clubs A and K each link two divisions.
    divisions = [
        ("Huge", 1, "ABCDEFGH", 9),
        ("Huge", 2, "AIJ", 2),
        ("Huge", 3, "XYZ", 2),
    ]
    divisions += [
        ("Large", 1, "KLM", 2),
        ("Large", 2, "KNO", 2),
        ("Large", 3, "XYZ", 2),
        ("Small", 1, "AB", 1),
    ]
    return [
        match(
            *rng.sample(clubs, 2),
            week,
            (rng.randrange(3), 1),
            league_id=league,
            **division_fields,
        )
        for league, division, clubs, matches_per_week in divisions
        for season, week in ((1, 0), (1, 10), (10, 2), (2, 9))
        for division_fields in [{"season_nb": season, "division": division}]
        * matches_per_week
    ]


@pytest.mark.parametrize(
    "rate, by_hand",
    [(ratings.elo, elo_by_hand), (ratings.schedule_adjusted, colley_by_hand)],
)
class TestTeamRatings:
    def check(self, games_df, rating_fn, reference_fn):
        results = history.get_final_results(games_df)
        ratings_df = rating_fn(results)
        assert_rows_equal(
            ratings_df, table(ratings_df.columns, reference_fn(sorted_rows(results)))
        )

    def test_on_messy_games(self, spark, rate, by_hand):
        self.check(
            create_df(spark, "games", MessyLeagueGenerator(5).tables()["games"]),
            rate,
            by_hand,
        )

    def test_on_sample_games(self, spark, samples, rate, by_hand):
        self.check(Tables(spark, str(samples / "sf0.001"))["games"], rate, by_hand)

    def test_on_divisions_linked_by_shared_club_names(self, spark, rate, by_hand):
        self.check(
            create_df(spark, "games", make_linked_division_matches()), rate, by_hand
        )


def test_elo_matches_reference_with_weeks_split_across_tasks_and_uneven_leagues(
    spark, monkeypatch
):
    monkeypatch.setattr(ratings, "TASK_MATCHES", 1)
    results = history.get_final_results(
        create_df(spark, "games", make_linked_division_matches())
    )
    ratings_df = ratings.elo(results, stretch_matches=7)
    assert_rows_equal(
        ratings_df, table(ratings_df.columns, elo_by_hand(sorted_rows(results)))
    )


def test_elo_cleans_up_intermediate_tables(spark, monkeypatch):
    def list_intermediate_tables() -> set[str]:
        return set(
            storage.list_names(spark, storage.get_shared_root(spark), "intermediate-*")
        )

    monkeypatch.setattr(ratings, "STEPS_KEPT", 2)
    results = history.get_final_results(
        create_df(
            spark,
            "games",
            [match("A", club, week, (1, 0)) for week, club in enumerate("BCDEF")],
        )
    )
    existing_tables = list_intermediate_tables()
    ratings_df = ratings.elo(results, stretch_matches=1)
    assert_rows_equal(
        ratings_df, table(ratings_df.columns, elo_by_hand(sorted_rows(results)))
    )
    # Only one row for each of the six clubs remains on disk.
    assert (
        spark.read.parquet(
            *[
                f"{storage.get_shared_root(spark)}/{name}"
                for name in list_intermediate_tables() - existing_tables
            ]
        ).count()
        == 6
    )


def test_only_multi_block_divisions_use_iterative_solver(spark, monkeypatch):
    system_sizes = []

    def solve_spy(constants, terms, tolerance):
        system_sizes.append(constants.count())
        return solve(constants, terms, tolerance)

    monkeypatch.setattr(equations, "solve", solve_spy)
    monkeypatch.setattr(equations, "TASK_TERMS", 10)
    games = [
        match(home, visitor, 1, (2, 1))
        for home, visitor in ("AB", "BC", "CD", "DE", "EA", "AC", "FA")
    ]
    games += [
        match(home, visitor, 1, (n % 3, 1), division=n)
        for n in range(2, 9)
        for home, visitor in ("XY", "YZ")[n % 2 :]
    ]
    results = history.get_final_results(create_df(spark, "games", games))
    ratings_df = ratings.schedule_adjusted(results, block_teams=3)
    assert_rows_equal(
        ratings_df, table(ratings_df.columns, colley_by_hand(sorted_rows(results)))
    )
    assert system_sizes == [6]


def test_schedule_adjusted_ratings_without_matches(spark):
    assert (
        sorted_rows(
            ratings.schedule_adjusted(
                history.get_final_results(create_df(spark, "games", []))
            )
        )
        == []
    )


def test_elo_without_matches(spark):
    assert (
        sorted_rows(
            ratings.elo(history.get_final_results(create_df(spark, "games", [])))
        )
        == []
    )


def test_win_pagerank_matches_direct_solution(spark):
    rng = Random(7)
    names = [f"M{i}" for i in range(30)]
    matches = [(*rng.sample(names[:24], 2), rng.randrange(3), 1) for _ in range(70)]
    matches += [("M24", "M0", 1, 0), ("M25", "M26", 1, 1)]
    matches += [("M27", "M28", 0, 1), ("M28", "M29", 0, 1), ("M29", "M27", 0, 1)]
    boards = [
        board(n, score=f"{a} - {b}", h_player=home, v_player=away)
        for n, (home, away, a, b) in enumerate(matches)
    ]
    ignored_boards = [board(-1, score="9 - 0", link="link/0"), board(-2, h_player=None)]
    ignored_boards.append(board(-3, h_player="A B", v_player="A_B"))

    win_matrix = np.zeros((30, 30))
    for home, away, home_goals, away_goals in matches:
        if home_goals != away_goals:
            winner, loser = (home, away) if home_goals > away_goals else (away, home)
            win_matrix[names.index(winner), names.index(loser)] += 1
    wins = win_matrix.sum(axis=1)
    losses = win_matrix.sum(axis=0)
    transition_matrix = np.where(losses > 0, win_matrix / np.maximum(losses, 1), 1 / 30)
    pagerank = np.linalg.solve(np.eye(30) - 0.85 * transition_matrix, np.full(30, 0.15))

    ranked_df = managers.compute_win_pagerank(
        create_df(spark, "scoreboards", boards * 2 + ignored_boards)
    )
    assert_rows_equal(
        ranked_df,
        table(
            ranked_df.columns,
            list(zip(names, map(int, wins), map(int, losses), pagerank)),
        ),
    )


def test_solve_without_terms_returns_constants(spark):
    constants = spark.createDataFrame(
        [("a", 2.0), ("b", 0.0)], "node string, constant double"
    )
    terms = spark.createDataFrame([], "node string, source string, weight double")
    assert sorted_rows(solve(constants, terms)) == [("a", 2.0), ("b", 0.0)]


def test_solve_handles_slow_convergence(spark):
    constants = spark.range(30).selectExpr("id AS node", "double(id = 0) AS constant")
    terms = spark.range(30).selectExpr(
        "(id + 1) % 30 AS node", "id AS source", "0.95D AS weight"
    )
    values = [
        value for _, value in sorted_rows(solve(constants, terms, tolerance=0.01))
    ]
    assert values == pytest.approx(
        [0.95**node / (1 - 0.95**30) for node in range(30)], abs=0.01 / (1 - 0.95)
    )


def test_connected_components_handles_long_chains_and_hubs_in_small_batches(spark):
    rng = Random(8)
    ordered = [f"a{i:03d}" for i in range(400)]
    shuffled = rng.sample([f"b{i:03d}" for i in range(400)], 400)
    spokes = [f"c{i:03d}" for i in range(400)]
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *[("c399", spoke) for spoke in spokes],
    ]
    edges += [("🦊", "Ａ"), ("alone", "alone")]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with changed_settings(spark, small_batch_conf):
        labels = dict(
            sorted_rows(
                connected_components(
                    spark.createDataFrame(edges, "a string, b string"), chunk_links=20
                )
            )
        )
    expected = {node: f"{node[0]}000" for node in ordered + shuffled + spokes}
    assert labels == expected | {"🦊": "Ａ", "Ａ": "Ａ", "alone": "alone"}


def test_elo_steps_do_not_broadcast_matches_or_ratings(spark, monkeypatch):
    plans = []

    def materialize_spy(df, **options):
        plans.append(get_executed_plan(df))
        return storage.materialize(df, **options)

    monkeypatch.setattr(ratings, "materialize", materialize_spy)
    ratings.elo(
        history.get_final_results(
            create_df(spark, "games", [match("A", "B", 1), match("B", "A", 2)])
        ),
        stretch_matches=1,
    )
    step_plans = [plan for plan in plans if "FlatMapGroupsInArrow" in plan]
    assert len(step_plans) == 2 and not any("Broadcast" in plan for plan in step_plans)
