"""Test season outlook jobs against hand-computed results and brute-force reference calculations."""

from itertools import permutations, product

import numpy as np
from pytest import approx

from tests.builders import (
    RULES,
    league_request,
    fixture_entry,
    match,
    read_arrow_table,
    write_tables,
)
from tests.compare import get_executed_plan, sorted_rows
from touchline.models import forecast
from touchline.plans.budget import return_match_threats
from touchline.plans.maintenance import repair_match_weeks
from touchline.plans.standings import season_forecast, title_race


def get_title_statuses(spark, data_dir, games: list[dict]) -> list[tuple]:
    data_dir = write_tables(data_dir, games=games, fixture_list=[])
    return [
        row[1:]
        for row in sorted_rows(
            title_race(spark, data_dir), "team_id", "points", "matches_left", "status"
        )
    ]


def test_duplicate_match_with_wrong_week_counts_once(spark, tmp_path):
    wins = [
        match("A", opponent, week, (1, 0)) for week, opponent in enumerate("BCD", 1)
    ]
    draws = [match(*pair, week) for week, pair in enumerate(["CD", "BD", "BC"], 1)]
    games = [*wins, *draws, match("A", "B", 0, (1, 0)), match("A", "C", 2, (0, 0))]
    assert get_title_statuses(spark, tmp_path, games) == [
        (9, 3, "contender"),
        *[(2, 3, "contender")] * 3,
    ]


def test_finished_season_breaks_points_ties_by_goals(spark, tmp_path):
    def get_season_statuses(
        name: str, scores: dict[str, tuple], unplayed: str = ""
    ) -> list[str]:
        pairs = ["".join(pair) for pair in permutations("ABCD", 2)]
        games = [
            match(*pair, goals=scores.get(pair, (0, 0)))
            for pair in pairs
            if pair != unplayed
        ]
        return [
            status for *_, status in get_title_statuses(spark, tmp_path / name, games)
        ]

    assert get_season_statuses("difference", {"AC": (1, 0), "BC": (2, 0)}) == [
        "out",
        "champion",
        "out",
        "out",
    ]
    assert get_season_statuses("goals", {"AC": (2, 1), "BC": (1, 0)}) == [
        "champion",
        "out",
        "out",
        "out",
    ]
    assert get_season_statuses("level", {"AC": (1, 0), "BC": (1, 0)}) == [
        "champion",
        "champion",
        "out",
        "out",
    ]
    assert get_season_statuses("open", {"AC": (9, 0)}, unplayed="BC") == [
        "contender",
        "contender",
        "out",
        "out",
    ]


def test_threats_deduplicate_cards_across_versions_and_skip_past_seasons(
    spark, tmp_path
):
    current_season = {"season_nb": 2}
    history = [
        match("Past", "Season"),
        match("A", "B", **current_season),
        *[match("A", "B", goals=(0, 1), v_miroir=1, **current_season)] * 2,
        match("C", "D", **current_season),
        match("D", "C", **current_season),
        match("E", "FC_Nantes", h_zahia=1, **current_season),
        match("E", "FC_Nancy", 2, **current_season),
    ]
    requests = [league_request(1, 6), league_request(2, 6, **current_season)]
    data_dir = write_tables(
        tmp_path, history=history, league_requests=requests, bonus_rules=RULES
    )
    threats = [row[3:] for row in sorted_rows(return_match_threats(spark, data_dir))]
    assert threats[:2] == [
        ("L_2_A", "L_2_B", "visitor", 0, 6, False),
        ("L_2_B", "L_2_A", "home", 1, 7, False),
    ]
    assert [row[-1] for row in threats[2:]] == [True] * 4


def test_forecast_approximates_exhaustive_enumeration(spark, tmp_path):
    scores = {
        "AB": (1, 0),
        "AC": (2, 0),
        "AD": (1, 0),
        "BA": (0, 0),
        "BD": (1, 0),
        "DC": (0, 1),
        "CB": (1, 1),
    }
    outcome_probs = {(3, 0): 4 / 7, (1, 1): 2 / 7, (0, 3): 1 / 7}
    current_points = np.array([10, 5, 4, 0])
    remaining_matches = [
        pair
        for pair in permutations(range(4), 2)
        if "ABCD"[pair[0]] + "ABCD"[pair[1]] not in scores
    ]
    expected = np.zeros((3, 4))
    for scenario in product(outcome_probs, repeat=len(remaining_matches)):
        final_points = current_points + np.bincount(
            np.ravel(remaining_matches), np.ravel(scenario)
        )
        is_first = final_points == final_points.max()
        is_last = final_points == final_points.min()
        expected += np.prod(
            [outcome_probs[outcome] for outcome in scenario]
        ) * np.array([final_points, is_first / is_first.sum(), is_last / is_last.sum()])

    games = [match(*pair, goals=goals) for pair, goals in scores.items()]
    unstarted_division = [fixture_entry(1, "X", "Y", division=2)]
    original_dir = write_tables(
        tmp_path / "once", games=games, fixture_list=unstarted_division
    )
    duplicated_dir = write_tables(
        tmp_path / "again", games=[*games[::-1], match("A", "B", 9)], fixture_list=[]
    )
    result = season_forecast(spark, original_dir)
    rows = sorted_rows(result)
    points, mean_points, *rank_probs = np.array([row[4:] for row in rows]).T
    assert (
        (points == current_points).all()
        and mean_points == approx(expected[0])
        and np.sum(rank_probs, axis=1) == approx([1, 1])
    )
    assert (
        rank_probs == approx(expected[1:], abs=0.03)
        and not np.array(rank_probs)[expected[1:] == 0].any()
    )
    assert sorted_rows(season_forecast(spark, duplicated_dir)) == rows
    assert "Python" not in get_executed_plan(
        result
    ) and "collect_list" not in get_executed_plan(result)


def test_small_divisions_skip_trial_shuffle_with_same_probabilities(
    spark, tmp_path, monkeypatch
):
    # Team A in division 1 has no matches left but can still win. Division 2 fills all forecast.SEATS team slots.
    games = [match(*pair, goals=(1, 0)) for pair in ("AB", "BA", "AC", "CA")]
    games += [
        match(f"T{n}", f"T{n + 1}", goals=(n % 3, 1), division=2) for n in range(11)
    ]
    data_dir = write_tables(tmp_path, games=games, fixture_list=[])
    unshuffled_df = season_forecast(spark, data_dir, trials=256)
    assert "hashpartitioning(season#" not in get_executed_plan(unshuffled_df)
    monkeypatch.setattr(forecast, "SEATS", 2)
    shuffled_df = season_forecast(spark, data_dir, trials=256)
    assert "hashpartitioning(season#" in get_executed_plan(shuffled_df)
    assert sorted_rows(unshuffled_df) == sorted_rows(shuffled_df)


def simulate_season_reference(
    scores: dict[tuple[int, int], tuple[int, int]], num_teams: int, trials: int
) -> np.ndarray:
    """Estimate each team's probability of finishing first and last by simulating every remaining match per trial."""
    points_by_outcome = np.array([(3, 0), (1, 1), (0, 3)], np.int16)
    outcomes = {
        pair: 1 - np.sign(home - visitor) for pair, (home, visitor) in scores.items()
    }
    thresholds = np.cumsum(np.bincount(list(outcomes.values()), minlength=3))[:2] / len(
        outcomes
    )
    rng, rank_counts, (home_teams, visitor_teams) = (
        np.random.default_rng(1),
        np.zeros((2, num_teams)),
        np.array(list(outcomes)).T,
    )
    for _ in range(trials):
        uniform_samples = rng.random((num_teams, num_teams), np.float32)
        outcome_matrix = (uniform_samples >= thresholds[0]).astype(np.int8) + (
            uniform_samples >= thresholds[1]
        )
        outcome_matrix[home_teams, visitor_teams] = list(outcomes.values())
        home_points, away_points = (
            points_by_outcome[:, side].take(outcome_matrix) for side in (0, 1)
        )
        final_points = (
            home_points.sum(axis=1)
            + away_points.sum(axis=0)
            - np.diag(home_points)
            - np.diag(away_points)
        )
        rank_counts += [
            (final_points == extreme) / (final_points == extreme).sum()
            for extreme in (final_points.max(), final_points.min())
        ]
    return rank_counts / trials


def test_sampled_point_totals_agree_with_per_match_simulation(spark, tmp_path):
    # Teams 0 and 1 lead; 2 and 3 trail. Only team 4 has few enough matches left for them to be sampled individually.
    num_teams = 150
    win = (1, 0)
    draw = (0, 0)
    loss = (0, 1)
    scores_by_team = {
        0: [win] * 36,
        1: [win] * 30,
        2: [loss] * 40,
        3: [loss] * 36,
        4: [win] * 90 + [draw] * 35 + [loss] * 20,
    }
    scores = {
        (team, num_teams - 1 - n): score
        for team, team_scores in scores_by_team.items()
        for n, score in enumerate(team_scores)
    }
    games = [
        match(f"T{home:03}", f"T{visitor:03}", goals=score)
        for (home, visitor), score in scores.items()
    ]
    data_dir = write_tables(tmp_path, games=games, fixture_list=[])
    rows = sorted_rows(season_forecast(spark, data_dir), "team_id", "p_first", "p_last")
    rank_probs = np.array([row[1:] for row in rows]).T
    expected = simulate_season_reference(scores, num_teams, trials=6_000)
    assert min(*expected[0, [0, 1, 4]], *expected[1, [2, 3]]) > 0.05
    assert rank_probs == approx(expected, abs=0.03) and rank_probs.sum(
        axis=1
    ) == approx([1, 1])


def test_forecast_scales_to_a_billion_remaining_matches(spark, tmp_path):
    games = [match(f"H{i}", f"V{i}", goals=(i % 3, 1)) for i in range(16_000)]
    forecast_df = season_forecast(
        spark, write_tables(tmp_path, games=games, fixture_list=[]), trials=32
    )
    assert sorted_rows(
        forecast_df.selectExpr("count(*)", "sum(p_first)", "sum(p_last)")
    ) == [(32_000, approx(1), approx(1))]


def test_title_race_and_forecast_use_same_teams_regardless_of_requested_size(
    spark, tmp_path
):
    wins = [("A", opponent, (1, 0)) for opponent in "BCD"] + [
        (opponent, "A", (0, 1)) for opponent in "BCD"
    ]
    games = [
        match(home, visitor, goals=goals, division=division)
        for home, visitor, goals in wins
        for division in (1, 2)
    ]
    # Division 1 was requested with four teams but has six. Division 2 has four and was never requested.
    tables = {
        "games": games,
        "fixture_list": [fixture_entry(1, "E", "F")],
        "league_requests": [league_request(1, 4)],
    }
    data_dir = write_tables(tmp_path, **tables)
    race_rows = sorted_rows(
        title_race(spark, data_dir), "division", "team_id", "matches_left", "status"
    )
    forecast_rows = sorted_rows(
        season_forecast(spark, data_dir), "division", "team_id", "p_first"
    )
    assert [row[2:] for row in race_rows[:6]] == [
        (matches_left, "contender") for matches_left in (4, 8, 8, 8, 10, 10)
    ]
    assert [row[2:] for row in race_rows[6:]] == [(0, "champion"), *[(4, "out")] * 3]
    assert [row[:2] for row in forecast_rows] == [row[:2] for row in race_rows] and [
        row[2] for row in forecast_rows[6:]
    ] == [1, 0, 0, 0]


def test_forecast_includes_scheduled_teams_and_excludes_finished_divisions(
    spark, tmp_path
):
    games = [match("A", "B"), match("A", "B", division=2), match("B", "A", division=2)]
    data_dir = write_tables(
        tmp_path, games=games, fixture_list=[fixture_entry(1, "A", "Not yet")]
    )
    assert [row[2:] for row in sorted_rows(season_forecast(spark, data_dir))] == [
        (1, f"L_1_{team}", points, 4, approx(1 / 3), approx(1 / 3))
        for team, points in (("A", 1), ("B", 1), ("Not_yet", 0))
    ]


def test_week_repair_uses_latest_fixture_entry_and_is_idempotent(spark, tmp_path):
    games = [match("A_a", "B", week) for week in (0, 0, 3, 7)] + [
        match("B", "A_a", 9),
        match("C", "C", 2),
    ]
    entries = [
        fixture_entry(1, "A a", "B", 1),
        fixture_entry(2, "A_a", "B", 3),
        fixture_entry(3, "B", None, 4),
        fixture_entry(4, "C", "C", 5),
    ]
    data_dir = write_tables(tmp_path / "data", games=games, fixture_list=entries)
    out_dir = tmp_path / "out"
    assert [
        row[3:]
        for row in sorted_rows(repair_match_weeks(spark, data_dir, str(out_dir)))
    ] == [
        (2, "L_1_C", "L_1_C", 1, 0, (), False),
        (3, "L_1_A_a", "L_1_B", 4, 3, (0, 7), True),
        (9, "L_1_B", "L_1_A_a", 1, 0, (), False),
    ]
    assert (
        read_arrow_table(out_dir, "games").column_names
        == read_arrow_table(data_dir, "games").column_names
    )
    assert (
        sorted_rows(
            repair_match_weeks(spark, write_tables(out_dir, fixture_list=entries)),
            "moved_rows",
        )
        == [(0,)] * 3
    )
