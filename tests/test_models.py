"""Test that models beat their baselines on held-out rows without target leakage."""

import numpy as np
import pytest

from tests.builders import (
    RULES,
    board,
    league_request,
    match,
    read_arrow_table,
    write_tables,
)
from tests.compare import assert_rows_equal, run_duckdb_query, sorted_rows
from tests.messy import MessyLeagueGenerator
from touchline.definitions import prepend_view_ctes
from touchline.domain import BUDGETED_BONUSES, DIVISION_KEY, FIXTURE_KEY, TEAM_KEY
from touchline.models.examples import OUTCOME_COLUMNS
from touchline.models.styles import STYLE_FEATURES
from touchline.plans import predictions

IS_TEST_WEEK_SQL = "game_season_nb = max(game_season_nb) OVER (PARTITION BY league_id, season_nb, division) AS is_test"
BONUS_PLAYED_SQL = f"greatest({', '.join(BUDGETED_BONUSES)}) > 0"


def join_ground_truth(predictions_df, data_dir, sql: str, keys: list[str]):
    """Return the test rows joined to their predictions, and the training rows.

    Asserts that the predictions match the test rows one-to-one.
    """
    ground_truth = run_duckdb_query(data_dir, prepend_view_ctes(sql)).to_pandas()
    test_pdf = ground_truth[ground_truth.is_test].merge(
        predictions_df.toPandas(), on=keys, how="outer", validate="one_to_one"
    )
    assert not test_pdf.isna().any(axis=None)
    return test_pdf, ground_truth[~ground_truth.is_test]


def assert_reported_metrics(
    out_dir, model_metric: float, baseline_metric: float
) -> None:
    assert sorted_rows(
        read_arrow_table(out_dir, "model_report"), "model", "baseline"
    ) == [pytest.approx((model_metric, baseline_metric))]


def test_outcome_model_beats_class_prior_baseline(spark, samples, tmp_path):
    result = predictions.match_outcome_model(
        spark, str(samples / "sf0.1"), str(tmp_path)
    )
    sql = f"""SELECT * RENAME (team_id AS h_teamid, opponent_id AS v_teamid), {IS_TEST_WEEK_SQL},
        1 - sign(goals_for - goals_against) AS outcome FROM result_sides WHERE side = 'home'"""
    test_pdf, train_pdf = join_ground_truth(result, samples / "sf0.1", sql, FIXTURE_KEY)
    probabilities = test_pdf[OUTCOME_COLUMNS].to_numpy()
    assert probabilities.min() > 0 and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-9
    )
    log_loss = -np.log(probabilities[np.arange(len(test_pdf)), test_pdf.outcome]).mean()
    baseline = -np.log(
        test_pdf.outcome.map(train_pdf.outcome.value_counts(normalize=True))
    ).mean()
    assert log_loss < 0.96 * baseline
    assert_reported_metrics(tmp_path, log_loss, baseline)


def test_goals_model_beats_training_mean_baseline(spark, samples, tmp_path):
    result = predictions.expected_goals_model(
        spark, str(samples / "sf0.1"), str(tmp_path)
    )
    sql = f"SELECT match_id, side, team_id, goals_for AS goals, {IS_TEST_WEEK_SQL} FROM clean_sides"
    test_pdf, train_pdf = join_ground_truth(
        result, samples / "sf0.1", sql, ["match_id", "side", "team_id", "goals"]
    )
    mse, baseline = (
        ((test_pdf.goals - prediction) ** 2).mean()
        for prediction in (test_pdf.expected_goals, train_pdf.goals.mean())
    )
    assert test_pdf.expected_goals.min() >= 0 and mse < 0.9 * baseline
    assert_reported_metrics(tmp_path, mse, baseline)


def test_bonus_play_model_beats_base_rate_baseline(spark, samples, tmp_path):
    result = predictions.bonus_play_model(spark, str(samples / "sf0.1"), str(tmp_path))
    sql = f"""SELECT match_id, side, team_id, {BONUS_PLAYED_SQL} AS played,
        season_nb = max(season_nb) OVER (PARTITION BY league_id) AS is_test
        FROM clean_sides NATURAL JOIN division_sizes"""
    test_pdf, train_pdf = join_ground_truth(
        result, samples / "sf0.1", sql, ["match_id", "side", "team_id", "played"]
    )
    log_loss, baseline = (
        -np.log(np.where(test_pdf.played, probability, 1 - probability)).mean()
        for probability in (test_pdf.probability, train_pdf.played.mean())
    )
    assert log_loss < 0.94 * baseline
    assert_reported_metrics(tmp_path, log_loss, baseline)


def test_held_out_goals_do_not_leak_into_predictions(spark, tmp_path):
    tables = MessyLeagueGenerator(7).tables()
    for job, key_columns in (
        (predictions.match_outcome_model, FIXTURE_KEY),
        (predictions.expected_goals_model, ["match_id"]),
    ):
        before = (
            job(spark, write_tables(tmp_path / job.__name__ / "before", **tables))
            .drop("goals")
            .toArrow()
        )
        held_out_keys = set(sorted_rows(before, *key_columns))
        games = [
            (
                game | {"h_total_goals": 9, "h_real_goals": 9}
                if tuple(map(game.get, key_columns)) in held_out_keys
                else game
            )
            for game in tables["games"]
        ]
        after = job(
            spark,
            write_tables(
                tmp_path / job.__name__ / "after", **tables | {"games": games}
            ),
        )
        assert held_out_keys and games != tables["games"]
        assert_rows_equal(after.drop("goals"), before)


def test_bonus_play_model_uses_only_earlier_weeks(spark, tmp_path):
    def predict(name: str, overrides_from_week_3: dict):
        history = [
            match("A", f"T{week}", week, season_nb=season, h_valise=week % 2)
            | (overrides_from_week_3 if (season, week) > (2, 2) else {})
            for season in (1, 2)
            for week in range(1, 6)
        ]
        requests = [league_request(season, 6, season_nb=season) for season in (1, 2)]
        data_dir = write_tables(
            tmp_path / name,
            history=history,
            league_requests=requests,
            bonus_rules=RULES,
        )
        return (
            predictions.bonus_play_model(spark, data_dir)
            .where("match_id <= 'L_2_1_A_T3'")
            .drop("played")
            .toArrow()
        )

    before = predict("before", {})
    after = predict("after", {"h_valise": 0, "v_miroir": 1, "h_total_goals": 5})
    assert before.num_rows == 6
    assert_rows_equal(after, before)


def test_models_handle_empty_training_set(spark, tmp_path):
    requests = [league_request(1, 4)]
    data_dir = write_tables(
        tmp_path, history=[match("A", "B")], league_requests=requests, bonus_rules=RULES
    )
    assert sorted_rows(
        predictions.match_outcome_model(spark, data_dir), *OUTCOME_COLUMNS
    ) == [pytest.approx((1 / 3,) * 3)]
    assert (
        sorted_rows(predictions.bonus_play_model(spark, data_dir), "probability")
        == [pytest.approx((0.5,))] * 2
    )
    assert all(
        goals >= 0
        for (goals,) in sorted_rows(
            predictions.expected_goals_model(spark, data_dir), "expected_goals"
        )
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_style_features_match_sql_and_clusters_are_compact(
    spark, samples, tmp_path, size
):
    teams = predictions.bonus_style_clusters(
        spark, str(samples / size), str(tmp_path)
    ).toArrow()
    sql = f"""
        SELECT {", ".join(TEAM_KEY)}, avg(played::INT) AS play_rate,
            avg(late::INT) FILTER (played) AS late_share, avg((side = 'home')::INT) FILTER (played) AS home_share
        FROM (
            SELECT *, {BONUS_PLAYED_SQL} AS played,
                game_season_nb > avg(game_season_nb) OVER (PARTITION BY {", ".join(TEAM_KEY)}) AS late
            FROM clean_sides
        )
        GROUP BY ALL HAVING count(*) >= 6 AND bool_or(played)"""
    assert_rows_equal(
        teams.drop_columns("cluster"),
        run_duckdb_query(samples / size, prepend_view_ctes(sql)),
    )

    features = teams.select(STYLE_FEATURES).to_pandas().to_numpy()
    labels = teams["cluster"].to_numpy()
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )
    saved_centroids = np.array(sorted_rows(read_arrow_table(tmp_path, "style_centres")))
    assert np.allclose(saved_centroids[:, 1:4], centroids) and list(
        saved_centroids[:, 4]
    ) == list(np.bincount(labels))


def test_single_style_yields_one_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        history=[match("A", f"T{week}", week, h_zahia=1) for week in range(1, 7)],
    )
    assert sorted_rows(
        predictions.bonus_style_clusters(spark, data_dir).drop(*DIVISION_KEY)
    ) == [("L_1_A", 1.0, 0.5, 1.0, 0)]


def test_recommendations_come_from_peers_and_exclude_own_squad(spark, tmp_path):
    squads = {
        ("Ab", 1, "L"): "Old Star Both",
        ("Ab", 2, "L"): "Both",
        ("Cd", 2, "L"): "Star",
        ("Ef", 1, "M"): "Far",
    }
    boards = [
        board(n, team, None, season_nb=season, league_id=league)
        for n, (team, season, league) in enumerate(squads)
    ]
    scorers = [
        {"board_id": n, "pos": pos, "team": "home", "name": name}
        for n, names in enumerate(squads.values())
        for pos, name in enumerate([*names.split(), "", None])
    ]
    recommendations = predictions.scorer_recommendations(
        spark, write_tables(tmp_path, scoreboards=boards, scorers=scorers * 2)
    )
    expected = [(1, "Star", 2 / 5), (2, "Old", 1 / 4)]
    assert (
        sorted_rows(
            recommendations.where("team_id = 'L_2_Ab'"), "rank", "name", "score"
        )
        == expected
    )
    assert recommendations.where("team_id = 'M_1_Ef' OR name = 'Far'").isEmpty()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, samples):
    ((team_count, hit_rate, popularity_hit_rate),) = sorted_rows(
        predictions.scorer_recommendation_quality(spark, str(samples / "sf0.1"))
    )
    assert team_count > 1000 and hit_rate > 1.5 * popularity_hit_rate > 0


def test_team_without_goals_gets_recommendations(spark, tmp_path):
    boards = [board(1, "Scoring", "Goalless"), board(2, "Far", "Away", league_id="M")]
    scorer = {"board_id": 1, "pos": 0, "team": "home", "name": "Striker"}
    recommendations = predictions.scorer_recommendations(
        spark, write_tables(tmp_path, scoreboards=boards, scorers=[scorer])
    )
    assert sorted_rows(recommendations, "team_id", "name", "reason") == [
        ("L_1_Goalless", "Striker", "league")
    ]
