"""Tests that approximate results stay within their documented error bounds."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.builders import (
    board,
    capture,
    create_df,
    match,
    match_page_html,
    write_tables,
)
from tests.compare import run_duckdb_query, sorted_rows
from tests.messy import MessyLeagueGenerator
from touchline.operators import sketches
from touchline.plans import estimates


def test_active_manager_estimates_are_within_five_percent(spark, samples):
    exact = run_duckdb_query(
        samples / "sf0.1",
        """
        SELECT period, count(*) // 2, count(DISTINCT replace(player, ' ', '_')), count(DISTINCT league_id)
        FROM (SELECT *, strftime(captured_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM scoreboards),
            unnest([h_player, v_player]) AS people(player), unnest([month, month[:4], 'all']) AS periods(period)
        GROUP BY period
        """,
    )
    estimated = estimates.approx_active_managers(spark, str(samples / "sf0.1"))
    for estimated_row, exact_row in zip(
        sorted_rows(estimated), sorted_rows(exact), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, count / 20)
            for estimate, count in zip(estimated_row[2:], exact_row[2:])
        )


def test_merges_activity_sketches_from_separate_batches(spark):
    first_batch = [
        board(1, h_player="A B", v_player=""),
        board(2, h_player=None, v_player=None, minute=-1),
    ]
    second_batch = [board(3, h_player="A_B", v_player="C", league_id="M")] * 2
    first_sketches, second_sketches = (
        sketches.build_monthly_activity_sketches(
            create_df(spark, "scoreboards", boards)
        )
        for boards in (first_batch, second_batch)
    )
    expected = [
        ("2025", 4, 3, 2),
        ("2025-02", 1, 0, 1),
        ("2025-03", 3, 3, 2),
        ("all", 4, 3, 2),
    ]
    assert (
        sorted_rows(
            sketches.estimate_activity_by_period(first_sketches.union(second_sketches))
        )
        == expected
    )


def test_goal_rate_quantile_rank_error_is_within_one_percent(spark, samples, tmp_path):
    for data_dir in (
        str(samples / "sf0.1"),
        write_tables(tmp_path, **MessyLeagueGenerator(6).tables()),
    ):
        exact = run_duckdb_query(
            data_dir,
            """
            WITH fixtures AS (
                SELECT league_id, season_nb, division, game_season_nb, [h_teamid, v_teamid] AS teams,
                    [max(h_total_goals), max(v_total_goals)] AS scored
                FROM games WHERE h_teamid <> v_teamid GROUP BY ALL
            ), sizes AS (
                SELECT league_id, season_nb, division, last(nb_players ORDER BY request_id) AS size
                FROM league_requests GROUP BY ALL
            )
            SELECT size, avg(goals)
            FROM (SELECT *, unnest(teams) AS team, unnest(scored) AS goals FROM fixtures) NATURAL JOIN sizes
            WHERE size IN (4, 6, 8, 10)
            GROUP BY league_id, season_nb, division, team, size
            """,
        )
        rates_by_size = defaultdict(list)
        for size, rate in sorted_rows(exact):
            rates_by_size[size].append(rate)
        quantiles = sorted_rows(estimates.approx_team_goal_quantiles(spark, data_dir))
        expected = [
            (size, percentile, len(rates_by_size[size]))
            for size in rates_by_size
            for percentile in sketches.PERCENTILES
        ]
        assert [row[:3] for row in quantiles] == expected
        for size, percentile, team_count, value in quantiles:
            assert (
                100 * sum(rate < value for rate in rates_by_size[size])
                <= (percentile + 1) * team_count
            )
            assert (
                100 * sum(rate <= value for rate in rates_by_size[size])
                >= (percentile - 1) * team_count
            )


def assert_heavy_hitters(result_df, exact_counts: dict[str, int], total: int) -> None:
    reported = {
        name: (listings, all_listings)
        for name, listings, all_listings in sorted_rows(result_df)
    }
    assert reported.keys() >= {
        name for name, count in exact_counts.items() if 200 * count >= total
    }
    for name, (listings, all_listings) in reported.items():
        assert 250 * exact_counts[name] >= total == all_listings
        assert 1000 * abs(listings - exact_counts[name]) <= total


def test_frequent_scorers_on_sample_data(spark, samples):
    exact_query = "SELECT name, count(DISTINCT (board_id, pos)) FROM scorers WHERE name <> '' GROUP BY name"
    exact_counts = dict(sorted_rows(run_duckdb_query(samples / "sf0.1", exact_query)))
    assert_heavy_hitters(
        estimates.approx_frequent_scorers(spark, str(samples / "sf0.1")),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = (
        "CASE WHEN id < 100000 THEN 'Hot' WHEN id < 101500 THEN 'Juste assez é' WHEN id < 102699 THEN 'Too few'"
        " WHEN id < 300000 THEN string(id) WHEN id % 2 = 0 THEN '' END AS name"
    )
    scorers_df = spark.range(310_000).selectExpr(
        "id AS board_id", "0 AS pos", name_expr
    )
    duplicates_df = scorers_df.filter("name = 'Too few'")
    exact_counts = {"Hot": 100_000, "Juste assez é": 1_500, "Too few": 1_199}
    assert_heavy_hitters(
        sketches.estimate_frequent_names(scorers_df.union(duplicates_df)),
        exact_counts,
        300_000,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(60_000).selectExpr(
        "concat('L_1_1_', id) AS match_id", "id < 30000 AS stored"
    )
    probed_df = sketches.probe_id_bloom_filter(
        ids_df, sketches.build_id_bloom_filter(ids_df.filter("stored"))
    )
    positive_rates = dict(
        sorted_rows(
            probed_df.groupBy("stored").agg(F.avg(F.col("maybe_stored").cast("int")))
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.005


def test_screens_later_batches_using_only_saved_bloom_filter(spark, tmp_path):
    captures = [
        capture(1, match_page_html()),
        capture(2, match_page_html("New")),
        capture(3, None),
    ]
    data_dir = write_tables(
        tmp_path / "data", games=[match("Home", "Away")], match_pages=captures * 2
    )
    later_batch_dir = write_tables(tmp_path / "later", match_pages=captures)
    filter_dir = str(tmp_path / "summary")
    expected = [(1, "L_1_1_Home_Away", True), (2, "L_1_1_New_Away", False)]
    assert (
        sorted_rows(estimates.approx_already_stored(spark, data_dir, filter_dir))
        == expected
    )
    assert (
        sorted_rows(estimates.screen_captures(spark, later_batch_dir, filter_dir))
        == expected
    )
