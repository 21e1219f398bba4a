"""Per-division jobs keep the number of rows per task bounded regardless of history size."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import RULES, league_request, match, write_tables
from tests.compare import assert_matches_sql_definition, get_executed_plan
from touchline.catalog import JOBS
from touchline.operators import skew
from touchline.plans import inputs, maintenance, predictions
from touchline.session import changed_settings
from touchline.sources.storage import materialize
from touchline.sources.tables import Tables

PER_DIVISION_JOBS = [
    "standings_by_week",
    "bonus_balance_by_week",
    "expected_goals_model",
    "overspent_bonuses",
    "team_streaks",
    "match_outcome_model",
    "opponent_bonuses_left",
    "bonus_play_model",
]


def largest_share(rows: DataFrame) -> float:
    partition_ids = [
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("job", PER_DIVISION_JOBS)
def test_large_history_uses_more_partitions_than_session_default(
    spark, tmp_path, monkeypatch, job
):
    divisions, examples = range(400), []
    history = [
        match(*pair, week, (division % 3, 1), division=division, h_valise=2)
        for division in divisions
        for week, pair in enumerate(["AB", "BA"], 1)
    ]
    requests = [
        league_request(division, 4, division=division) for division in divisions
    ]
    tables_dir = write_tables(
        tmp_path, history=history, league_requests=requests, bonus_rules=RULES
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 25)
    monkeypatch.setattr(
        predictions,
        "materialize",
        lambda rows: examples.append(rows) or materialize(rows),
    )
    result = JOBS[job](spark, tables_dir)
    # Model jobs partition by division when building their examples. The session has eight shuffle partitions.
    assert largest_share(examples[0] if examples else result) < 1 / 12


@pytest.fixture
def long_history(spark, tmp_path, monkeypatch):
    """Yield a directory of 400 matches that require 20 tasks, with automatic broadcast joins disabled."""
    divisions = [{"season_nb": 1 + i % 2, "division": i} for i in range(200)]
    history = [
        match(*pair, week, h_valise=division["division"] % 3, **division)
        for division in divisions
        for week, pair in enumerate(["AB", "BA"], 1)
    ]
    requests = [
        league_request(i, 4, **division) for i, division in enumerate(divisions)
    ]
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_tables(
            tmp_path, history=history, league_requests=requests, bonus_rules=RULES
        )


def get_history_shuffles(rows: DataFrame) -> list[tuple[str, int]]:
    """Return the keys and partition count of each planned shuffle of match data, ignoring settings-only shuffles."""

    def find_shuffles(node) -> list[tuple[str, int]]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        exchanges = re.findall(
            r"^Exchange hashpartitioning\((.*), (\d+)\)",
            re.sub(r"#\d+L?", "", node.simpleString(99)),
        )
        shuffles = [
            (keys, int(num_partitions))
            for keys, num_partitions in exchanges
            if "match_id" in node.toString()
        ]
        return shuffles + [
            shuffle for child in children for shuffle in find_shuffles(child)
        ]

    with changed_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return find_shuffles(rows.select("*")._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("job", ["overspent_bonuses", "bonus_effect"])
def test_games_and_bonus_rows_are_repartitioned_before_any_aggregate_or_sort(
    spark, long_history, job
):
    result = JOBS[job](spark, long_history)
    partition_counts = [
        num_partitions
        for keys, num_partitions in get_history_shuffles(result)
        if "match_id" in keys
    ]
    assert len(partition_counts) == 2 and min(partition_counts) >= 20
    scan_stages = re.findall(
        r"Exchange hashpartitioning\(match_id.*?FileScan",
        get_executed_plan(result),
        re.DOTALL,
    )
    assert len(scan_stages) == 2 and not any(
        re.search("Aggregate|Sort", stage) for stage in scan_stages
    )
    assert_matches_sql_definition(result, job, long_history)


def test_hot_match_id_is_deduplicated_in_slices_without_missing_conflicts(
    spark, tmp_path, long_history, monkeypatch
):
    duplicated, conflicting = (
        match(home, "A", 3, division=0, h_valise=2) for home in "CD"
    )
    write_tables(
        tmp_path,
        history=[duplicated] * 200
        + [conflicting] * 200
        + [conflicting | {"v_zahia": 1}],
    )
    monkeypatch.setattr(skew, "SMALL_GROUP", 10)
    clean_df = inputs.load_clean_matches(Tables(spark, long_history))
    assert [keys for keys, _ in get_history_shuffles(clean_df)] == [
        "match_id",
        "match_id, slice",
    ] * 2
    assert [
        row.match_id for row in clean_df.filter("game_season_nb = 3").collect()
    ] == [duplicated["match_id"]]
    assert_matches_sql_definition(
        JOBS["overspent_bonuses"](spark, long_history),
        "overspent_bonuses",
        long_history,
    )


def test_bucketed_history_is_joined_without_shuffle(spark, tmp_path, long_history):
    maintenance.bucket_history(spark, long_history, str(tmp_path / "bucketed"), 4)
    clean_df = inputs.load_clean_matches(Tables(spark, str(tmp_path / "bucketed")))
    assert get_history_shuffles(clean_df) == [] and clean_df.count() == 400


@pytest.mark.parametrize(
    "job", ["opponent_bonuses_left", "overspent_bonuses", "unspent_bonuses"]
)
def test_league_size_join_and_bonus_balances_share_one_bounded_shuffle(
    spark, long_history, job
):
    result = JOBS[job](spark, long_history)
    partition_counts = [
        num_partitions
        for keys, num_partitions in get_history_shuffles(result)
        if "division" in keys
    ]
    assert len(partition_counts) == 1 and partition_counts[0] >= 20
    assert_matches_sql_definition(result, job, long_history)


@pytest.mark.parametrize("crowded", [False, True])
def test_holdout_season_is_latest_with_clean_match_and_valid_league_size(
    spark, tmp_path, monkeypatch, crowded
):
    history = [match("A", "B", season_nb=season) for season in (1, 2, 3, 4)] + [
        match("A", "B", 2, season_nb=3)
    ]
    requests = [
        league_request(season, 5 if season == 4 else 4, season_nb=season)
        for season in (1, 2, 3, 4, 5)
    ]
    tables_dir = write_tables(
        tmp_path, history=history, league_requests=requests, bonus_rules=RULES
    )
    monkeypatch.setattr(inputs, "is_crowded", lambda *_: crowded)
    assert [
        row.match_id
        for row in predictions.bonus_play_model(spark, tables_dir).collect()
    ] == ["L_2_1_A_B"] * 2


def test_single_league_examples_are_spread_across_partitions(
    spark, long_history, monkeypatch
):
    examples = []
    monkeypatch.setattr(
        predictions,
        "materialize",
        lambda rows: examples.append(rows) or materialize(rows),
    )
    assert predictions.bonus_play_model(spark, long_history).count() == 400
    assert max(map(largest_share, examples)) < 1 / 8
