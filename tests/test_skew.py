"""Skew-handling operators return the same rows as their plain Spark equivalents."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df, write_tables
from tests.compare import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_executed_plan,
    sorted_rows,
)
from tests.messy import MessyLeagueGenerator
from touchline.catalog import JOBS
from touchline.models.examples import build_outcome_examples
from touchline.operators import history, skew
from touchline.operators.sequences import number_runs
from touchline.operators.skew import (
    replicate_rows,
    skew_join,
    prefilter_by_keys,
    rank_within_group,
)
from touchline.session import changed_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    totals = facts.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with changed_settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(facts.join(totals, "key"))
        assert "skew=true" in get_executed_plan(skew_join(facts, totals, ["key"]))
        assert_rows_equal(skew_join(facts, totals, ["key"]), facts.join(totals, "key"))


def test_rank_within_group_matches_window_rank(spark):
    scores = spark.range(300).selectExpr(
        "id", "id % 3 AS part", "hash(id) % 4 AS first", "hash(id, 1) % 2 AS second"
    )
    rank = F.rank().over(
        Window.partitionBy("part").orderBy(F.desc("first"), F.desc("second"))
    )
    assert_rows_equal(
        rank_within_group(scores, ["part"], ["first", "second"], "rank"),
        scores.withColumn("rank", rank),
    )


@pytest.mark.parametrize("crowded", [True, False])
def test_number_runs_is_correct_with_and_without_skew_handling(spark, crowded):
    rng = Random(4)
    series = {
        "hot": rng.choices("aab", k=400),
        "constant": ["a"] * 300,
        "single": ["b"],
    }
    rows = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    expected = [
        (key, position, run)
        for key, values in series.items()
        for run, (_, members) in enumerate(
            groupby(enumerate(values), key=lambda pair: pair[1]), 1
        )
        for position, _ in members
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value string"
    )
    with changed_settings(spark, NO_COALESCE_CONF):
        numbered = number_runs(df, ["key"], ["place"], {"run": "value"}, crowded)
        assert sorted_rows(numbered, "key", "place", "run") == sorted(expected)


@pytest.fixture
def all_groups_crowded(spark, monkeypatch):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 1)
    with changed_settings(spark, NO_COALESCE_CONF):
        yield


@pytest.mark.parametrize(
    "job",
    [
        "league_standings",
        "standings_by_week",
        "luckiest_teams",
        "team_streaks",
        "title_race",
        "schedule_conflicts",
        "opponent_bonuses_left",
        "bonus_balance_by_week",
        "score_versions",
    ],
)
def test_job_matches_sql_definition_with_skew_handling(
    spark, tmp_path, all_groups_crowded, job
):
    tables_dir = write_tables(tmp_path, **MessyLeagueGenerator(4).tables())
    assert_matches_sql_definition(JOBS[job](spark, tables_dir), job, tables_dir)


def test_model_features_match_with_and_without_skew_handling(spark):
    results = history.get_final_results(
        create_df(spark, "games", MessyLeagueGenerator(4).tables()["games"])
    )
    assert_rows_equal(
        build_outcome_examples(results, crowded=True),
        build_outcome_examples(results, crowded=False),
    )


def test_detects_skew_when_one_key_has_a_third_of_rows(spark):
    df = spark.range(3 * skew.GROUP_LIMIT + 3).selectExpr(
        "id div 100 AS even", "if(id % 3 = 0, -1, even) AS hot"
    )
    assert skew.is_crowded(df, ["hot"]) and not skew.is_crowded(df, ["even"])


def test_replicate_rows_numbers_copies_and_spreads_them_across_partitions(spark):
    counts = [-1, 0, 1, 65_536, 65_537, 1_000_000]
    copies = replicate_rows(
        spark.createDataFrame(zip(counts, counts), "key long, n long"), "n", "copy"
    )
    summary = copies.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert sorted_rows(summary) == [(n, n, n, 0, n - 1) for n in counts[2:]]
    assert (
        copies.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400_000
    )


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark):
    retained_ids = {
        key
        for (key,) in sorted_rows(
            prefilter_by_keys(spark.range(100_000), spark.range(0, 100_000, 10))
        )
    }
    assert retained_ids >= set(range(0, 100_000, 10)) and len(retained_ids) < 11_000
