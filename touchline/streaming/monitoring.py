"""Streaming jobs that monitor the page capture process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import time_slot
from touchline.operators import captures, pages
from touchline.operators.skew import skew_join
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.sources.partitions import PartitionedTable
from touchline.sources.storage import materialized
from touchline.sources.tables import Tables
from touchline.streaming.runtime import read_inbox_stream, run_upserts

HEALTH_SCHEMA = "hour_start timestamp, captures bigint, blank bigint, rejected bigint, bad_cards bigint, html_bytes bigint"
_VISITS_SCHEMA = (
    "league_id string, slot bigint, game_link string, captures bigint, first_at timestamp,"
    " last struct<captured_at: timestamp, capture_id: bigint>"
)
RUNS_SCHEMA = "league_id string, started_at timestamp, ended_at timestamp, captures bigint, links bigint, last_link string"


def track_capture_health(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    classes: PageClasses = DEFAULT_CLASSES,
    every: str | None = None,
) -> DataFrame:
    """Update ``capture_health`` with hourly total, blank and rejected page counts, to help detect an expired login."""
    out = Tables(spark, out_dir)
    health = PartitionedTable(
        out,
        "capture_health",
        HEALTH_SCHEMA,
        ["hour_start"],
        ["unix_seconds(hour_start) div 86400"],
    )
    hourly_df = captures.compute_hourly_health(
        pages.parse_pages(read_inbox_stream(spark, inbox_dir, "match_pages"), classes)
    )
    run_upserts(hourly_df, health.upsert, out, health.name, every)
    return health.read()


def track_capture_runs(
    spark: SparkSession, inbox_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update ``capture_runs`` with each league's scraping runs, including those still in progress.

    A late capture can extend a run or merge two, so each batch re-sessionizes a league's runs from its earliest
    capture in the batch onward. Older runs are unchanged, and other leagues' partitions are not read.
    """
    out = Tables(spark, out_dir)
    visits = PartitionedTable(
        out, "capture_visits", _VISITS_SCHEMA, captures.VISIT_KEY, ["league_id"]
    )
    runs = PartitionedTable(
        out, "capture_runs", RUNS_SCHEMA, ["league_id", "started_at"], ["league_id"]
    )

    def get_earliest_per_league(timestamps_df: DataFrame) -> DataFrame:
        return (
            timestamps_df.toDF("league_id", "since")
            .groupBy("league_id")
            .agg(F.min("since").alias("since"))
        )

    def upsert_visits_and_runs(batch_df: DataFrame, staging: Tables) -> None:
        changed_df = batch_df.select("league_id", "first_at")
        within_run_gap = (
            f"ended_at >= since - INTERVAL {captures.RUN_GAP_MINUTES} MINUTES"
        )
        affected_runs_df = (
            skew_join(
                runs.read(near=changed_df),
                get_earliest_per_league(changed_df),
                ["league_id"],
            )
            .filter(within_run_gap)
            .select(runs.keys)
        )
        recent_visits_df = skew_join(
            visits.upsert(batch_df, staging),
            get_earliest_per_league(changed_df.union(affected_runs_df)),
            ["league_id"],
        )
        recent_visits_df = recent_visits_df.filter(
            F.col("slot") >= time_slot("since", captures.RUN_GAP_MINUTES)
        )
        with materialized(
            spark, captures.sessionize_scraping_runs(recent_visits_df)
        ) as updated_runs_df:
            runs.upsert(
                updated_runs_df,
                staging,
                replacing=updated_runs_df.select(runs.keys).union(affected_runs_df),
            )

    deduplicated_df = (
        read_inbox_stream(spark, inbox_dir, "match_pages")
        .drop("html")
        .dropDuplicates(["capture_id"])
    )
    run_upserts(
        captures.visits(deduplicated_df), upsert_visits_and_runs, out, runs.name, every
    )
    return runs.read()
