"""Replay stored tables through each streaming job in place of a live inbox.

A replay backfills a stream's tables from an archive and shows that the results are independent of batch
boundaries, arrival order and restarts. Output is written to a new folder on shared storage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import Tables
from touchline.streaming import history, monitoring, scoreboards
from touchline.streaming.runtime import DEFAULT_DELIVERIES, replay


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    job,
    deliveries: int,
    **options
) -> DataFrame:
    run_job = partial(
        job, spark, out_dir=Tables.for_output(spark, None).folder, **options
    )
    return replay(Tables(spark, data_dir), tables, run_job, deliveries)


def stream_ingest_matches(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the match pages through streaming ingestion and return the ingested rows."""
    return _replay_job(
        spark, data_dir, ["match_pages"], history.ingest_arriving_pages, deliveries
    )


def stream_games_bonus_join(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay ``games`` and ``bonus`` as two streams and return the joined matches."""
    return _replay_job(
        spark, data_dir, ["games", "bonus"], history.pair_arriving_rows, deliveries
    )


def stream_remaining_bonuses(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay ``bonus`` against the stored games and return every requested team's remaining bonuses."""
    return _replay_job(
        spark,
        data_dir,
        ["bonus"],
        history.track_remaining_bonuses,
        deliveries,
        tables_dir=data_dir,
    )


def stream_live_standings(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the scoreboards and return the live league standings."""
    return _replay_job(
        spark, data_dir, ["scoreboards"], scoreboards.track_standings, deliveries
    )


def stream_matchweek_completion(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the scoreboards and return each matchweek's capture status and completion time."""
    job = scoreboards.track_week_completion
    return _replay_job(
        spark, data_dir, ["scoreboards"], job, deliveries, tables_dir=data_dir
    )


def stream_capture_health(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the match pages and return their hourly volume and reject counts."""
    return _replay_job(
        spark, data_dir, ["match_pages"], monitoring.track_capture_health, deliveries
    )


def stream_capture_runs(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the match pages and return each league's scraping runs."""
    return _replay_job(
        spark, data_dir, ["match_pages"], monitoring.track_capture_runs, deliveries
    )
