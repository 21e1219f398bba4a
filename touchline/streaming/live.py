"""Query the output tables of streams that are still running or were interrupted mid-batch.

A long-running stream never returns, so consumers read its output folder. They get a snapshot as of a complete batch or
an :class:`IncompleteWriteError`, so a missing partition is never mistaken for teams with no activity.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.operators import budget
from touchline.sources import storage
from touchline.sources.partitions import (
    overwrite_partitions,
    read_consistent_snapshot,
    get_staging_versions,
)
from touchline.sources.tables import Tables
from touchline.streaming import history, monitoring, scoreboards

LIVE_TABLES = {
    "bonuses_played": history.BONUSES_PLAYED_SCHEMA,
    "live_standings": scoreboards.STANDINGS_SCHEMA,
    "week_status": scoreboards.WEEK_STATUS_SCHEMA,
    "capture_health": monitoring.HEALTH_SCHEMA,
    "capture_runs": monitoring.RUNS_SCHEMA,
}


def read_live_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a consistent snapshot of a stream's output table as of its latest batch."""
    if table not in LIVE_TABLES:
        raise InputError(f"No stream keeps {table}; there are {', '.join(LIVE_TABLES)}")
    out = Tables(spark, out_dir)
    if get_staging_versions(out, table).latest() is None:
        raise InputError(f"No batch has been written to {out.path(table)} yet")
    return read_consistent_snapshot(out, table, LIVE_TABLES[table])


def live_remaining_bonuses(
    spark: SparkSession, out_dir: str, tables_dir: str
) -> DataFrame:
    """Compute remaining bonuses for the requests in ``tables_dir`` from a stream's totals, without reading the history."""
    tables = Tables(spark, tables_dir)
    totals_df = read_live_table(spark, out_dir, "bonuses_played")
    return budget.compute_remaining_bonuses(
        budget.filter_valid_requests(tables["team_requests"]),
        totals_df,
        tables["bonus_rules"],
    )


def finish_live_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Publish the batches staged by interrupted streams, and return the number of partitions moved per stream.

    Requires no inbox or checkpoint, and resuming a stream afterwards does not double-count rows. Must not run while
    a stream is writing to the folder.
    """
    out = Tables(spark, storage.require_existing_path(spark, out_dir))
    partition_counts = []
    for table in LIVE_TABLES:
        if staging_dir := get_staging_versions(out, table).latest():
            moved_partitions = set()
            overwrite_partitions(Tables(spark, staging_dir), out, moved_partitions)
            partition_counts.append((table, len(moved_partitions)))
    return spark.createDataFrame(
        partition_counts, "stream string, moved_partitions bigint"
    )
