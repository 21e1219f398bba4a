"""Shared streaming utilities for reading an inbox, running from a checkpoint, and replaying stored tables.

An inbox is a landing folder whose ``<name>.parquet`` subfolders receive new files. None of the streams use a
watermark, because pages can arrive days late and must still be processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.session import changed_settings, run_concurrently
from touchline.sources import storage
from touchline.sources.partitions import overwrite_partitions, get_staging_versions
from touchline.sources.schemas import SCHEMAS
from touchline.sources.tables import Tables

# State is unbounded, so keep it off the JVM heap. These defaults apply only if the session sets none of them.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Replay settings: the default number of chunks per table, and the input bytes per state partition.
DEFAULT_DELIVERIES = 3
STATE_PARTITION_BYTES = 32 * 2**20


def read_inbox_stream(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Read an inbox table as a file stream with its declared schema.

    Each batch includes all pending files, so a backlog is processed in a single pass.
    """
    # By default Spark ignores files modified over a week before the newest one, even if they only just arrived.
    reader = spark.readStream.schema(SCHEMAS[table]).options(maxFileAge="36500d")
    return reader.parquet(Tables(spark, inbox_dir).path(table))


def run_stream(
    writer: DataStreamWriter, out: Tables, name: str, every: str | None = None
) -> None:
    """Run a streaming query, resuming from its checkpoint in ``out``.

    Stops after processing all available data, unless ``every`` sets a trigger interval such as ``1 minute``.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    has_state_store_conf = any(
        out.spark.conf.get(key, None) for key in STATE_STORE_CONF
    )
    with changed_settings(out.spark, {} if has_state_store_conf else STATE_STORE_CONF):
        query = triggered_writer.option(
            "checkpointLocation", f"{out.folder}/_checkpoints/{name}"
        ).start()
    query.awaitTermination()


def run_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    out: Tables,
    name: str,
    every: str | None = None,
) -> None:
    """Like :func:`run_stream`, passing each micro-batch's new or updated rows and its id to ``write_batch``.

    After a restart, a batch may be retried with the same id and rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state, even if ``write_batch`` has already processed it. Reading it back
        # outside the stream's own session re-enables adaptive query execution for downstream joins.
        with storage.materialized(out.spark, batch_df) as materialized_df:
            write_batch(materialized_df, batch_id)

    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        out,
        name,
        every,
    )


def run_upserts(
    stream_df: DataFrame,
    upsert: Callable[[DataFrame, Tables], object],
    out: Tables,
    name: str,
    every: str | None = None,
) -> None:
    """Like :func:`run_batches`, for a stream that upserts into partitioned tables.

    ``upsert`` receives a batch's rows and a staging folder for new partitions. It always sees the tables as of the
    previous batch, and is not called again for a batch that is already fully staged.
    """
    staging_versions = get_staging_versions(out, name)
    written_partitions = set()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new_batch = staging_versions.find(batch_id) is None
        staging_dir = staging_versions.write_once(
            batch_id, lambda folder: upsert(batch_df, Tables(out.spark, folder))
        )
        overwrite_partitions(
            Tables(out.spark, staging_dir),
            out,
            written_partitions if is_new_batch else set(),
        )

    run_batches(stream_df, write_batch, out, name, every)


def replay(
    source: Tables,
    tables: list[str],
    run_job: Callable[[str], DataFrame],
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Publish stored tables to a new inbox in chunks, calling ``run_job`` with the inbox path after each chunk.

    Rows are distributed round-robin, so duplicates and related rows arrive separately and out of order. The stream
    restarts from its checkpoint between chunks. Returns the result of the last call.
    """
    spark = source.spark
    staging_dir = storage.generate_temp_path(spark, "deliveries")
    inbox = Tables(spark, storage.generate_temp_path(spark, "inbox"))

    def stage_deliveries(table: str) -> None:
        storage.make_folder(spark, inbox.path(table))
        source_df = source.pages() if table == "match_pages" else source[table]
        deliveries_df = source_df.withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        deliveries_df.write.partitionBy("delivery").parquet(f"{staging_dir}/{table}")

    run_concurrently(spark, *[partial(stage_deliveries, table) for table in tables])

    # Adaptive query execution cannot repartition state, and each state partition writes files in every batch.
    total_bytes = sum(storage.size(spark, source.path(table)) for table in tables)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // STATE_PARTITION_BYTES
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        for delivery in range(deliveries):
            for table in tables:
                storage.publish_files(
                    spark,
                    f"{staging_dir}/{table}/delivery={delivery}",
                    inbox.path(table),
                )
            result_df = run_job(inbox.folder)
    return result_df
