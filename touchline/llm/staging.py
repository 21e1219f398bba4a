"""Staging tables for intermediate results between the steps of an operator."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import changed_settings
from touchline.sources.buckets import read_bucketed, write_bucketed
from touchline.sources.storage import intermediate, materialize

# Rows can be megabytes each, so check the Parquet page size after every row instead of every 100.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted after each action rather than on garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that only one step's shuffle files are on disk at a time."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, options=PARQUET_OPTIONS)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage_bucketed(df: DataFrame, keys: list[str], shuffle: bool = True) -> DataFrame:
    """Like :func:`stage`, but bucketed so that later joins on ``keys`` do not shuffle the wide rows.

    Pass ``shuffle=False`` to also skip the repartition on write when rows are large enough to justify one file each.
    """
    spark = df.sparkSession
    n_buckets = shuffle_partitions(spark)

    def write(path: str) -> DataFrame:
        write_wide_bucketed(
            df.repartition(n_buckets, *keys) if shuffle else df, path, keys, n_buckets
        )
        return read_bucketed(
            spark, path, df.schema.toNullable().toDDL(), keys, n_buckets
        )

    return intermediate(spark, write)


def write_wide_bucketed(
    df: DataFrame, path: str, keys: list[str], n_buckets: int
) -> None:
    """Write a bucketed dataset with the same settings as :func:`stage`."""
    with eager_shuffle_cleanup(df.sparkSession):
        write_bucketed(df, path, keys, n_buckets, **PARQUET_OPTIONS)
