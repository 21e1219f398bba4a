"""Read and write bucketed Parquet folders, so joins and aggregations on the bucket keys avoid a shuffle.

Spark stores bucketing metadata in its catalog. The tables created here are external and dropped immediately, so jobs
do not need a shared metastore, and any other Parquet reader sees an ordinary folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.storage import qualify_path


def repartition_for_buckets(
    rows: DataFrame, keys: list[str], buckets: int
) -> DataFrame:
    """Rebalance rows by bucket to limit the number of files per bucket. Skewed buckets are split across tasks."""
    with_bucket_df = rows.withColumn(
        "bucket_number", F.pmod(F.hash(*keys), F.lit(buckets))
    )
    return with_bucket_df.hint("rebalance", "bucket_number").drop("bucket_number")


def write_bucketed(
    rows: DataFrame, path: str, keys: list[str], buckets: int, **options: str
) -> None:
    """Write a new bucketed folder. Each task writes one file for every bucket it has rows for."""
    spark = rows.sparkSession
    table = _generate_table_name()
    writer = rows.write.format("parquet").options(**options).bucketBy(buckets, keys)
    writer.saveAsTable(table, path=qualify_path(spark, path))
    spark.sql(f"DROP TABLE {table}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int
) -> DataFrame:
    """Read the files currently in a bucketed folder. The job fails if any of them is missing at scan time."""
    table = _generate_table_name()
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    layout = f"USING parquet OPTIONS (ignoreMissingFiles false) CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE {table} ({schema}) {layout} LOCATION '{location}'")
    df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return df


def _generate_table_name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"
