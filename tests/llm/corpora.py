"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row found more score features prediction rating fingerprint component_id version spans task block part "
    "vector address payload host vote rendered toxic fold a.b words word slot position piece id digest cell shard "
    "cluster distance changes group section other form"
).split()


def create_df(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 2,
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, duplicate rows, an ID with two texts, and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, random_text(4, 450_000)),
        (5, "Twice the same, déjà vu 😀"),
        (5, "Twice the same, déjà vu 😀"),
        (6, "one version of it"),
        (6, "another text altogether"),
        (None, "a text without an id"),
        (None, None),
    ]
