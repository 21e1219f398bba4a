"""Joins, aggregations and windows that stay parallel under data skew.

A window sends each group to one task. That is the cheapest plan while every group is small, so jobs check group sizes
first (:func:`repartition_unless_skewed`) and use ``crowded`` to tell these operators whether any key is skewed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of rows from one group that a single task may sort.
GROUP_LIMIT = 1_000_000

# Groups of up to this many rows are not worth splitting, regardless of their share of the table.
SMALL_GROUP = 20_000

# Target rows per task when one partitioning is reused by many aggregations and windows, each of which buffers the rows.
TASK_ROWS = 100_000

# Size of the ``prefilter_by_keys`` bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**16

# Number of index bits generated in each step of ``replicate_rows``.
_COUNTING_BITS = 16


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle, which a
    table just aggregated on the join keys does not. Adding the keys' hash as a join key forces a separate shuffle of
    that table, by now the small side, and enables the split. The hash also sorts faster than long ids.
    """
    key_hash = f"hash({', '.join(keys)}) AS key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def latest(
    rows: DataFrame, keys: list[str], order: list[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any aggregates. Each task shuffles one candidate per key."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS last_row"
    )
    grouped = rows.groupBy(*keys).agg(last_row, *aggregates)
    return grouped.select(
        *["last_row.*" if name == "last_row" else name for name in grouped.columns]
    )


def _get_group_size_stats(rows: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    total_rows, max_group_size = (
        rows.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").first()
    )
    return total_rows or 0, max_group_size or 0


def is_crowded(rows: DataFrame, keys: list[str]) -> bool:
    """Return whether any key is skewed: too large for one task, or large enough to cause a straggler."""
    total_rows, max_group_size = _get_group_size_stats(rows, keys)
    rows_per_core = total_rows // rows.sparkSession.sparkContext.defaultParallelism
    return max_group_size > min(GROUP_LIMIT, max(SMALL_GROUP, rows_per_core // 4))


def estimate_task_count(rows: DataFrame, weight: int = 1) -> int:
    """Estimate the task count for about ``TASK_ROWS`` rows per task, counting each row ``weight`` times.

    Spark sizes partitions by compressed shuffle bytes, which are a poor predictor of downstream memory use.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() * weight / TASK_ROWS),
    )


def repartition_unless_skewed(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, bool]:
    """Repartition by key into bounded-size partitions unless a key is skewed. Return the DataFrame and the skew flag.

    Later aggregations and windows whose keys include ``keys`` reuse that single shuffle.
    """
    skewed = is_crowded(rows, keys)
    return (
        rows if skewed else rows.repartition(estimate_task_count(rows), *keys)
    ), skewed


def aggregate_min_max(
    rows: DataFrame,
    keys: list[str],
    agg_funcs: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate to one row per key, applying the ``min`` or ``max`` that ``agg_funcs`` specifies for each column.

    When most keys are distinct, an aggregation buffers nearly all of its task's input. If ``num_partitions`` is set,
    rows are repartitioned by key first. They must then come from files, so that retries read them in the same order.
    """
    aggregates = [
        F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
    ]
    if num_partitions is None:
        return rows.groupBy(*keys).agg(*aggregates)

    _, max_partition_rows = _get_group_size_stats(
        rows.select(F.pmod(F.hash(*keys), F.lit(num_partitions)).alias("task")),
        ["task"],
    )
    if max_partition_rows > 2 * TASK_ROWS:
        # A key is skewed, so salt the keys and pre-aggregate across multiple tasks.
        salted = rows.withColumn(
            "slice", F.expr(f"monotonically_increasing_id() div {SMALL_GROUP}")
        )
        rows = (
            salted.repartition(num_partitions, *keys, "slice")
            .groupBy(*keys, "slice")
            .agg(*aggregates)
        )
    return rows.repartition(num_partitions, *keys).groupBy(*keys).agg(*aggregates)


def with_running_totals(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    measures: dict[str, str],
    crowded: bool = True,
) -> DataFrame:
    """For each SQL expression in ``measures``, add its sums over the group's rows that sort before the current row
    (``<name>_below``), tie with it (``<name>_level``, including the row itself) and sort after it (``<name>_above``).

    If groups may be skewed (``crowded``), rows are pre-aggregated per ``order`` value and only those sums are sorted.
    """
    window_input = rows
    if crowded:
        window_input = rows.groupBy(*group, *order).agg(
            *[F.expr(f"sum({sql}) AS {name}") for name, sql in measures.items()]
        )
        measures = {name: name for name in measures}

    group_window = f"PARTITION BY {', '.join(group)}"
    running_window = f"{group_window} ORDER BY {', '.join(order)}"
    peer_window = f"{running_window} RANGE CURRENT ROW"
    total_exprs = []
    for name, sql in measures.items():
        total_exprs += [
            f"sum({sql}) OVER ({running_window}) - sum({sql}) OVER ({peer_window}) AS {name}_below",
            f"sum({sql}) OVER ({peer_window}) AS {name}_level",
            f"sum({sql}) OVER ({group_window}) - sum({sql}) OVER ({running_window}) AS {name}_above",
        ]
    if not crowded:
        return rows.selectExpr("*", *total_exprs)
    return skew_join(
        rows, window_input.selectExpr(*group, *order, *total_exprs), [*group, *order]
    )


def rank_within_group(
    rows: DataFrame,
    group: list[str],
    score_cols: list[str],
    name: str,
    crowded: bool = True,
) -> DataFrame:
    """Add each row's 1-based rank in its group by non-null ``score_cols``, descending. Ties share a rank, leaving gaps."""
    if not crowded:
        return rows.withColumn(
            name,
            F.rank().over(Window.partitionBy(*group).orderBy(*map(F.desc, score_cols))),
        )
    running_counts = with_running_totals(rows, group, score_cols, {"rows": "1"})
    return running_counts.selectExpr(*rows.columns, f"int(rows_above + 1) AS {name}")


def with_group_aggregates(
    rows: DataFrame, group: list[str], aggregates: dict[str, str], crowded: bool = True
) -> DataFrame:
    """Add a column for each named SQL aggregate, computed over the row's group."""
    agg_exprs = {name: F.expr(sql) for name, sql in aggregates.items()}
    if not crowded:
        return rows.withColumns(
            {
                name: expr.over(Window.partitionBy(*group))
                for name, expr in agg_exprs.items()
            }
        )
    return skew_join(
        rows,
        rows.groupBy(*group).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        ),
        group,
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match a row of ``keys`` on all its columns, plus some false positives, without shuffling ``rows``.

    Rows too wide to shuffle are filtered map-side with a bitmap of key hashes. The bitmap has a fixed size, so with
    many millions of keys nearly all rows pass. Follow with an exact join once the wide columns are dropped.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys.columns)}), {64 * BITMAP_WORDS})"
    key_bits = keys.selectExpr(
        f"{bit_index} div 64 AS word", f"shiftleft(1L, int({bit_index} % 64)) AS bits"
    )
    zero_words = keys.sparkSession.range(BITMAP_WORDS, numPartitions=1).selectExpr(
        "id", "0L"
    )
    words = (
        key_bits.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return rows.filter(
        F.getbit(
            F.get(bitmap, F.expr(f"int({bit_index} div 64)")),
            F.expr(f"int({bit_index} % 64)"),
        )
        == 1
    )


def replicate_rows(rows: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, with a zero-based index in the column ``name``.

    Indices are generated a few bits at a time to keep array sizes bounded. Rows are repartitioned before the last
    step to distribute the copies of a single row across tasks.
    """
    replicated = rows.filter(f"{count_col} > 0").withColumn(
        name, F.lit(0).cast("bigint")
    )
    for shift in range(64 - _COUNTING_BITS, -1, -_COUNTING_BITS):
        if shift == 0:
            replicated = replicated.repartition(
                int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            )
        range_start = f"shiftleft({name}, {_COUNTING_BITS})"
        range_end = f"least({range_start} + {2**_COUNTING_BITS - 1}, shiftright(bigint({count_col}) - 1, {shift}))"
        replicated = replicated.withColumn(
            name, F.expr(f"explode(sequence({range_start}, {range_end}))")
        )
    return replicated.drop(count_col)
