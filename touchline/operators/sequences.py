"""Identify runs of consecutive equal values (gaps and islands) in ordered groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import materialize


def number_runs(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    run_cols: dict[str, str],
    skewed: bool = True,
) -> DataFrame:
    """Number the runs of consecutive rows with an equal value, starting at 1 within each key.

    ``run_cols`` maps each output column to the non-null column whose runs it numbers. ``order`` must uniquely identify
    a row within its key. If keys may be ``skewed``, rows are range-partitioned and numbered per partition, then offset
    to make the numbering continuous. Otherwise a single window is used.
    """
    if not skewed:
        return _number_runs_in_groups(df, keys, order, run_cols)

    # Range boundaries are sampled, so materialize the partitions to keep them stable for later steps.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("slice", F.spark_partition_id())
    )
    numbered = _number_runs_in_groups(partitioned, [*keys, "slice"], order, run_cols)
    # Only a key continuing from the previous partition has an offset, so this broadcasts at most one row per partition.
    offsets = F.broadcast(_compute_slice_offsets(numbered, keys, run_cols))
    run_numbers = {
        run_col: F.col(run_col) + F.coalesce(f"{run_col}_offset", F.lit(0))
        for run_col in run_cols
    }
    return (
        numbered.join(offsets, [*keys, "slice"], "left")
        .withColumns(run_numbers)
        .select(*df.columns, *run_cols)
    )


def _number_runs_in_groups(
    df: DataFrame, keys: list[str], order: list[Column | str], run_cols: dict[str, str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    run_starts = {
        run_col: ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
        for run_col, value_col in run_cols.items()
    }
    return df.withColumns(run_starts).withColumns(
        {run_col: F.count_if(run_col).over(running_window) for run_col in run_cols}
    )


def _compute_slice_offsets(
    numbered: DataFrame, keys: list[str], run_cols: dict[str, str]
) -> DataFrame:
    """Compute each partition's run offset: the runs in earlier partitions, minus those counted twice at a boundary."""
    boundaries = numbered.groupBy(*keys, "slice").agg(
        *[
            F.struct(
                F.max(run_col).alias("runs"),
                F.min_by(value_col, run_col).alias("head"),
                F.max_by(value_col, run_col).alias("tail"),
            ).alias(run_col)
            for run_col, value_col in run_cols.items()
        ]
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    for run_col in run_cols:
        continues_run = F.col(f"{run_col}.head").eqNullSafe(
            F.lag(f"{run_col}.tail").over(window)
        )
        boundaries = boundaries.withColumn(
            "new_runs", F.col(f"{run_col}.runs") - continues_run.cast("bigint")
        )
        boundaries = boundaries.withColumn(
            f"{run_col}_offset",
            F.sum("new_runs").over(window) - F.col(f"{run_col}.runs"),
        )
    later_partitions = boundaries.withColumn(
        "part", F.row_number().over(window)
    ).filter("part > 1")
    return later_partitions.select(
        *keys, "slice", *[f"{run_col}_offset" for run_col in run_cols]
    )
