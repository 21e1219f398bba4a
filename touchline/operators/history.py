"""Deduplicated views of the stored history.

The history is an append log: a match may appear many times, in several versions, and two matches may
share an id. Reports start from one of these views, which resolve duplicates and conflicts in a defined way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, FIXTURE_KEY, TEAM_KEY
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import aggregate_min_max, estimate_task_count


def get_final_results(games: DataFrame, per: list[str] = FIXTURE_KEY) -> DataFrame:
    """Return each side's maximum goal total, grouped by ``per`` (a fixture or pairing key), excluding self-matches.

    Goals only increase during a match, so the maximum total is the final one.
    """
    return (
        games.filter("h_teamid != v_teamid")
        .groupBy(*per)
        .agg(
            *[
                F.max(column).alias(column)
                for column in ("h_total_goals", "v_total_goals")
            ]
        )
    )


def get_division_teams(games: DataFrame) -> DataFrame:
    """Return each division's distinct team ids, both home and visitor."""
    return (
        unpivot_sides(games.select(*DIVISION_KEY, "h_teamid", "v_teamid"))
        .select(*TEAM_KEY)
        .distinct()
    )


def all_rows_equal(*columns: str) -> Column:
    """Return an aggregate that checks whether all rows in a group are equal on ``columns``, using a 64-bit hash."""
    row_hash = f"xxhash64({', '.join(columns)})"
    return F.expr(f"min({row_hash}) = max({row_hash})")


def aggregate_by_match_id(df: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Aggregate ``games`` or ``bonus`` to one row per match id. If ``alike``, all the id's rows equal that row.

    Columns unused downstream are pruned before the shuffle. ``num_tasks`` is passed to ``skew.aggregate_min_max``.
    """
    hashed = df.withColumns(
        dict.fromkeys(("lowest", "highest"), F.xxhash64(*df.columns))
    )
    agg_functions = {name: "max" for name in hashed.columns if name != "match_id"} | {
        "lowest": "min"
    }
    aggregated = aggregate_min_max(hashed, ["match_id"], agg_functions, num_tasks)
    return aggregated.selectExpr(
        "* EXCEPT (lowest, highest)", "lowest = highest AS alike"
    )


def aggregate_both_by_match_id(
    games: DataFrame, bonus: DataFrame, bucketed: bool = False
) -> list[DataFrame]:
    """Apply :func:`aggregate_by_match_id` to both tables, co-partitioning them so that they join without a shuffle.

    Partitions have a bounded size. If the history is ``bucketed`` by match id, its buckets are the partitions.
    """
    num_tasks = (
        None
        if bucketed
        else max(estimate_task_count(games), estimate_task_count(bonus))
    )
    return [aggregate_by_match_id(df, num_tasks) for df in (games, bonus)]


def get_clean_matches(
    games: DataFrame, bonus: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Return one joined row for each match id that has exactly one distinct row in each table."""
    games, bonus = (
        df.filter("alike").drop("alike")
        for df in aggregate_both_by_match_id(games, bonus, bucketed)
    )
    return games.join(bonus, "match_id")
