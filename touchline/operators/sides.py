"""Unpivot match rows to one row per side or one row per bonus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import BUDGETED_BONUSES, SIDE_PREFIXES

# Output column names for a side and its opponent, where the default ``x`` and ``opponent_x`` would read poorly.
_SIDE_COLUMN_NAMES = {
    "teamid": ("team_id", "opponent_id"),
    "total_goals": ("goals_for", "goals_against"),
    "score": ("goals_for", "goals_against"),
    "team": ("team_name", "opponent_name"),
    "5defenseurs": ("defenseurs_5", "opponent_defenseurs_5"),
    "4defenseurs": ("defenseurs_4", "opponent_defenseurs_4"),
}

# The ten counter columns of a side, in storage order.
OWN_COUNTERS = [*BUDGETED_BONUSES, "defenseurs_5", "defenseurs_4"]


def explode_sides() -> Column:
    """Return a generator expression that produces one row for each of the two side names."""
    return F.explode(F.lit(list(SIDE_PREFIXES)))


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, one per ``side``, in a single pass without a shuffle.

    Each pair of columns ``h_x`` and ``v_x`` becomes ``x`` for the side and ``opponent_x`` for its opponent.
    """
    select_exprs = [
        f"`{name}`" for name in matches.columns if not name.startswith(("h_", "v_"))
    ]
    for base_name in [name[2:] for name in matches.columns if name.startswith("h_")]:
        own_col, opponent_col = _SIDE_COLUMN_NAMES.get(
            base_name, (base_name, f"opponent_{base_name}")
        )
        select_exprs.append(
            f"if(side = 'home', h_{base_name}, v_{base_name}) AS `{own_col}`"
        )
        select_exprs.append(
            f"if(side = 'home', v_{base_name}, h_{base_name}) AS `{opponent_col}`"
        )
    return matches.withColumn("side", explode_sides()).selectExpr("side", *select_exprs)


def unpivot_bonuses(df: DataFrame, id_cols: list[str], **templates: str) -> DataFrame:
    """Unpivot each row into eight rows, one per budgeted ``bonus``.

    Each keyword argument adds a column from a SQL template, with ``{bonus}`` replaced by the bonus name.
    """
    stack_rows = [
        ", ".join(
            [
                f"'{bonus}'",
                *[template.format(bonus=bonus) for template in templates.values()],
            ]
        )
        for bonus in BUDGETED_BONUSES
    ]
    return df.selectExpr(
        *id_cols,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (bonus, {', '.join(templates)})",
    )
