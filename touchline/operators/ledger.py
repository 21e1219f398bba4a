"""Track weekly bonus balances.

All functions expect clean matches that include their division's ``nb_players``. Unless divisions are known to be small,
matches are pre-aggregated by team and week, so a window partition holds at most one row per week of the season.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.domain import BUDGETED_BONUSES, TEAM_KEY, WEEK_COLUMN
from touchline.functions.calendar import season_weeks
from touchline.functions.columns import any_column_matches, sums
from touchline.operators.allowances import with_allowances
from touchline.operators.sides import unpivot_bonuses, unpivot_sides
from touchline.operators.skew import with_running_totals

SIZED_TEAM_KEY = [*TEAM_KEY, "nb_players"]


def _team_week_window() -> WindowSpec:
    return Window.partitionBy(*TEAM_KEY).orderBy(WEEK_COLUMN)


def _aggregate_weekly(sides: DataFrame) -> DataFrame:
    return sides.groupBy(*SIZED_TEAM_KEY, WEEK_COLUMN).agg(*sums(BUDGETED_BONUSES))


def with_opening_balances(
    sides: DataFrame, bonus_rules: DataFrame, skewed: bool = True, **extra_totals: str
) -> DataFrame:
    """Add each side's team balances at the start of the week: ``left_<bonus>`` and ``bonuses_left``.

    Individual balances may be negative but are clamped to 0 in the total. ``extra_totals`` are accumulated over the
    team's weeks in the same pass; see ``with_running_totals``.
    """
    spent = with_running_totals(
        sides,
        TEAM_KEY,
        [WEEK_COLUMN],
        {bonus: bonus for bonus in BUDGETED_BONUSES} | extra_totals,
        skewed,
    )
    balance_exprs = [
        f"allowed_{bonus} - {bonus}_below AS left_{bonus}" for bonus in BUDGETED_BONUSES
    ]
    total_sql = " + ".join(f"greatest(left_{bonus}, 0)" for bonus in BUDGETED_BONUSES)
    return (
        with_allowances(spent, bonus_rules)
        .selectExpr("*", *balance_exprs)
        .selectExpr("*", f"{total_sql} AS bonuses_left")
    )


def opponent_bonuses_left(
    matches: DataFrame, bonus_rules: DataFrame, skewed: bool = True
) -> DataFrame:
    """Return the opponent's remaining bonuses at kick-off for each side of each match."""
    # Each row holds its own side's balance, so swapping the sides gives the opponent's balance.
    return with_opening_balances(
        unpivot_sides(matches), bonus_rules, skewed
    ).selectExpr(
        "match_id",
        "if(side = 'home', 'visitor', 'home') AS side",
        "opponent_id AS team_id",
        "team_id AS opponent_id",
        WEEK_COLUMN,
        "left_miroir AS mirrors_left",
        "bonuses_left",
        "miroir > 0 AS mirror_played",
    )


def compute_weekly_balances(matches: DataFrame, bonus_rules: DataFrame) -> DataFrame:
    """Compute each team's closing balances for every week of its season, including weeks without a match."""
    # Clamp matches dated before the season to week 1, and those dated after it to one week past the end.
    clamped_week = F.greatest(F.lit(1), F.least(WEEK_COLUMN, season_weeks() + 1))
    weekly = _aggregate_weekly(
        unpivot_sides(matches).withColumn(WEEK_COLUMN, clamped_week)
    )

    # Forward-fill weeks without a match. A team's first span also covers the weeks before its first match.
    window = _team_week_window()
    spans = weekly.withColumns(
        {
            "span_start": F.when(F.row_number().over(window) == 1, 1).otherwise(
                F.col(WEEK_COLUMN)
            ),
            "span_end": F.coalesce(
                F.lead(WEEK_COLUMN).over(window) - 1, season_weeks()
            ),
            **{
                f"spent_{bonus}": F.sum(bonus).over(window)
                for bonus in BUDGETED_BONUSES
            },
        }
    ).filter("span_start <= span_end")
    balance_exprs = [
        f"allowed_{b} - spent_{b} + if(week < {WEEK_COLUMN}, {b}, 0) AS {b}"
        for b in BUDGETED_BONUSES
    ]
    return (
        with_allowances(spans, bonus_rules)
        .withColumn("week", F.explode(F.sequence("span_start", "span_end")))
        .selectExpr(*TEAM_KEY, f"week AS {WEEK_COLUMN}", *balance_exprs)
    )


def find_overspent_bonuses(matches: DataFrame, bonus_rules: DataFrame) -> DataFrame:
    """Find teams that exceeded a bonus allowance, with the first week it was exceeded."""
    weekly = _aggregate_weekly(unpivot_sides(matches))
    cumulative = weekly.withColumns(
        {
            f"spent_{bonus}": F.sum(bonus).over(_team_week_window())
            for bonus in BUDGETED_BONUSES
        }
    )
    allowance_columns = [f"allowed_{bonus}" for bonus in BUDGETED_BONUSES]
    first_exceeded = [
        F.expr(f"min(if(spent_{b} > allowed_{b}, {WEEK_COLUMN}, NULL)) AS passed_{b}")
        for b in BUDGETED_BONUSES
    ]
    seasons = (
        with_allowances(cumulative, bonus_rules)
        .groupBy(*TEAM_KEY, *allowance_columns)
        .agg(*sums(BUDGETED_BONUSES), *first_exceeded)
    )
    counts = unpivot_bonuses(
        seasons,
        TEAM_KEY,
        allowance="allowed_{bonus}",
        played="{bonus}",
        first_week="passed_{bonus}",
    )
    return counts.filter("played > allowance")


def _count_weeks_covered() -> Column:
    """Return an aggregate that uses a bitmask to count the distinct season weeks with a match."""
    week_bit = F.when(
        F.col(WEEK_COLUMN).between(1, season_weeks()),
        F.expr(f"shiftleft(1L, int({WEEK_COLUMN}))"),
    )
    return F.bit_count(F.bit_or(week_bit))


def summarize_unspent_bonuses(matches: DataFrame, bonus_rules: DataFrame) -> DataFrame:
    """Summarize unspent allowances by league size and bonus for teams with a complete season."""
    complete_seasons = (
        unpivot_sides(matches)
        .groupBy(*SIZED_TEAM_KEY)
        .agg(*sums(BUDGETED_BONUSES), _count_weeks_covered().alias("weeks"))
        .filter(F.col("weeks") == season_weeks())
    )
    counts = unpivot_bonuses(
        with_allowances(complete_seasons, bonus_rules),
        ["nb_players"],
        allowance="allowed_{bonus}",
        played="{bonus}",
    )
    return counts.groupBy("nb_players", "bonus", "allowance").agg(
        F.count("*").alias("teams"),
        F.count_if(F.col("played") == 0).alias("never_played"),
        F.expr("sum(greatest(allowance - played, 0)) AS unspent"),
    )


def played_any_bonus() -> Column:
    """Return whether a side played at least one budgeted bonus."""
    return any_column_matches(BUDGETED_BONUSES, "> 0")
