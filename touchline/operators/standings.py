"""League tables and team records computed from final match results (see ``history.get_final_results``).

The ``skewed`` parameter indicates whether a division may be too large for a single task (see ``skew``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, SEASON_KEY, TEAM_KEY, WEEK_COLUMN
from touchline.functions import ids
from touchline.functions.columns import first_name_where, sums
from touchline.functions.results import (
    DRAW_POINTS,
    WIN_POINTS,
    is_draw,
    is_loss,
    points,
    result_aggregates,
    is_win,
)
from touchline.operators.sequences import number_runs
from touchline.operators.sides import unpivot_sides
from touchline.operators.skew import (
    skew_join,
    rank_within_group,
    with_running_totals,
    with_group_aggregates,
)

STANDINGS_ORDER = ["points", "goal_difference", "goals_for"]
FORM_MATCHES = 5


def build_league_table(matches: DataFrame, skewed: bool = True) -> DataFrame:
    """Return each team's record, points and position in its division."""
    totals = (
        unpivot_sides(matches)
        .groupBy(*TEAM_KEY)
        .agg(
            *result_aggregates(),
            F.sum(points()).alias("points"),
            F.sum(F.when(F.col("side") == "home", points()).otherwise(0)).alias(
                "home_points"
            ),
        )
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    )
    return rank_within_group(
        totals, DIVISION_KEY, STANDINGS_ORDER, "position", skewed
    ).drop("goal_difference")


def build_weekly_tables(matches: DataFrame, skewed: bool = True) -> DataFrame:
    """Return each division's standings and position changes after every week in which it has a match."""
    team_window = Window.partitionBy(*TEAM_KEY).orderBy(WEEK_COLUMN)
    running_totals = (
        unpivot_sides(matches)
        .withColumns(
            {
                "points": points(),
                "goal_difference": F.col("goals_for") - F.col("goals_against"),
            }
        )
        .groupBy(*TEAM_KEY, WEEK_COLUMN)
        .agg(*sums(STANDINGS_ORDER))
        .withColumns(
            {
                "is_first": F.row_number().over(team_window) == 1,
                "next_week": F.lead(WEEK_COLUMN).over(team_window),
                **{name: F.sum(name).over(team_window) for name in STANDINGS_ORDER},
            }
        )
    )
    # Forward-fill a team's totals until its next match, and use 0 for the division's weeks before its first match.
    fill_weeks_sql = f"filter(calendar, week -> (is_first OR week >= {WEEK_COLUMN}) AND (next_week IS NULL OR week < next_week))"
    filled_totals = (
        with_group_aggregates(
            running_totals,
            DIVISION_KEY,
            {"calendar": f"collect_set({WEEK_COLUMN})"},
            skewed,
        )
        .withColumn("week", F.explode(F.expr(fill_weeks_sql)))
        .selectExpr(
            *DIVISION_KEY,
            f"week AS {WEEK_COLUMN}",
            "team_id",
            *[f"if(week < {WEEK_COLUMN}, 0, {x}) AS {x}" for x in STANDINGS_ORDER],
        )
    )
    ranked = rank_within_group(
        filled_totals, [*DIVISION_KEY, WEEK_COLUMN], STANDINGS_ORDER, "position", skewed
    )
    return ranked.withColumn(
        "places_gained", F.lag("position").over(team_window) - F.col("position")
    )


def compute_luck(matches: DataFrame, skewed: bool = True) -> DataFrame:
    """Compare actual points with the points expected from the same goals against the week's other sides.

    Avoids pairwise comparisons by counting the sides that scored fewer, equal and more goals.
    """
    expected_points_sql = (
        f"({WIN_POINTS} * sides_below + {DRAW_POINTS} * (sides_level - 1))"
        " / (sides_below + sides_level + sides_above - 1)"
    )
    season_totals = (
        with_running_totals(
            unpivot_sides(matches),
            [*DIVISION_KEY, WEEK_COLUMN],
            ["goals_for"],
            {"sides": "1"},
            skewed,
        )
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("played"),
            F.sum(points()).alias("points"),
            F.sum(F.expr(expected_points_sql)).alias("expected_points"),
        )
        .withColumn("luck", F.round(F.col("points") - F.col("expected_points"), 6))
    )
    return rank_within_group(season_totals, DIVISION_KEY, ["luck"], "luck_rank", skewed)


def compute_streaks(matches: DataFrame, skewed: bool = True) -> DataFrame:
    """Return each team's longest streaks, current streak and recent form as a W/D/L string."""
    sides = unpivot_sides(matches).select(
        *TEAM_KEY,
        F.struct(WEEK_COLUMN, "opponent_id", "side").alias("fixture"),
        first_name_where({"W": is_win(), "D": is_draw()}, otherwise="L").alias(
            "letter"
        ),
        is_loss().alias("lost"),
    )
    # Number from newest to oldest, so the current run is run 1 and the form covers matches 1 to 5.
    # A spell is either a losing streak or an unbeaten streak.
    run_columns = {"age": "fixture", "run": "letter", "spell": "lost"}
    # Encode the form letters as ASCII codes, because numeric columns can be aggregated without a sort.
    form_columns = {
        f"letter_{age}": F.when(F.col("age") == age, F.ascii("letter"))
        for age in range(FORM_MATCHES, 0, -1)
    }
    form_aggs = [F.expr(f"max({name}) AS {name}") for name in form_columns]
    return (
        number_runs(sides, TEAM_KEY, [F.desc("fixture")], run_columns, skewed)
        .withColumns(form_columns)
        .groupBy(*TEAM_KEY, "spell", "run", "letter")
        .agg(F.count("*").alias("length"), *form_aggs)
        .groupBy(*TEAM_KEY, "spell")
        .agg(
            F.expr("max(if(letter = 'W', length, 0)) AS wins"),
            F.expr("sum(if(letter = 'L', 0, length)) AS unbeaten"),
            F.expr("sum(if(letter = 'L', length, 0)) AS losses"),
            F.expr("max(if(run = 1, length, 0)) AS current_run"),
            *form_aggs,
        )
        .groupBy(*TEAM_KEY)
        .agg(
            *[
                F.max(name).alias(f"longest_{name}")
                for name in ("wins", "unbeaten", "losses")
            ],
            F.concat_ws(
                "", *[F.expr(f"char(max({name}))") for name in form_columns]
            ).alias("form"),
            F.max("current_run").alias("current_run"),
        )
    )


def with_clubs(matches: DataFrame) -> DataFrame:
    """Add ``h_club`` and ``v_club`` columns derived from the home and visitor team ids."""
    return matches.withColumns(
        {
            "h_club": ids.extract_club_id("h_teamid"),
            "v_club": ids.extract_club_id("v_teamid"),
        }
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record of each pair of clubs that met in a league, from ``club_a``'s perspective."""
    return (
        unpivot_sides(with_clubs(matches))
        .filter("club < opponent_club")
        .groupBy(
            "league_id",
            F.col("club").alias("club_a"),
            F.col("opponent_club").alias("club_b"),
        )
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(is_win()).alias("a_wins"),
            F.count_if(is_draw()).alias("draws"),
            F.count_if(is_loss()).alias("b_wins"),
            F.sum("goals_for").alias("a_goals"),
            F.sum("goals_against").alias("b_goals"),
            F.count_distinct("season_nb").alias("seasons"),
            F.max("season_nb").alias("last_season"),
            F.expr("max(abs(goals_for - goals_against)) AS widest_margin"),
        )
    )


def division_moves(games: DataFrame) -> DataFrame:
    """Classify each club as promoted, relegated, stayed or gone, for seasons whose next season is stored."""
    club_divisions = (
        unpivot_sides(with_clubs(games))
        .groupBy(*SEASON_KEY, "club")
        .agg(F.min("division").alias("division"))
    )
    # A club has one row per season here, so the window partitions stay small.
    next_season_window = (
        Window.partitionBy("league_id", "club").orderBy("season_nb").rangeBetween(1, 1)
    )
    with_next_division = club_divisions.withColumn(
        "next_division", F.min("division").over(next_season_window)
    )
    seasons_with_successor = games.selectExpr(
        "league_id", "season_nb - 1 AS season_nb"
    ).distinct()
    move = first_name_where(
        {
            "gone": F.isnull("next_division"),
            "promoted": F.col("next_division") < F.col("division"),
            "relegated": F.col("next_division") > F.col("division"),
        },
        otherwise="stayed",
    )
    return skew_join(
        with_next_division, seasons_with_successor, SEASON_KEY, "semi"
    ).withColumn("move", move)
