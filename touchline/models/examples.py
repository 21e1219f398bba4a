"""Feature engineering and train/test examples for the three predictive models.

To avoid target leakage, no feature of a test example depends on its label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    BUDGETED_BONUSES,
    DIVISION_KEY,
    FIXTURE_KEY,
    SIDE_PREFIXES,
    STORED_COUNT_COLUMNS,
    TEAM_KEY,
    WEEK_COLUMN,
)
from touchline.functions.calendar import season_weeks
from touchline.models.fitting import hold_out_latest
from touchline.operators import ledger
from touchline.operators.sides import OWN_COUNTERS, unpivot_sides, explode_sides
from touchline.operators.skew import with_group_aggregates

# Small samples are noisy, so each team's record is smoothed with a prior of this many average matches.
PRIOR_MATCHES = 4
PRIOR_GOALS = 1.5

OUTCOME_COLUMNS = ["p_home", "p_draw", "p_visitor"]
OUTCOME_FEATURES = ["edge", "openness"]

_CARD_FEATURES = [*OWN_COUNTERS, *[f"opponent_{name}" for name in OWN_COUNTERS]]
GOAL_FEATURES = [
    "at_home",
    "attack",
    "leakiness",
    "opponent_attack",
    "opponent_leakiness",
    *_CARD_FEATURES,
]

PLAY_FEATURES = ["at_home", "empty_handed", "urgency", "stock", "progress", "habit"]


def _with_team_strengths(matches: DataFrame, crowded: bool) -> DataFrame:
    """Hold out each division's latest week and add both teams' ``attack`` and ``leakiness``.

    These are goals scored and conceded per training match, relative to ``PRIOR_GOALS``. Training matches use
    leave-one-out averages, so their features are comparable to those of unplayed matches.
    """
    matches = hold_out_latest(matches, DIVISION_KEY, WEEK_COLUMN, crowded)
    sides = matches.withColumn("side", explode_sides()).selectExpr(
        "*",
        "if(side = 'home', h_teamid, v_teamid) AS team_id",
        "if(is_test, 0, 1) AS played",
        f"if(is_test, 0, if(side = 'home', h_total_goals, v_total_goals) - {PRIOR_GOALS}D) AS attack",
        f"if(is_test, 0, if(side = 'home', v_total_goals, h_total_goals) - {PRIOR_GOALS}D) AS leakiness",
    )
    totals = {
        f"all_{name}": f"sum({name})" for name in ("played", "attack", "leakiness")
    }
    smoothed_count = f"(all_played - played + {PRIOR_MATCHES})"
    features = [
        F.expr(
            f"max((all_{name} - {name}) / {smoothed_count}) FILTER (WHERE side = '{side}') AS {prefix}_{name}"
        )
        for side, prefix in SIDE_PREFIXES.items()
        for name in ("attack", "leakiness")
    ]
    return (
        with_group_aggregates(sides, TEAM_KEY, totals, crowded)
        .groupBy(*matches.columns)
        .agg(*features)
    )


def build_outcome_examples(results: DataFrame, crowded: bool = True) -> DataFrame:
    """Build one example per fixture, labeled with the outcome's index in ``OUTCOME_COLUMNS``."""
    return _with_team_strengths(results, crowded).selectExpr(
        *FIXTURE_KEY,
        "is_test",
        "int(1 - sign(h_total_goals - v_total_goals)) AS label",
        "h_attack + v_leakiness - v_attack - h_leakiness AS edge",
        "h_attack + v_leakiness + v_attack + h_leakiness AS openness",
    )


def build_goal_examples(matches: DataFrame, crowded: bool = True) -> DataFrame:
    """Build one example per side of a clean match, labeled with the goals it scored."""
    matches = matches.select(
        "match_id",
        *FIXTURE_KEY,
        "h_total_goals",
        "v_total_goals",
        *STORED_COUNT_COLUMNS,
    )
    sides = unpivot_sides(_with_team_strengths(matches, crowded)).withColumn(
        "at_home", F.expr("int(side = 'home')")
    )
    return sides.select(
        "match_id",
        "side",
        "team_id",
        "is_test",
        F.col("goals_for").alias("label"),
        *GOAL_FEATURES,
    )


def build_play_examples(
    matches: DataFrame, bonus_rules: DataFrame, crowded: bool = True
) -> DataFrame:
    """Build one example per side of a match, labeled 1 if that side played a budgeted bonus.

    ``matches`` must include the league size and ``is_test``. Features describe the team before the match's week.
    """
    sides = unpivot_sides(matches).withColumn(
        "label", ledger.played_any_bonus().cast("int")
    )
    allowance_sql = " + ".join(f"allowed_{bonus}" for bonus in BUDGETED_BONUSES)
    return (
        ledger.with_opening_balances(
            sides, bonus_rules, crowded, plays="label", matches="1"
        )
        .withColumns(
            {
                "weeks": season_weeks(),
                "weeks_left": F.greatest(
                    season_weeks() - F.col(WEEK_COLUMN) + 1, F.lit(1)
                ),
            }
        )
        .selectExpr(
            "match_id",
            "side",
            "team_id",
            "is_test",
            "label",
            "int(side = 'home') AS at_home",
            "int(bonuses_left = 0) AS empty_handed",
            "least(bonuses_left / weeks_left, 1) AS urgency",
            f"least(bonuses_left / greatest({allowance_sql}, 1), 1) AS stock",
            "greatest(1 - weeks_left / weeks, 0) AS progress",
            "(plays_below + 1) / (matches_below + 2) AS habit",
        )
    )
