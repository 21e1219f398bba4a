"""Reconcile the stored match history with the published fixture list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import FIXTURE_KEY, PAIRING_KEY, SIDE_PREFIXES, WEEK_COLUMN
from touchline.functions import ids
from touchline.operators.skew import skew_join


def get_scheduled_pairings(fixture_list: DataFrame) -> DataFrame:
    """Return each pairing of two distinct, named teams with the ``scheduled_week`` from its latest entry."""
    team_ids = {
        f"{prefix}_teamid": ids.team_id(f"{prefix}_team")
        for prefix in SIDE_PREFIXES.values()
    }
    entries = fixture_list.withColumns(team_ids).filter("h_teamid != v_teamid")
    return entries.groupBy(*PAIRING_KEY).agg(
        F.max_by(WEEK_COLUMN, "entry_id").alias("scheduled_week")
    )


def with_scheduled_weeks(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Replace each game's week with its scheduled week, leaving unscheduled pairings unchanged."""
    joined = skew_join(games, schedule, PAIRING_KEY, "left")
    return joined.withColumn(
        WEEK_COLUMN, F.coalesce("scheduled_week", WEEK_COLUMN)
    ).select(*games.columns)


def summarize_week_changes(
    original: DataFrame, corrected: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each fixture in ``corrected`` with its ``games_rows`` count, its ``moved_rows`` and their ``old_weeks``."""
    mismatched = skew_join(
        original.groupBy(*FIXTURE_KEY).count(), schedule, PAIRING_KEY
    ).filter(f"{WEEK_COLUMN} != scheduled_week")
    week_changes = mismatched.groupBy(*PAIRING_KEY).agg(
        F.sum("count").alias("moved_rows"),
        F.sort_array(F.collect_list(WEEK_COLUMN)).alias("old_weeks"),
    )
    fixtures = corrected.groupBy(*FIXTURE_KEY).agg(F.count("*").alias("games_rows"))
    return skew_join(
        fixtures, schedule.join(week_changes, PAIRING_KEY, "left"), PAIRING_KEY, "left"
    ).selectExpr(
        *FIXTURE_KEY,
        "games_rows",
        "coalesce(moved_rows, 0) AS moved_rows",
        "coalesce(old_weeks, array()) AS old_weeks",
        "scheduled_week IS NOT NULL AS scheduled",
    )
