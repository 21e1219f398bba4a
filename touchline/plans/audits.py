"""Data quality jobs that validate the history and requests before downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY
from touchline.operators import audits, budget, leagues
from touchline.operators.skew import repartition_unless_skewed
from touchline.sources.schemas import SCHEMAS
from touchline.sources.storage import materialize
from touchline.sources.tables import Tables


def validate_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate both history tables against their schemas and seven invariants, returning one row per invariant.

    A missing column or wrong data type fails the run. Rows that violate an invariant are written to
    ``failing_rows`` in ``out_dir``.
    """
    tables = Tables(spark, data_dir)
    games, bonus = tables.checked_history()
    (failures,) = Tables.for_output(spark, out_dir).create(
        failing_rows=audits.find_rule_failures(games, bonus)
    )
    return audits.summarize_rule_failures(games, bonus, failures)


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the match ids on which the two history tables do not join one-to-one."""
    tables = Tables(spark, data_dir)
    return audits.find_unreconciled_matches(*tables.history())


def match_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match ids shared by different matches because their team names have the same prefix."""
    return audits.match_id_collisions(Tables(spark, data_dir)["games"])


def team_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team ids shared by same-named teams in different divisions, which merges their bonus counts."""
    return audits.team_id_collisions(Tables(spark, data_dir)["games"])


def bonus_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose played bonus counts are inflated by matches that were ingested more than once."""
    tables = Tables(spark, data_dir)
    return budget.find_duplicate_overcounts(*tables.history())


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with more than one stored match in a week, which indicates a wrong week number."""
    return audits.schedule_conflicts(
        *repartition_unless_skewed(Tables(spark, data_dir)["games"], DIVISION_KEY)
    )


def league_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose league size is missing, invalid, or inconsistent with the stored matches."""
    tables = Tables(spark, data_dir)
    return leagues.find_size_problems(
        tables["league_requests"], tables["team_requests"], tables["games"]
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the weeks of each division that are missing from the history.

    The plan is also written to ``league_requests`` in ``out_dir``, with ids above the existing request ids,
    so that ``out_dir`` can be passed to ``ingest_leagues`` as its ``requests_dir``.
    """
    tables = Tables(spark, data_dir)
    requests = tables["league_requests"]
    plan = materialize(leagues.find_missing_weeks(requests, tables["games"]))
    next_request_id = requests.agg(F.max("request_id") + 1).scalar()
    backfill_requests = plan.withColumn(
        "request_id", next_request_id + F.monotonically_increasing_id()
    )
    Tables.for_output(spark, out_dir).create(
        league_requests=backfill_requests.select(SCHEMAS["league_requests"].names)
    )
    return plan
