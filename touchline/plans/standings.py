"""Jobs that analyze match results: league tables, luck, streaks, records and ratings.

Fixtures between two different teams are deduplicated, using each side's maximum stored goal total.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import PAIRING_KEY
from touchline.models import forecast
from touchline.operators import history, outlook, ratings, schedules, standings
from touchline.plans.inputs import load_results_by_division
from touchline.sources.storage import materialize
from touchline.sources.tables import Tables


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table of every division, ranked by points, goal difference and goals scored."""
    return standings.build_league_table(
        *load_results_by_division(Tables(spark, data_dir))
    )


def standings_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly standings of every division, with each team's change in rank."""
    return standings.build_weekly_tables(
        *load_results_by_division(Tables(spark, data_dir))
    )


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which teams have clinched their division, are still in contention, or are eliminated."""
    tables = Tables(spark, data_dir)
    results = history.get_final_results(tables["games"], per=PAIRING_KEY)
    return outlook.title_race(
        results, schedules.get_scheduled_pairings(tables["fixture_list"])
    )


def season_forecast(
    spark: SparkSession, data_dir: str, trials: int = forecast.DEFAULT_TRIALS
) -> DataFrame:
    """Estimate each team's probability of finishing first or last over the possible outcomes of the remaining fixtures."""
    tables = Tables(spark, data_dir)
    results = materialize(history.get_final_results(tables["games"], per=PAIRING_KEY))
    return forecast.forecast_season(
        results, schedules.get_scheduled_pairings(tables["fixture_list"]), trials
    )


def luckiest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure luck as actual points versus the expected points for the same goals against every opponent that week."""
    return standings.compute_luck(*load_results_by_division(Tables(spark, data_dir)))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks and its recent form."""
    return standings.compute_streaks(*load_results_by_division(Tables(spark, data_dir)))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of each pair of clubs that met in a league, across seasons and divisions."""
    return standings.head_to_head(
        history.get_final_results(Tables(spark, data_dir)["games"])
    )


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each club's movement between consecutive seasons: promoted, relegated, stayed or gone."""
    return standings.division_moves(Tables(spark, data_dir)["games"])


def club_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating over all seasons of its league."""
    return ratings.elo(history.get_final_results(Tables(spark, data_dir)["games"]))


def schedule_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings adjusted for strength of schedule, so they are comparable even mid-season."""
    return ratings.schedule_adjusted(
        history.get_final_results(Tables(spark, data_dir)["games"])
    )
