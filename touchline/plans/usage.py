"""Jobs that analyze bonus usage and effectiveness across all leagues."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import leagues, usage
from touchline.plans.inputs import load_clean_matches
from touchline.sources.tables import Tables


def bonus_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results with and without each bonus, at home and away."""
    return usage.compute_bonus_effect(load_clean_matches(Tables(spark, data_dir)))


def bonus_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match outcomes for each pair of opposing bonuses, such as a mirror against each other card."""
    return usage.compute_bonus_matchups(load_clean_matches(Tables(spark, data_dir)))


def bonus_usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bonus usage by league size, week and bonus, with all subtotals."""
    tables = Tables(spark, data_dir)
    return usage.build_usage_cube(
        load_clean_matches(tables),
        leagues.get_division_sizes(tables["league_requests"]),
    )


def bonus_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often teams follow one bonus with another, and the gap between the two."""
    return usage.compute_bonus_transitions(load_clean_matches(Tables(spark, data_dir)))


def card_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of cards that managers play together, with their lift."""
    tables = Tables(spark, data_dir)
    return usage.card_combinations(tables["scoreboards"], tables["bonus_cards"])
