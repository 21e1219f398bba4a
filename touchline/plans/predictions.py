"""Jobs that train models on the history. Each predictive job writes its held-out score to ``model_report``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import FIXTURE_KEY
from touchline.models import examples, fitting, recommendations, styles
from touchline.operators import scorers
from touchline.plans.inputs import (
    load_clean_matches_by_division,
    join_matches_to_divisions,
    load_matches_and_division_sizes,
    load_results_by_division,
)
from touchline.sources.storage import materialize
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)


def _write_report(spark: SparkSession, out_dir: str | None, report: DataFrame) -> None:
    (written_report,) = Tables.for_output(spark, out_dir).create(model_report=report)
    if log.isEnabledFor(logging.INFO):
        log.info("Held-out score: %s", written_report.first().asDict())


def match_outcome_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on both teams' past results and predict win, draw and loss probabilities for each division's latest week."""
    dataset = materialize(
        examples.build_outcome_examples(
            *load_results_by_division(Tables(spark, data_dir))
        )
    )
    predictions = fitting.fit_predict_classifier(
        dataset, examples.OUTCOME_FEATURES, len(examples.OUTCOME_COLUMNS)
    )
    _write_report(
        spark,
        out_dir,
        fitting.log_loss_report(dataset, predictions, len(examples.OUTCOME_COLUMNS)),
    )
    probability_columns = [
        F.col("chances")[label].alias(name)
        for label, name in enumerate(examples.OUTCOME_COLUMNS)
    ]
    return predictions.select(*FIXTURE_KEY, *probability_columns)


def expected_goals_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a regressor for each side's expected goals, using both teams' past results and the bonuses in play.

    Returns predictions for both sides of the matches in each division's latest week.
    """
    dataset = materialize(
        examples.build_goal_examples(
            *load_clean_matches_by_division(Tables(spark, data_dir))
        )
    )
    predictions = fitting.fit_predict_regressor(dataset, examples.GOAL_FEATURES)
    _write_report(spark, out_dir, fitting.squared_error_report(dataset, predictions))
    return predictions.selectExpr(
        "match_id", "side", "team_id", "label AS goals", "expected AS expected_goals"
    )


def bonus_play_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict whether a team will play a bonus, based on its remaining bonuses and past play.

    Trains on earlier seasons and returns predictions for both sides of the matches in each league's latest season.
    """
    tables = Tables(spark, data_dir)
    clean_matches, divisions = load_matches_and_division_sizes(tables)
    # Hold out whole divisions to avoid shuffling all of a league's examples into one task.
    divisions = fitting.hold_out_latest(divisions, ["league_id"], "season_nb")
    matches, is_skewed = join_matches_to_divisions(tables, clean_matches, divisions)
    dataset = materialize(
        examples.build_play_examples(matches, tables["bonus_rules"], is_skewed)
    )
    predictions = fitting.fit_predict_classifier(
        dataset, examples.PLAY_FEATURES, labels=2
    )
    _write_report(
        spark, out_dir, fitting.log_loss_report(dataset, predictions, labels=2)
    )
    return predictions.selectExpr(
        "match_id",
        "side",
        "team_id",
        "label = 1 AS played",
        "chances[1] AS probability",
    )


def bonus_style_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster teams into four styles by the frequency, timing and home share of their bonus spending.

    Writes each cluster's centre and size to ``style_centres`` in ``out_dir``.
    """
    matches, _ = load_clean_matches_by_division(Tables(spark, data_dir))
    clustered = styles.cluster_profiles(
        materialize(styles.build_spending_profiles(matches))
    )
    Tables.for_output(spark, out_dir).create(
        style_centres=styles.compute_cluster_centres(clustered)
    )
    return clustered


def _load_team_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    listings = scorers.get_team_listings(tables["scoreboards"], tables["scorers"])
    all_teams = scorers.get_team_managers(tables["scoreboards"])
    return materialize(
        listings.unionByName(all_teams, allowMissingColumns=True).distinct()
    )


def scorer_recommendations(
    spark: SparkSession, data_dir: str, picks: int = 5
) -> DataFrame:
    """Recommend footballers for each team's next squad, based on the scorers of similar teams."""
    return recommendations.recommend_footballers(
        _load_team_listings(spark, data_dir), picks
    )


def scorer_recommendation_quality(
    spark: SparkSession, data_dir: str, picks: int = 5
) -> DataFrame:
    """Evaluate the recommendation hit rate on held-out scorers against a popularity baseline."""
    return recommendations.evaluate_hit_rates(
        _load_team_listings(spark, data_dir), picks
    )
