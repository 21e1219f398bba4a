"""Cluster teams by bonus spending style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import TEAM_KEY, WEEK_COLUMN
from touchline.operators.ledger import played_any_bonus
from touchline.operators.sides import unpivot_sides
from touchline.sources.storage import materialize

STYLE_FEATURES = ["play_rate", "late_share", "home_share"]
MIN_APPEARANCES = 6


def build_spending_profiles(matches: DataFrame) -> DataFrame:
    """Compute each team's bonus play rate and the shares of its plays made late in the season and at home.

    Only teams with at least ``MIN_APPEARANCES`` clean matches and at least one bonus play are included.
    """
    weekly_counts = (
        unpivot_sides(matches)
        .groupBy(*TEAM_KEY, WEEK_COLUMN)
        .agg(
            F.count("*").alias("appearances"),
            F.count_if(played_any_bonus()).alias("plays"),
            F.count_if(played_any_bonus() & (F.col("side") == "home")).alias(
                "home_plays"
            ),
        )
    )
    team_window = Window.partitionBy(*TEAM_KEY)
    after_mean_week = F.col(WEEK_COLUMN) * F.sum("appearances").over(
        team_window
    ) > F.sum(F.col(WEEK_COLUMN) * F.col("appearances")).over(team_window)
    return (
        weekly_counts.withColumn("late", after_mean_week)
        .groupBy(*TEAM_KEY)
        .agg(
            F.sum("appearances").alias("appearances"),
            F.expr("sum(plays) / sum(appearances) AS play_rate"),
            F.expr("try_divide(sum(if(late, plays, 0)), sum(plays)) AS late_share"),
            F.expr("try_divide(sum(home_plays), sum(plays)) AS home_share"),
        )
        .filter((F.col("appearances") >= MIN_APPEARANCES) & (F.col("play_rate") > 0))
        .drop("appearances")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster``.

    Profiles are ratios of small counts, so their cardinality stays low regardless of the number of teams. The
    model is fitted on the distinct profiles, weighted by team count.
    """
    features = array_to_vector(F.array(*STYLE_FEATURES)).alias("features")
    weighted_profiles = materialize(
        profiles.groupBy(*STYLE_FEATURES).count().orderBy(*STYLE_FEATURES)
    )
    if weighted_profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        predictionCol="cluster",
        maxIter=50,
        tol=1e-3,
        solver="row",
    )
    model = estimator.fit(weighted_profiles.select(features, "count"))
    return model.transform(profiles.select("*", features)).drop("features")


def compute_cluster_centres(clustered_profiles: DataFrame) -> DataFrame:
    """Return each cluster's mean profile and team count."""
    means = [F.avg(name).alias(name) for name in STYLE_FEATURES]
    return clustered_profiles.groupBy("cluster").agg(
        *means, F.count("*").alias("teams")
    )
