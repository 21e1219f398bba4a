"""Training and evaluation of the predictive models.

``examples`` have numeric feature columns, a ``label`` and ``is_test``. Models are trained on the non-test rows
plus one all-zero example per label, so fitting succeeds even when there is no training data.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import with_group_aggregates

RIDGE_PENALTY = 0.001

# Probability mass spread uniformly over the labels, so that no predicted probability is exactly 0 or 1.
PROBABILITY_EPSILON = 0.0001


def hold_out_latest(
    df: DataFrame, group_cols: list[str], time_col: str, skewed: bool = True
) -> DataFrame:
    """Add ``is_test``, which is true for rows with the latest ``time_col`` in their group."""
    with_latest = with_group_aggregates(
        df, group_cols, {"latest": f"max({time_col})"}, skewed
    )
    return with_latest.withColumn("is_test", F.col(time_col) == F.col("latest")).drop(
        "latest"
    )


def _assemble_features(feature_cols: list[str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>"))


def _build_training_set(
    examples: DataFrame, feature_cols: list[str], labels: int
) -> DataFrame:
    zero_examples = examples.sparkSession.range(labels, numPartitions=1).selectExpr(
        "id", *["0"] * len(feature_cols)
    )
    train_df = (
        examples.filter("NOT is_test")
        .select("label", *feature_cols)
        .union(zero_examples)
    )
    return train_df.select("label", _assemble_features(feature_cols).alias("features"))


def fit_predict_classifier(
    examples: DataFrame, feature_cols: list[str], labels: int
) -> DataFrame:
    """Fit a logistic regression and return the test examples with ``chances``, an array of class probabilities."""
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    model = estimator.fit(_build_training_set(examples, feature_cols, labels))
    predictions = model.transform(
        examples.filter("is_test").withColumn(
            "features", _assemble_features(feature_cols)
        )
    )
    probabilities = F.transform(
        vector_to_array("probability"),
        lambda p: p * (1 - PROBABILITY_EPSILON) + PROBABILITY_EPSILON / labels,
    )
    return predictions.select(*examples.columns, probabilities.alias("chances"))


def fit_predict_regressor(examples: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Fit a linear regression in one pass and return the test examples with a non-negative prediction, ``expected``."""
    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    model = estimator.fit(_build_training_set(examples, feature_cols, labels=2))
    predictions = model.transform(
        examples.filter("is_test").withColumn(
            "features", _assemble_features(feature_cols)
        )
    )
    return predictions.select(
        *examples.columns, F.greatest("prediction", F.lit(0.0)).alias("expected")
    )


def _build_metric_report(
    predictions: DataFrame, metric_name: str, model_loss: Column, baseline_loss: Column
) -> DataFrame:
    mean_losses = predictions.agg(
        F.count("*").alias("test_rows"),
        F.avg(model_loss).alias("model"),
        F.avg(baseline_loss).alias("baseline"),
    )
    return mean_losses.selectExpr(
        f"'{metric_name}' AS measure",
        "*",
        "1 - try_divide(model, baseline) AS improvement",
    )


def log_loss_report(
    examples: DataFrame, predictions: DataFrame, labels: int
) -> DataFrame:
    """Report mean log loss on the test set against a baseline that predicts the training class frequencies."""
    class_priors = [
        F.avg((F.col("label") == label).cast("int")) for label in range(labels)
    ]
    predictions = predictions.withColumn(
        "shares", examples.filter("NOT is_test").agg(F.array(*class_priors)).scalar()
    )
    return _build_metric_report(
        predictions,
        "log_loss",
        -F.ln(F.get("chances", "label")),
        -F.ln(F.get("shares", "label")),
    )


def squared_error_report(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Report mean squared error on the test set against a baseline that predicts the training mean."""
    predictions = predictions.withColumn(
        "mean", examples.filter("NOT is_test").agg(F.avg("label")).scalar()
    )
    model_loss, baseline_loss = (
        (F.col("label") - F.col(prediction_col)) ** 2
        for prediction_col in ("expected", "mean")
    )
    return _build_metric_report(predictions, "squared_error", model_loss, baseline_loss)
