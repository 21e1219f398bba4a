import math

import numpy as np
import pytest

from tests.compare import sorted_rows
from tests.llm.corpora import create_df
from touchline.llm.boosting import fit_boosted_trees, probability


def predict_probabilities(
    spark, trees: list, features: list[list[float]]
) -> list[float]:
    features_df = create_df(
        spark, list(enumerate(features)), "number long, features array<double>"
    )
    return [
        prob
        for _, prob in sorted_rows(
            features_df.select("number", probability(trees, "features").alias("chance"))
        )
    ]


def test_single_boosting_round_matches_manual_calculation(spark):
    features = np.array([[7.0, i] for i in range(12)])
    trees = fit_boosted_trees(features, np.arange(12) >= 6, n_trees=1, depth=3)
    leaf_value = 0.2 * (6 * 0.5) / (6 * 0.25 + 1)
    assert trees[0] == pytest.approx([1, 5.5, -leaf_value, leaf_value])
    expected = [1 / (1 + math.exp(leaf_value)), 1 / (1 + math.exp(-leaf_value))]
    assert predict_probabilities(
        spark, trees, [[0.0, 5.5], [0.0, 5.6]]
    ) == pytest.approx(expected)


def test_learns_interaction_between_small_magnitude_features(spark):
    features = np.random.default_rng(1).uniform(-1e-7, 1e-7, (1_500, 3))
    labels = (features[:, 0] > 3e-8) ^ (features[:, 1] > -2e-8)
    trees = fit_boosted_trees(features[:1_000], labels[:1_000], n_trees=20, depth=3)
    predicted = (
        np.array(predict_probabilities(spark, trees, features[1_000:].tolist())) > 0.5
    )
    assert (predicted == labels[1_000:]).mean() > 0.97


def test_constant_features_predict_base_rate(spark):
    trees = fit_boosted_trees(np.ones((40, 2)), np.arange(40) < 10, n_trees=40, depth=2)
    assert predict_probabilities(spark, trees, [[1.0, 1.0]]) == pytest.approx(
        [0.25], abs=1e-3
    )
