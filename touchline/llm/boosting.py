"""Gradient-boosted trees for binary classification, fitted on a sample in one task and scored as a Spark expression."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Either a leaf's log-odds or a split: [feature index, threshold, left subtree (<=), right subtree (>)].
Tree = float | list

LEARNING_RATE = 0.2
MIN_LEAF_EXAMPLES = 5

# Added to each leaf's Hessian sum, which shrinks leaves with little support towards 0.
L2_REGULARIZATION = 1.0


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees that each take a Newton step on the logistic loss. ``features`` has one row per example."""
    columns = features.T.copy()
    log_odds = np.zeros(len(labels))

    def grow_tree(
        sorted_idx: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> Tree:
        """Grow a subtree. ``sorted_idx`` has one row per feature: the node's example indices sorted by that feature."""
        split = remaining_depth and _find_best_split(
            np.take_along_axis(columns, sorted_idx, 1),
            residuals[sorted_idx],
            hessians[sorted_idx],
        )
        if not split:
            leaf_value = float(
                LEARNING_RATE
                * residuals[sorted_idx[0]].sum()
                / (hessians[sorted_idx[0]].sum() + L2_REGULARIZATION)
            )
            log_odds[sorted_idx[0]] += leaf_value
            return leaf_value
        feature, threshold = split
        is_left = columns[feature][sorted_idx] <= threshold
        children = (
            sorted_idx[mask].reshape(len(columns), -1) for mask in (is_left, ~is_left)
        )
        return [
            feature,
            threshold,
            *[
                grow_tree(child_idx, residuals, hessians, remaining_depth - 1)
                for child_idx in children
            ],
        ]

    trees = []
    root_idx = np.argsort(columns, kind="stable")
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        trees.append(grow_tree(root_idx, labels - probs, probs * (1 - probs), depth))
    return trees


def probability(trees: list[Tree], features_col: str) -> Column:
    """Return the predicted positive-class probability for the feature array in ``features_col``."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, float):
            return f"{tree!r}D"
        feature, threshold, left, right = tree
        return f"if({features_col}[{feature}] <= {threshold!r}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

    return 1 / (1 + F.exp(-F.expr(" + ".join(map(tree_to_sql, [0.0, *trees])))))


def _find_best_split(
    sorted_values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold with the highest gain, or None if none lowers the loss. Ties go to the first."""
    n_examples = sorted_values.shape[1]
    if n_examples < 2 * MIN_LEAF_EXAMPLES:
        return None
    last_left_idx = np.arange(MIN_LEAF_EXAMPLES - 1, n_examples - MIN_LEAF_EXAMPLES)
    prefix_sums = np.cumsum([residuals, hessians], axis=2)
    left_sums = prefix_sums[..., last_left_idx]
    total_sums = prefix_sums[..., -1:]
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + L2_REGULARIZATION)
        for sums in (left_sums, total_sums - left_sums, total_sums)
    )
    gain = np.where(
        sorted_values[:, last_left_idx] < sorted_values[:, last_left_idx + 1],
        left_score + right_score - parent_score,
        0,
    ).round(6)
    feature, split_idx = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, split_idx] <= 0:
        return None
    return int(feature), float(
        sorted_values[
            feature, last_left_idx[split_idx] : last_left_idx[split_idx] + 2
        ].mean()
    )
