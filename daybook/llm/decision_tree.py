"""A binary decision tree classifier for labelled datasets of a few hundred rows."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows whose feature is at most `threshold` go to `low`, the rest to `high`."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


type Tree = Split | bool


def fit_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Tree:
    """Fit a tree by greedily choosing the split that minimizes Gini impurity."""

    def split_impurity(split: tuple[int, float]) -> float:
        is_low = features[:, split[0]] <= split[1]
        return _weighted_gini_impurity(labels[is_low]) + _weighted_gini_impurity(
            labels[~is_low]
        )

    candidate_splits = [
        (feature, (low + high) / 2)
        for feature, column in enumerate(features.T)
        for low, high in pairwise(sorted(set(column.tolist())))
    ]
    if not (max_depth and candidate_splits and _weighted_gini_impurity(labels)):
        return bool(labels.mean() >= 0.5)
    feature, threshold = min(candidate_splits, key=split_impurity)
    is_low = features[:, feature] <= threshold
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1)
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the label of each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, predict(tree.low, features), predict(tree.high, features))


def _weighted_gini_impurity(labels: np.ndarray) -> float:
    """Return the Gini impurity, weighted by the number of rows."""
    return labels.sum() * (1 - labels.mean())
