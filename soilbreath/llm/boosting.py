"""Gradient-boosted trees for binary classification, fit on a bounded sample and scored in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from soilbreath.llm.arrays import sigmoid

_MAX_CUTS = 63
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1e-3


class Branch(NamedTuple):
    """A split node. Rows with a feature value <= `threshold` go to `low`. Leaves are floats."""

    feature: int
    threshold: float
    low: "Branch | float"
    high: "Branch | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log-odds as `base` plus one leaf value from each tree."""

    features: tuple[str, ...]
    base: float
    trees: tuple[Branch | float, ...]

    def probability(self) -> Column:
        """Return the probability of class 1 as a Catalyst expression over the feature columns."""
        margin = " + ".join(self._as_sql(tree) for tree in (self.base, *self.trees))
        return F.expr(f"1 / (1 + exp(-({margin})))")

    def _as_sql(self, node: Branch | float) -> str:
        if isinstance(node, float):
            return f"{node!r}D"
        condition = f"`{self.features[node.feature]}` <= {node.threshold!r}D"
        return f"if({condition}, {self._as_sql(node.low)}, {self._as_sql(node.high)})"


def fit_boosted_trees(
    feature_names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits.

    Ties go to the first candidate split. Unless both classes are present, the model has no trees
    and predicts the smoothed log-odds of the labels.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(tuple(feature_names), base_margin, ())
    cuts = [_cut_points(column) for column in values.T]
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(cuts, values.T)])
    margins = np.full(len(labels), base_margin)

    def grow_tree(rows: np.ndarray, depth: int) -> Branch | float:
        probabilities = sigmoid(margins[rows])
        gradients = probabilities - labels[rows]
        hessians = probabilities * (1 - probabilities)
        gains = _split_gains(bins[rows], gradients, hessians) if depth else np.zeros(1)
        if gains.max() < _MIN_GAIN:
            leaf_value = float(
                -learning_rate * gradients.sum() / (hessians.sum() + _LEAF_PENALTY)
            )
            margins[rows] += leaf_value
            return leaf_value
        feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
        is_low = bins[rows, feature] <= split_bin
        low = grow_tree(rows[is_low], depth - 1)
        high = grow_tree(rows[~is_low], depth - 1)
        return Branch(feature, float(cuts[feature][split_bin]), low, high)

    trees = [grow_tree(np.arange(len(labels)), max_depth) for _ in range(n_trees)]
    return BoostedTrees(tuple(feature_names), base_margin, tuple(trees))


def _cut_points(values: np.ndarray) -> np.ndarray:
    levels = np.unique(values)
    if len(levels) > _MAX_CUTS:
        levels = np.unique(np.quantile(values, np.linspace(0, 1, _MAX_CUTS + 1)))
    return (levels[:-1] + levels[1:]) / 2


def _split_gains(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the loss reduction from splitting after each bin of each feature."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [np.bincount(column, weights, _MAX_CUTS + 1) for column in bins.T], axis=1
        )

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + _LEAF_PENALTY)

    low = cumulative_histograms(gradients), cumulative_histograms(hessians)
    total = gradients.sum(), hessians.sum()
    return (
        score_leaf(*low)
        + score_leaf(total[0] - low[0], total[1] - low[1])
        - score_leaf(*total)
    )
