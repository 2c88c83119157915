"""Gradient-boosted trees for binary classification, trained on a bounded sample and scored as Spark expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_L2_PENALTY = 1.0
MIN_GAIN = 1e-3


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 3
    feature_share: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SplitCondition:
    """A predicate on a decision path that compares one feature with a threshold."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: Sequence):
        """Evaluate the condition on Spark columns or NumPy arrays, one per feature."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf holding log-odds or a split with `lower` and `higher` subtrees."""

    value: float = 0.0
    feature: int | None = None
    threshold: float = 0.0
    lower: "Tree | None" = None
    higher: "Tree | None" = None

    def column(self, features: Sequence[Column]) -> Column:
        """Compile the tree to nested CASE expressions."""
        if self.feature is None:
            return F.lit(self.value)
        is_lower = features[self.feature] <= self.threshold
        return F.when(is_lower, self.lower.column(features)).otherwise(
            self.higher.column(features)
        )

    def paths(
        self, prefix: tuple[SplitCondition, ...] = ()
    ) -> Iterator[tuple[SplitCondition, ...]]:
        """Yield the decision path to every non-root node."""
        if self.feature is not None:
            for is_above, child in ((False, self.lower), (True, self.higher)):
                path = (*prefix, SplitCondition(self.feature, is_above, self.threshold))
                yield path
                yield from child.paths(path)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble that predicts log-odds as an intercept plus the sum of its tree outputs."""

    intercept: float
    trees: tuple[Tree, ...]

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability of label 1."""
        return logistic(self.intercept, [tree.column(features) for tree in self.trees])


def logistic(intercept: float, terms: Sequence[Column]) -> Column:
    """Convert a sum of log-odds to a probability. Terms are summed pairwise to keep the expression tree shallow."""
    terms = [F.lit(intercept), *terms]
    while len(terms) > 1:
        terms = [sum(terms[i + 1 : i + 2], terms[i]) for i in range(0, len(terms), 2)]
    return 1 / (1 + F.exp(-terms[0]))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log-odds of label 1, which is finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. `features` has shape (n_features, n_samples)."""
    rng = np.random.default_rng(params.seed)
    order = np.argsort(features, axis=1, kind="stable")
    log_odds = np.full(len(labels), prior_log_odds(labels))
    trees = []
    for _ in range(params.trees):
        feature_subset = rng.permutation(len(features))[
            : max(1, round(params.feature_share * len(features)))
        ]
        probs = sigmoid(log_odds)
        builder = _TreeBuilder(
            features, feature_subset, labels - probs, probs * (1 - probs), params
        )
        tree = builder.grow(order[feature_subset], params.depth)
        if tree.feature is not None:
            trees.append(tree)
            log_odds += builder.fitted
    return BoostedTrees(prior_log_odds(labels), tuple(trees))


class _TreeBuilder:
    """Builds one tree using exact greedy splits and records each sample's prediction in `fitted`."""

    def __init__(
        self,
        features: np.ndarray,
        feature_subset: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        params: BoostingParams,
    ):
        self.features = features
        self.offered = feature_subset
        self.boosting = params
        self.residual, self.curvature = residual, hessian
        self.fitted = np.zeros(len(residual))

    def grow(self, order: np.ndarray, depth: int) -> Tree:
        """Build a subtree. Each row of `order` holds the node's sample indices, sorted by one candidate feature."""
        split = (
            self._best_split(order)
            if depth and order.shape[1] >= 2 * self.boosting.min_leaf_rows
            else None
        )
        if split is None:
            newton_step = self.residual[order[0]].sum() / (
                self.curvature[order[0]].sum() + LEAF_L2_PENALTY
            )
            self.fitted[order[0]] = value = float(
                self.boosting.learning_rate * newton_step
            )
            return Tree(value)
        feature, threshold = split
        is_lower = self.features[feature][order] <= threshold
        lower, higher = (
            self.grow(order[mask].reshape(len(order), -1), depth - 1)
            for mask in (is_lower, ~is_lower)
        )
        return Tree(0.0, feature, threshold, lower, higher)

    def _best_split(self, order: np.ndarray) -> tuple[int, float] | None:
        def score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return residual**2 / (hessian + LEAF_L2_PENALTY)

        values = self.features[self.offered[:, None], order]
        residual = self.residual[order].cumsum(axis=1)
        hessian = self.curvature[order].cumsum(axis=1)
        totals = residual[0, -1], hessian[0, -1]
        gain = (
            score(residual, hessian)
            + score(totals[0] - residual, totals[1] - hessian)
            - score(*totals)
        )[:, :-1]
        n_lower = np.arange(1, order.shape[1])
        gain *= (values[:, :-1] < values[:, 1:]) & (
            np.minimum(n_lower, n_lower[::-1]) >= self.boosting.min_leaf_rows
        )
        feature_idx, split_idx = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature_idx, split_idx] < MIN_GAIN:
            return None
        low, high = values[feature_idx, split_idx : split_idx + 2]
        return int(self.offered[feature_idx]), float(
            min((low + high) / 2, np.nextafter(high, low))
        )
