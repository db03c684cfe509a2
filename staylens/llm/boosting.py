"""Gradient-boosted trees for binary classification with monotonic constraints, in numpy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from staylens.llm.ragged import slice_by_weight

_CELLS_PER_STEP = 2**18


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays with one entry per node.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves, so every traversal takes exactly ``depth`` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row. NaN is treated as the lowest value."""
        margins = np.full(len(features), self.bias)
        for batch in slice_by_weight(
            np.full(len(features), len(self.roots)), _CELLS_PER_STEP
        ):
            rows = features[batch]
            nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
            for _ in range(self.depth):
                feature_values = np.take_along_axis(rows, self.feature[nodes], axis=1)
                nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
            margins[batch] += self.value[nodes].sum(axis=1)
        return sigmoid(margins)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting on the logistic loss with histogram-based splits."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 128
    penalty: float = 1.0
    min_gain: float = 0.1

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest to binary labels. With no training rows, it always predicts 0.5.

        ``constraints`` holds one monotonic constraint per feature: the score is non-decreasing in
        that feature for 1, non-increasing for -1, and unconstrained for 0.
        """
        positives = labels.sum()
        bias = float(np.log((positives + 1) / (len(labels) - positives + 1)))
        builder = _TreeBuilder(
            self, features, np.asarray(constraints), np.full(len(labels), bias)
        )
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        feature, threshold, left, value = map(np.array, zip(*builder.nodes))
        return Forest(
            bias, self.depth, np.array(roots), feature, threshold, left, value
        )


class _TreeBuilder:
    """Builds trees as (feature, threshold, left, value) nodes and tracks each row's margin."""

    def __init__(
        self,
        config: BoostingConfig,
        features: np.ndarray,
        constraints: np.ndarray,
        margins: np.ndarray,
    ):
        self.settings = config
        self.trends = constraints
        self.margins = margins
        self.nodes: list[tuple | None] = []
        columns = np.where(np.isnan(features), -np.inf, features).T
        self.cuts = [_quantile_thresholds(column, config.bins) for column in columns]
        self.binned = np.column_stack(list(map(np.searchsorted, self.cuts, columns)))
        self.cells = self.binned + config.bins * np.arange(len(constraints))

    def add_tree(self, labels: np.ndarray) -> int:
        probs = sigmoid(self.margins)
        grad_hess = np.stack([labels - probs, probs * (1 - probs)])
        root = self._reserve(1)
        self._grow(root, np.arange(len(labels)), grad_hess, 0, (-np.inf, np.inf))
        return root

    def _reserve(self, count: int) -> int:
        self.nodes += [None] * count
        return len(self.nodes) - count

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        bounds: tuple,
    ):
        """Grow a subtree, clipping leaf steps to ``bounds`` to keep monotonicity across splits."""
        split = (
            self._best_split(rows, grad_hess, bounds)
            if depth < self.settings.depth
            else None
        )
        if split is None:
            step, _ = self._newton_step(grad_hess.sum(axis=1), bounds)
            self.nodes[node] = (0, np.inf, node, self.settings.learning_rate * step)
            self.margins[rows] += self.settings.learning_rate * step
            return
        feature, split_bin, midpoint = split
        left = self._reserve(2)
        self.nodes[node] = (feature, self.cuts[feature][split_bin], left, 0.0)
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            self.trends[feature]
        ]
        goes_right = self.binned[rows, feature] > split_bin
        for side, mask in enumerate((~goes_right, goes_right)):
            self._grow(
                left + side,
                rows[mask],
                grad_hess[:, mask],
                depth + 1,
                child_bounds[side],
            )

    def _best_split(
        self, rows: np.ndarray, grad_hess: np.ndarray, bounds: tuple
    ) -> tuple | None:
        """Return the best (feature, last left bin, midpoint of the child steps), or None."""
        shape = len(self.trends), self.settings.bins
        bin_ids = self.cells[rows].ravel()
        hists = [
            np.bincount(bin_ids, row.repeat(shape[0]), shape[0] * shape[1])
            for row in grad_hess
        ]
        left_sums = np.reshape(hists, (2, *shape)).cumsum(axis=2)
        total = left_sums[:, :, -1:]
        left_step, left_gain = self._newton_step(left_sums, bounds)
        right_step, right_gain = self._newton_step(total - left_sums, bounds)
        gain = left_gain + right_gain - self._newton_step(total, bounds)[1]
        gain[self.trends[:, None] * (right_step - left_step) < 0] = 0
        best = np.unravel_index(gain.argmax(), shape)
        if gain[best] <= self.settings.min_gain:
            return None
        return *best, (left_step[best] + right_step[best]) / 2

    def _newton_step(
        self, sums: np.ndarray, bounds: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step clipped to ``bounds`` and its estimated loss reduction."""
        neg_gradient = sums[0]
        hessian = sums[1] + self.settings.penalty
        step = np.clip(neg_gradient / hessian, *bounds)
        return step, neg_gradient * step - 0.5 * hessian * step**2


def _quantile_thresholds(column: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than ``bins`` quantile thresholds, each midway between two observed values."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    quantile = (np.cumsum(counts) - counts) * bins // len(column)
    return midpoints[np.diff(quantile) > 0]
