"""Gradient-boosted trees for binary classification, scored as a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A decision tree node. Rows with ``feature <= cut`` go to ``low``. Leaves are logits."""

    feature: str
    cut: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting trainer using Newton steps on the logistic loss (Friedman, 2001).

    Attributes:
        trees: Number of trees, each fitted to the residuals of the previous ones.
        depth: Maximum tree depth.
        learning_rate: Shrinkage factor applied to each step.
        bins: Maximum number of candidate thresholds per feature, taken at its quantiles.
        ridge: L2 penalty on leaf logits.
        min_gain: Minimum loss reduction required to split a node.
    """

    trees: int = 30
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    ridge: float = 1.0
    min_gain: float = 1.0

    def fit(
        self, feature_names: list[str], samples: np.ndarray, labels: np.ndarray
    ) -> list[Split | float]:
        """Fit trees whose logits sum to the log odds of label 1. The first entry is the prior."""
        ensemble = [
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        ]
        if len(np.unique(labels)) < 2:
            return ensemble
        quantiles = np.linspace(0, 1, self.bins)
        thresholds = np.quantile(samples, quantiles, axis=0, method="lower").T
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(thresholds, samples.T)]
        )
        bin_ids = binned + self.bins * np.arange(len(feature_names))
        logits = np.full(len(samples), ensemble[0])

        def cumulative_histogram(
            row_indices: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            weights = values[row_indices].repeat(len(feature_names))
            histogram = np.bincount(
                bin_ids[row_indices].ravel(), weights, thresholds.size
            )
            return histogram.reshape(thresholds.shape).cumsum(axis=1)

        def build_tree(
            row_indices: np.ndarray, probs: np.ndarray, depth: int
        ) -> Split | float:
            neg_grad = cumulative_histogram(row_indices, labels - probs)
            hess = cumulative_histogram(row_indices, probs * (1 - probs))
            neg_grad_sum = neg_grad[0, -1]
            hess_sum = hess[0, -1] + self.ridge
            scores = neg_grad**2 / (hess + self.ridge) + (
                neg_grad_sum - neg_grad
            ) ** 2 / (hess_sum - hess)
            if (
                depth == 0
                or scores.max() - neg_grad_sum**2 / hess_sum < 2 * self.min_gain
            ):
                leaf_value = float(self.learning_rate * neg_grad_sum / hess_sum)
                logits[row_indices] += leaf_value
                return leaf_value
            feature_idx, bin_idx = np.unravel_index(scores.argmax(), scores.shape)
            is_low = binned[row_indices, feature_idx] <= bin_idx
            children = (
                build_tree(row_indices[mask], probs, depth - 1)
                for mask in (is_low, ~is_low)
            )
            return Split(
                feature_names[feature_idx],
                float(thresholds[feature_idx, bin_idx]),
                *children,
            )

        for _ in range(self.trees):
            ensemble.append(
                build_tree(
                    np.arange(len(samples)), 1 / (1 + np.exp(-logits)), self.depth
                )
            )
        return ensemble


def probability_sql(ensemble: Sequence[Split | float]) -> str:
    """Return SQL for the probability of label 1, using feature names as column names."""
    return f"1 / (1 + exp(-({' + '.join(map(_tree_sql, ensemble))})))"


def _tree_sql(tree: Split | float) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    return f"IF({tree.feature} <= {tree.cut!r}D, {_tree_sql(tree.low)}, {_tree_sql(tree.high)})"
