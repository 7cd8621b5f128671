"""Gradient-boosted trees small enough to run inference in the task that reads the text.

The trees are oblivious (all nodes at a level share one split), so the whole ensemble is evaluated
with one comparison and one table lookup.
"""

import dataclasses

import numpy as np

_CUTS, _RIDGE = 31, 1.0


@dataclasses.dataclass(frozen=True)
class BoostedTrees:
    """Oblivious tree ensemble with a feature and threshold per level and log-odds per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, splitting at feature quantiles."""
        thresholds = [_candidate_thresholds(column) for column in samples.T]
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, samples.T)
        ]
        model = cls(
            np.zeros((num_trees, depth), int),
            np.zeros((num_trees, depth)),
            np.zeros((num_trees, 2**depth)),
        )
        log_odds = np.zeros(len(samples))
        for tree in range(num_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids = np.zeros(len(samples), int)
            for level in range(depth):
                gains = [
                    _split_gains(
                        leaf_ids,
                        2**level,
                        feature_bins,
                        len(edges) + 1,
                        residuals,
                        hessians,
                    )
                    for feature_bins, edges in zip(bins, thresholds)
                ]
                feature = int(np.argmax([gain.max() for gain in gains]))
                split_index = int(np.argmax(gains[feature]))
                model.features[tree, level] = feature
                model.thresholds[tree, level] = thresholds[feature][split_index]
                leaf_ids |= (bins[feature] > split_index) << level
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = learning_rate * residual_sums / (hessian_sums + _RIDGE)
            log_odds += model.leaves[tree, leaf_ids]
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        num_trees, depth = self.features.shape
        leaf_ids = (samples[:, self.features] > self.thresholds) @ (
            1 << np.arange(depth)
        )
        return 1 / (
            1 + np.exp(-self.leaves[np.arange(num_trees), leaf_ids].sum(axis=1))
        )


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) <= _CUTS:
        return values
    return np.unique(np.quantile(column, np.linspace(0, 1, _CUTS), method="lower"))


def _split_gains(
    leaf_ids: np.ndarray,
    num_leaves: int,
    bins: np.ndarray,
    num_bins: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the gain of each candidate split of one feature, summed over all current leaves."""
    cum_residuals, cum_hessians = (
        np.bincount(leaf_ids * num_bins + bins, values, num_leaves * num_bins)
        .reshape(num_leaves, num_bins)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    left = cum_residuals[:, :-1] ** 2 / (cum_hessians[:, :-1] + _RIDGE)
    right = (cum_residuals[:, -1:] - cum_residuals[:, :-1]) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians[:, :-1] + _RIDGE
    )
    return (left + right).sum(axis=0)
