"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic gradient boosting fits a shallow tree on one feature at a time. Each feature's trees are summed into
a lookup table indexed by bin. The feature pairs that best explain the residuals are then boosted into
two-dimensional tables in the same way. Scoring sums the matching table entries.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from staycast.llm.learning import Bins, compute_newton_terms, prior_logit, sigmoid


@dataclass(frozen=True)
class AdditiveParams:
    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 40
    pair_cycles: int = 20
    depth: int = 2
    rate: float = 0.1
    leaf_penalty: float = 2.0


@dataclass(frozen=True)
class LookupTables:
    """Lookup tables of log-odds, each indexed by the bins of one or two features."""

    bins: Bins
    by_features: dict[tuple[int, ...], np.ndarray]

    def total(self, features: np.ndarray) -> np.ndarray:
        binned = self.bins.of(features)
        logits = np.zeros(len(features))
        for feature_indices, table in self.by_features.items():
            logits += table[tuple(binned[index] for index in feature_indices)]
        return logits


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    singles: LookupTables
    pairs: LookupTables

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(
            self.intercept + self.singles.total(features) + self.pairs.total(features)
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: AdditiveParams = AdditiveParams()
) -> AdditiveModel:
    """Fit the model by minimising logistic loss. With no training rows, every predicted probability is 0.5."""
    intercept = prior_logit(labels)
    feature_indices = range(features.shape[1])
    logits = np.full(len(labels), intercept)

    fine_binned = _BinnedFeatures(features, params.bins, params)
    main_effects = fine_binned.boost(
        [(index,) for index in feature_indices], logits, labels, params.cycles
    )

    coarse_binned = _BinnedFeatures(features, params.pair_bins, params)
    newton_terms = compute_newton_terms(logits, labels)
    ranked_pairs = sorted(
        combinations(feature_indices, 2),
        key=lambda pair: -coarse_binned.interaction_strength(pair, newton_terms),
    )
    interactions = coarse_binned.boost(
        ranked_pairs[: params.pairs], logits, labels, params.pair_cycles
    )
    return AdditiveModel(intercept, main_effects, interactions)


class _BinnedFeatures:
    """Binned training features. The first axis of each histogram holds the residual sums and the Hessian sums."""

    def __init__(self, features: np.ndarray, size: int, params: AdditiveParams):
        self._bins = Bins.fit(features, size)
        self._size = size
        self._params = params
        self._binned = self._bins.of(features)

    def boost(
        self,
        feature_groups: list[tuple[int, ...]],
        logits: np.ndarray,
        labels: np.ndarray,
        cycles: int,
    ) -> LookupTables:
        """Fit a lookup table for each feature group, adding its predictions to ``logits`` in place."""
        tables = {
            feature_indices: np.zeros((self._size,) * len(feature_indices))
            for feature_indices in feature_groups
        }
        for _ in range(cycles):
            for feature_indices, table in tables.items():
                histogram = self._histogram(
                    feature_indices, compute_newton_terms(logits, labels)
                )
                tree = (
                    self._tree(histogram, self._params.depth)
                    if len(feature_indices) == 1
                    else self._pair_tree(histogram)
                )
                step = self._params.rate * tree
                table += step
                logits += step.ravel()[self._cells(feature_indices)]
        return LookupTables(self._bins, tables)

    def interaction_strength(
        self, pair: tuple[int, int], newton_terms: tuple[np.ndarray, np.ndarray]
    ) -> float:
        """Return the gain of the best split into four quadrants."""
        return self._quadrant_gains(self._histogram(pair, newton_terms)).max()

    def _quadrant_gains(self, histogram: np.ndarray) -> np.ndarray:
        prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
        row_sums = prefix_sums[:, :, -1:]
        col_sums = prefix_sums[:, -1:, :]
        total = prefix_sums[:, -1:, -1:]
        return sum(
            map(
                self._gain,
                (
                    prefix_sums,
                    row_sums - prefix_sums,
                    col_sums - prefix_sums,
                    total - row_sums - col_sums + prefix_sums,
                ),
            )
        )

    def _cells(self, feature_indices: tuple[int, ...]) -> np.ndarray:
        bin_indices = self._binned[feature_indices[0]].astype(np.intp)
        return (
            bin_indices
            if len(feature_indices) == 1
            else bin_indices * self._size + self._binned[feature_indices[1]]
        )

    def _histogram(
        self,
        feature_indices: tuple[int, ...],
        newton_terms: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        bin_indices = self._cells(feature_indices)
        shape = (self._size,) * len(feature_indices)
        return np.array(
            [
                np.bincount(
                    bin_indices, term, self._size ** len(feature_indices)
                ).reshape(shape)
                for term in newton_terms
            ],
            float,
        )

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._params.leaf_penalty)

    def _tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        """Fit a greedy regression tree on one feature and return the leaf value for each bin."""
        left_sums = histogram.cumsum(axis=1)
        total = left_sums[:, -1]
        gains = self._gain(left_sums) + self._gain(total[:, None] - left_sums)
        if not depth or gains.max() <= gains[-1]:
            return np.full(
                histogram.shape[1], total[0] / (total[1] + self._params.leaf_penalty)
            )
        split_index = gains.argmax() + 1
        return np.concatenate(
            [
                self._tree(child, depth - 1)
                for child in np.split(histogram, [split_index], axis=1)
            ]
        )

    def _pair_tree(self, histogram: np.ndarray) -> np.ndarray:
        """Fit a tree that splits on the first feature, then splits each child on the second.

        The root split is chosen with lookahead, since no single split reveals a pure interaction.
        """
        split_index = self._quadrant_gains(histogram)[:-1].max(axis=1).argmax() + 1
        children = np.split(histogram, [split_index], axis=1)
        return np.concatenate(
            [
                np.tile(self._tree(child.sum(axis=1), 1), (child.shape[1], 1))
                for child in children
            ]
        )
