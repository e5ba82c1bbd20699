"""Gradient-boosted trees for a two-class label, in a form that NumPy scores inside a task."""

from dataclasses import dataclass

import numpy as np

from staycast.llm.learning import Bins, compute_newton_terms, prior_logit


@dataclass(frozen=True)
class TreeParams:
    trees: int = 70
    depth: int = 6
    rate: float = 0.3
    bins: int = 32
    leaf_penalty: float = 2.0
    feature_share: float = 0.4
    """The share of features that a tree may use. It keeps the model from leaning on a few of them."""
    seed: int = 7


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in heap order: node ``i`` has the children ``2i`` and ``2i + 1``.

    A row goes right if the bin of its feature lies above the node's cut.
    """

    bins: Bins
    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        binned = self.bins.of(rows).ravel()
        places = np.arange(len(rows))
        width = self.leaves.shape[1]
        logits = np.full(len(rows), self.base)
        for features, cuts, leaves in zip(
            self.features * len(rows), self.cuts, self.leaves
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(width.bit_length() - 1):
                nodes = 2 * nodes + (binned[features[nodes] + places] > cuts[nodes])
            logits += leaves[nodes - width]
        return logits


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, params: TreeParams = TreeParams()
) -> BoostedTrees:
    """Boost by the logistic loss, growing each tree level by level from histograms."""
    bins = Bins.fit(rows, params.bins)
    base = prior_logit(labels)
    width = 1 << params.depth
    binned = bins.of(rows)
    places = np.arange(len(rows))
    logits = np.full(len(rows), base)
    features, cuts = np.zeros((2, params.trees, width), np.intp)
    leaves = np.zeros((params.trees, width))
    random = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        terms, nodes = compute_newton_terms(logits, labels), np.ones(len(rows), np.intp)
        allowed = random.permutation(len(binned))[
            : max(round(params.feature_share * len(binned)), 1)
        ]
        for first in 1 << np.arange(params.depth):
            chosen, cuts[tree, first : 2 * first] = _find_best_splits(
                binned[allowed], nodes - first, first, terms, params
            )
            features[tree, first : 2 * first] = allowed[chosen]
            nodes = 2 * nodes + (
                binned[features[tree, nodes], places] > cuts[tree, nodes]
            )
        residuals, curvatures = (
            np.bincount(nodes - width, term, width) for term in terms
        )
        leaves[tree] = params.rate * residuals / (curvatures + params.leaf_penalty)
        logits += leaves[tree, nodes - width]
    return BoostedTrees(bins, base, features, cuts, leaves)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    count: int,
    terms: tuple[np.ndarray, np.ndarray],
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """The feature and the cut with the highest gain for each of the ``count`` nodes of a level."""
    histograms = [
        [np.bincount(cells, term, count * params.bins) for term in terms]
        for cells in binned + nodes * params.bins
    ]
    left = (
        np.reshape(histograms, (len(binned), 2, count, params.bins))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    gains = sum(
        side[0] ** 2 / (side[1] + params.leaf_penalty)
        for side in (left, left[..., -1:] - left)
    )
    return np.divmod(gains.reshape(count, -1).argmax(axis=1), params.bins)
