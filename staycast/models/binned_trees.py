"""Executor-side operations on batches of binned rows: tree traversal and residual histograms per node and bin."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import ixor

import numpy as np

# Up to this many splits, evaluating every split on all rows is faster than looking up the split for each row.
_SMALL_SPLIT_COUNT = 64
# Likewise, up to this many bin edges where the split direction flips, comparing with each is faster than a lookup.
_SMALL_EDGE_COUNT = 16
# Features share a joint histogram as long as it has at most this many cells, so that it fits in the CPU cache.
_MAX_JOINT_CELLS = 1 << 15


@dataclass(frozen=True)
class Batch:
    """A columnar batch. ``bins`` has shape (features, rows), and ``margins`` holds the predictions of earlier trees."""

    bins: np.ndarray
    labels: Mapping[str, np.ndarray]
    seeds: np.ndarray
    margins: np.ndarray | float = 0.0

    def after(self, trees: Sequence["Tree"], target: str) -> "Batch":
        """Return a batch with only the ``target`` label and with the predictions of ``trees`` added to its margins."""
        margins = np.zeros(len(self.seeds)) + self.margins
        for tree in trees:
            margins += (tree.weight * tree.means()).take(tree.nodes_of(self.bins))
        return replace(self, labels={target: self.labels[target]}, margins=margins)

    def sample(self, fraction: float, seed: int) -> "Batch":
        """Sample each row with probability ``fraction``, using a SplitMix64 hash of only its row seed and ``seed``."""
        if fraction >= 1:
            return self
        hashes = self.seeds.astype(np.uint64) + np.uint64(
            seed * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
        return self._where(hashes < fraction * 2.0**64)

    def within(self, tree: "Tree", leaves: Sequence[int]) -> "Batch":
        """Filter to the rows that ``tree`` assigns to one of the given leaves."""
        leaf_mask = np.zeros(len(tree.totals), bool)
        leaf_mask[list(leaves)] = True
        return (
            self
            if leaf_mask.all()
            else self._where(leaf_mask.take(tree.nodes_of(self.bins)))
        )

    def _where(self, mask: np.ndarray) -> "Batch":
        indices = np.flatnonzero(mask)
        labels = {target: values[indices] for target, values in self.labels.items()}
        return Batch(
            self.bins.take(indices, 1),
            labels,
            self.seeds[indices],
            np.broadcast_to(self.margins, len(mask))[indices],
        )


@dataclass(frozen=True)
class Split:
    """Routes a row to node ``left``, or to ``left + 1`` if ``goes_right`` is set for the row's bin of ``feature``."""

    feature: int
    goes_right: np.ndarray
    gain: float
    left: int

    def turns(self, bins: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that go to the right child."""
        if 0 < len(self._edges) <= _SMALL_EDGE_COUNT:
            return reduce(ixor, (bins[self.feature] >= edge for edge in self._edges))
        return self.goes_right.take(bins[self.feature])

    @cached_property
    def _edges(self) -> list[int]:
        return np.flatnonzero(np.diff(self.goes_right, prepend=False)).tolist()


@dataclass
class Tree:
    """A regression tree. Nodes are numbered from the root, parents first; ``totals`` has (row count, sum) per node."""

    weight: float
    totals: list[tuple[float, float]] = field(default_factory=lambda: [(0.0, 0.0)])
    splits: dict[int, Split] = field(default_factory=dict)

    def means(self) -> np.ndarray:
        counts, sums = np.array(self.totals).T
        return sums / np.maximum(counts, 1)

    def for_new_rows(self) -> "Tree":
        """Return a copy of the tree that also handles categories not seen during training."""
        splits = {
            node: replace(split, goes_right=append_unseen_bin(split.goes_right))
            for node, split in self.splits.items()
        }
        return replace(self, splits=splits)

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        if len(self.splits) > _SMALL_SPLIT_COUNT:
            return self._descend(bins)
        nodes = np.zeros(bins.shape[1], np.uint8)
        for node, split in self.splits.items():
            nodes += (nodes == node).view(np.uint8) * (
                split.turns(bins).view(np.uint8) + np.uint8(split.left - node)
            )
        return nodes

    def _descend(self, bins: np.ndarray) -> np.ndarray:
        internal_nodes = list(self.splits)
        splits = self.splits.values()
        n_rows = bins.shape[1]
        goes_right = np.concatenate([split.goes_right for split in splits] + [[False]])
        left_children = np.arange(len(self.totals))
        feature_offsets = np.zeros(len(self.totals), np.intp)
        split_offsets = np.full(len(self.totals), len(goes_right))
        left_children[internal_nodes], feature_offsets[internal_nodes] = zip(
            *[(split.left, split.feature * n_rows) for split in splits]
        )
        split_offsets[internal_nodes] = np.cumsum(
            [0, *(len(split.goes_right) for split in splits)]
        )[:-1]
        row_indices = np.arange(n_rows)
        nodes = np.zeros(n_rows, np.intp)
        while True:
            # Lookups for leaf nodes are clipped to the trailing False, so rows that have reached a leaf stay there.
            is_right = goes_right.take(
                split_offsets.take(nodes)
                + bins.take(feature_offsets.take(nodes) + row_indices),
                mode="clip",
            )
            nodes, prev_nodes = left_children.take(nodes) + is_right, nodes
            if np.array_equal(nodes, prev_nodes):
                return nodes


def append_unseen_bin(goes_right: np.ndarray) -> np.ndarray:
    """Append the split direction for unseen categories. As in MLlib, they follow the majority of known categories."""
    return np.append(goes_right, 2 * goes_right.sum() >= len(goes_right))


def compute_histograms(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    tree: Tree,
    nodes: Sequence[int],
    bin_counts: Sequence[int],
) -> np.ndarray:
    """Aggregate (bins, residuals) batches into row counts and residual sums per node and bin.

    The bins of all features are concatenated along the last axis.
    """
    n_slots = len(nodes) + 1
    bundles = _bundle_features(bin_counts, _MAX_JOINT_CELLS // n_slots)
    histograms = [
        np.zeros((2, n_slots * math.prod(bin_counts[feature] for feature in bundle)))
        for bundle in bundles
    ]
    node_to_slot = np.full(
        len(tree.totals),
        len(nodes),
        np.min_scalar_type(max(hist.shape[1] for hist in histograms)),
    )
    node_to_slot[list(nodes)] = np.arange(len(nodes))
    for bins, residuals in batches:
        slots = node_to_slot.take(tree.nodes_of(bins))
        for bundle, hist in zip(bundles, histograms):
            cells = slots
            for feature in bundle:
                cells = cells * bin_counts[feature] + bins[feature]
            cells = cells.astype(np.intp)
            hist[0] += np.bincount(cells, minlength=hist.shape[1])
            hist[1] += np.bincount(cells, residuals, hist.shape[1])
    marginals = {}
    for bundle, hist in zip(bundles, histograms):
        joint = hist.reshape(2, n_slots, -1)[:, :-1]
        for feature in bundle:
            joint = joint.reshape(2, len(nodes), bin_counts[feature], -1)
            marginals[feature], joint = joint.sum(axis=3), joint.sum(axis=2)
    return np.concatenate(
        [marginals[feature] for feature in range(len(bin_counts))], axis=2
    )


def _bundle_features(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    bundles = []
    for feature in sorted(
        range(len(bin_counts)), key=lambda feature: -bin_counts[feature]
    ):
        for bundle in bundles:
            if (
                math.prod(bin_counts[member] for member in (*bundle, feature))
                <= max_cells
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles
