"""Histogram-based gradient boosting that follows MLlib's rules for gradients, splits and tree weights.

Each tree level is one Spark aggregation over all rows. Only the histograms are collected to the driver, and their
size is independent of the row count.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from staycast.models.binned_trees import Batch, Split, Tree, compute_histograms
from staycast.models.bins import Binning
from staycast.sources.scratch import temp_scratch_dir

# Tasks re-evaluate pending trees on every pass. Above this total node count, the margins are updated and cached.
_MAX_PENDING_NODES = 240
# Checkpoint the batches after this many margin updates to truncate their lineage.
_RENEWALS_PER_COPY = 10
# Maximum bins across all nodes in one pass, and maximum bins across all tasks before switching to treeReduce.
_MAX_PASS_BINS = 1 << 19
_MAX_UNMERGED_BINS = 1 << 21
# Relative tolerance below which a difference between means is treated as floating-point error.
_ROUNDING = 1e-9
# Relative tolerance for sums of the same values accumulated in different orders.
_SUM_ROUNDING = 1e-12


@dataclass(frozen=True)
class HistogramBooster:
    """Fits one tree per boosting iteration in ``numbers``. The first has weight 1 and is fitted directly to labels."""

    binning: Binning
    numbers: range
    is_classifier: bool
    depth: int
    step: float
    min_leaf_rows: int
    row_share: float
    feature_share: float
    seed: int

    def __post_init__(self) -> None:
        rates = self.step, self.row_share, self.feature_share
        if (
            self.depth < 0
            or self.min_leaf_rows < 1
            or not all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(
                "a fit needs a depth from 0, leaves of at least one row, and a step and shares in (0, 1]"
            )

    def fit(self, spark: SparkSession, batches: RDD[Batch], target: str) -> list[Tree]:
        trees = []
        with closing(_ScoredBatches(spark, batches, target)) as rows:
            for iteration in self.numbers:
                if trees:
                    rows.add(trees[-1])
                trees.append(self._grow(rows, iteration))
        return trees

    def _grow(self, rows: "_ScoredBatches", iteration: int) -> Tree:
        tree = Tree(1.0 if iteration == self.numbers.start else self.step)
        level = [0]
        histograms = {}
        sizes = self.binning.sizes
        rng = np.random.default_rng([self.seed % 2**64, iteration])
        nodes_per_pass = max(_MAX_PASS_BINS // sum(sizes), 1)
        n_features = math.ceil(self.feature_share * len(sizes))
        for _ in range(max(self.depth, 1)):
            first_child = len(tree.totals)
            for start in range(0, len(level), nodes_per_pass):
                nodes = level[start : start + nodes_per_pass]
                histograms = self._by_node(
                    rows, iteration, tree, nodes, histograms if nodes == level else {}
                )
                for node in nodes:
                    feature_histograms = np.split(
                        histograms[node], np.cumsum(sizes)[:-1], axis=1
                    )
                    tree.totals[node] = tuple(
                        feature_histograms[0].sum(axis=1).tolist()
                    )
                    sampled_features = (
                        sorted(rng.permutation(len(sizes))[:n_features].tolist())
                        if self.depth
                        else []
                    )
                    self._split(
                        tree,
                        node,
                        {
                            feature: feature_histograms[feature]
                            for feature in sampled_features
                        },
                    )
            children = range(first_child, len(tree.totals))
            level = [
                node
                for node in children
                if tree.totals[node][0] >= 2 * self.min_leaf_rows
            ]
        return tree

    def _by_node(
        self,
        rows: "_ScoredBatches",
        iteration: int,
        tree: Tree,
        nodes: Sequence[int],
        parents: Mapping[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        """Return histograms by node. If the parent histogram is known, derive the larger child's by subtraction."""
        derived = {}
        for parent in parents.keys() & tree.splits.keys():
            left = tree.splits[parent].left
            smaller, larger = sorted(
                (left, left + 1), key=lambda child: tree.totals[child][0]
            )
            derived[larger] = parent, smaller
        nodes_to_scan = sorted(
            {derived[node][1] if node in derived else node for node in nodes}
        )
        histograms = dict(
            zip(
                nodes_to_scan,
                self._histograms(rows, iteration, tree, nodes_to_scan).swapaxes(0, 1),
            )
        )
        for node in derived.keys() & nodes:
            parent, sibling = derived[node]
            histograms[node] = _subtract_histogram(parents[parent], histograms[sibling])
        return histograms

    def _histograms(
        self, rows: "_ScoredBatches", iteration: int, tree: Tree, nodes: Sequence[int]
    ) -> np.ndarray:
        target = rows.target
        pending = rows.pending
        sizes = self.binning.sizes
        is_first = iteration == self.numbers.start
        is_classifier = self.is_classifier
        subsampling_rate = self.row_share
        seed = self.seed + iteration

        def compute_residuals(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
            if (
                is_classifier
                and is_first
                and not np.isin(batch.labels[target], (0, 1)).all()
            ):
                raise ValueError(f"a classifier's {target} must be 0 or 1")
            batch = (
                batch.within(tree, nodes)
                .sample(subsampling_rate, seed)
                .after(pending, target)
            )
            labels = (
                2 * batch.labels[target] - 1 if is_classifier else batch.labels[target]
            )
            predictions = np.tanh(batch.margins) if is_classifier else batch.margins
            return batch.bins, labels if is_first else 2 * (labels - predictions)

        def aggregate_partition(batches: Iterable[Batch]) -> Iterator[np.ndarray]:
            yield compute_histograms(
                map(compute_residuals, batches), tree, nodes, sizes
            )

        partial_histograms = rows.batches.mapPartitions(aggregate_partition)
        is_small = (
            partial_histograms.getNumPartitions() * len(nodes) * sum(sizes)
            <= _MAX_UNMERGED_BINS
        )
        return (
            partial_histograms.reduce(np.add)
            if is_small
            else partial_histograms.treeReduce(np.add)
        )

    def _split(
        self, tree: Tree, node: int, feature_histograms: dict[int, np.ndarray]
    ) -> None:
        """Apply the split with the largest variance reduction, if any. Categories are ordered by their means."""
        best_gain, best_split = 0.0, None
        for feature, (counts, sums) in feature_histograms.items():
            order = np.arange(len(counts))
            if self.binning.encoding.names[feature] in self.binning.encoding.categories:
                order = np.where(
                    counts > 0, sums / np.maximum(counts, 1), np.inf
                ).argsort(kind="stable")
            n_left = counts[order].cumsum()
            left_sum = sums[order].cumsum()
            n_right = n_left[-1] - n_left
            right_sum = left_sum[-1] - left_sum
            left_mean = left_sum / np.maximum(n_left, 1)
            right_mean = right_sum / np.maximum(n_right, 1)
            means_differ = np.abs(left_mean - right_mean) > _ROUNDING * np.abs(
                left_mean
            )
            is_valid = means_differ & (
                np.minimum(n_left, n_right) >= self.min_leaf_rows
            )
            gains = np.where(
                is_valid,
                n_left * n_right * ((left_mean - right_mean) / max(n_left[-1], 1)) ** 2,
                0,
            )
            idx = gains.argmax()
            if gains[idx] > best_gain * (1 + _ROUNDING):
                children = [
                    (float(n_left[idx]), float(left_sum[idx])),
                    (float(n_right[idx]), float(right_sum[idx])),
                ]
                best_gain = float(gains[idx])
                best_split = (feature, order.argsort() > idx, children)
        if best_split:
            feature, goes_right, children = best_split
            tree.splits[node] = Split(feature, goes_right, best_gain, len(tree.totals))
            tree.totals += children


def _subtract_histogram(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Subtract ``part`` from ``total``, zeroing sums within floating-point tolerance to avoid spurious splits."""
    counts, sums = total - part
    return np.stack(
        [
            counts,
            np.where(
                (counts > 0) & (np.abs(sums) > _SUM_ROUNDING * np.abs(total[1])),
                sums,
                0,
            ),
        ]
    )


class _ScoredBatches:
    """Training batches with margins from all but the ``pending`` trees, so short fits need no separate cached copy."""

    def __init__(self, spark: SparkSession, batches: RDD[Batch], target: str):
        self.batches = batches
        self.target = target
        self.pending = ()
        self._spark = spark
        self._renewals = 0
        self._cached: list[RDD] = []
        self._folders = ExitStack()

    def add(self, tree: Tree) -> None:
        # Growing the tree materialized the latest cached RDD, so older ones can be unpersisted.
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self.pending += (tree,)
        if sum(len(tree.totals) for tree in self.pending) > _MAX_PENDING_NODES:
            self._renew()

    def close(self) -> None:
        for batches in self._cached:
            batches.unpersist()
        self._folders.close()

    def _renew(self) -> None:
        pending, target = self.pending, self.target
        scored = self.batches.map(lambda batch: batch.after(pending, target))
        self._renewals += 1
        if self._renewals % _RENEWALS_PER_COPY == 0:
            with self._folders.pop_all():
                path = f"{self._folders.enter_context(temp_scratch_dir(self._spark))}/batches"
                scored.saveAsPickleFile(path, batchSize=1)
            scored = self._spark.sparkContext.pickleFile(path, 1)
        self.batches, self.pending = scored.persist(StorageLevel.MEMORY_AND_DISK), ()
        self._cached.append(self.batches)
