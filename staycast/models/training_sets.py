"""Training sets that are cached once and reused across fits."""

import hashlib
import math
import threading
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import is_finite, row_hash, rows_checksum
from staycast.models.bins import BATCH_STORAGE_LEVEL, ROW_SEED, Binning
from staycast.models.features import VECTOR_COLUMN, Encoding, FeatureSet, category_of
from staycast.sources.scratch import enable_checkpoints

# Each MLlib fit caches a few hundred bytes per row, so sets with at least this many rows are binned for training.
BINNED_ROWS_CONFIG_KEY = "spark.staycast.binnedFitRows"
DEFAULT_BINNED_ROWS = 600_000

# Every level of every tree runs one task per partition, so partitions should be neither tiny nor huge.
_MIN_PARTITION_ROWS = 50_000
_MAX_PARTITION_ROWS = 2_000_000

_MASK_BITS = 64


@dataclass(frozen=True)
class SplitStats:
    """Row count, categories and per-target checksums for one (``fold``, ``validation``) split of a training set."""

    fold: int
    validation: bool
    n_rows: int
    categories: Mapping[str, Sequence[int]]
    digests: Mapping[str, int]


@dataclass
class _BinnedCopy:
    lock: threading.Lock = field(default_factory=threading.Lock)
    binning: Binning | None = None
    batches: RDD | None = None
    held_out: dict[Hashable, "_BinnedCopy"] = field(default_factory=dict)


@dataclass(frozen=True)
class TrainingSet:
    """Rows with features, targets, ``fold`` and ``validation``. Splitting needs no extra pass over the data."""

    rows: DataFrame
    features: FeatureSet
    parts: Sequence[SplitStats]
    partitions: int
    group: str
    left_out_fold: int | None = None
    is_binned: bool = False
    binned_copies: dict[tuple, _BinnedCopy] = field(
        default_factory=dict, compare=False, repr=False
    )
    """Cache of binned data, shared by all subsets of a training set."""

    @property
    def n_rows(self) -> int:
        return sum(split.n_rows for split in self.parts)

    @property
    def folds(self) -> list[int]:
        """The non-empty folds, in ascending order."""
        return sorted({split.fold for split in self.parts})

    @property
    def identity(self) -> tuple:
        """A cache key that is equal for subsets containing the same rows."""
        return tuple(
            sorted(
                (split.fold, split.n_rows, *split.digests.values())
                for split in self.parts
            )
        )

    @cached_property
    def encoding(self) -> Encoding:
        """The encoding of only the categories in these rows, since MLlib rejects more categories than rows."""
        categories = {}
        for name in self.features.categorical:
            categories[name] = sorted(
                {value for split in self.parts for value in split.categories[name]}
            )
            if len(categories[name]) > self.features.max_categories:
                raise ValueError(
                    f"{name} has more than max_categories={self.features.max_categories} categories"
                )
        return Encoding(self.features.names, categories)

    def fingerprint(self, target: str) -> str:
        """Hash the feature set and each row's key, values, target and train/validation split, ignoring row order."""
        stats = [
            (subset.n_rows, sum(split.digests[target] for split in subset.parts))
            for subset in self.fitted_and_validation
        ]
        payload = (
            tuple(self.features.names),
            tuple(self.features.categorical),
            target,
            stats,
        )
        return hashlib.sha256(repr(payload).encode()).hexdigest()[:32]

    def leave_out(self, fold: int) -> tuple["TrainingSet", "TrainingSet"]:
        """Split into the remaining folds and the held-out ``fold``."""
        train, held_out = self._divide("fold", fold)
        return replace(train, left_out_fold=fold), held_out

    @cached_property
    def fitted_and_validation(self) -> tuple["TrainingSet", "TrainingSet"]:
        """The train and validation subsets. If all rows are marked for validation, they are used to train instead."""
        train, validation = self._divide("validation", True)
        return (train, validation) if train.n_rows else (validation, train)

    def without_validation(self) -> "TrainingSet":
        """Return the same rows with the ``validation`` flag cleared."""
        splits = [replace(split, validation=False) for split in self.parts]
        return replace(
            self, rows=self.rows.withColumn("validation", F.lit(False)), parts=splits
        )

    def labelled(self, target: str, encoding: Encoding) -> DataFrame:
        """Select the feature vector and ``label`` columns that MLlib expects."""
        vector = encoding.vector.alias(VECTOR_COLUMN, metadata=encoding.attributes())
        seed_cols = [ROW_SEED] if self.is_binned else []
        return self.rows.select(
            vector, F.col(target).cast("double").alias("label"), *seed_cols
        )

    def entries(self, targets: Sequence[str], encoding: Encoding) -> DataFrame:
        """Select the feature, label and seed columns that ``Binning`` expects from a binned set."""
        features = [
            column.alias(name) for name, column in zip(encoding.names, encoding.entries)
        ]
        labels = [
            F.col(target).cast("double").alias(f"_label_{target}") for target in targets
        ]
        return self.rows.select(*features, *labels, ROW_SEED)

    def binned(self, max_bins: int, seed: int) -> tuple[Binning, RDD]:
        """Return this subset's own binning and cached batches, built once for all targets and learning rates."""
        cache_entry = self.binned_copies.setdefault(
            (self.identity, max_bins, seed), _BinnedCopy()
        )
        with cache_entry.lock:
            if cache_entry.batches is None:
                targets = list(self.parts[0].digests)
                encoded_df = self.entries(targets, self.encoding)
                cache_entry.binning = Binning.of(
                    encoded_df, self.n_rows, self.encoding, max_bins, seed
                )
                cache_entry.batches = cache_entry.binning.batches(
                    encoded_df, self.n_rows, targets
                ).persist(BATCH_STORAGE_LEVEL)
        return cache_entry.binning, cache_entry.batches

    def held_out(
        self,
        cache_key: Hashable,
        rows: DataFrame,
        n_rows: int,
        max_bins: int,
        seed: int,
    ) -> RDD:
        """Return evaluation batches of held-out ``rows`` using this set's binning, built once per ``cache_key``.

        A fit reads them only once or twice, so they are served from shuffle files instead of being persisted.
        """
        binning, _ = self.binned(max_bins, seed)
        cache_entry = self.binned_copies[
            self.identity, max_bins, seed
        ].held_out.setdefault(cache_key, _BinnedCopy())
        with cache_entry.lock:
            if cache_entry.batches is None:
                targets = list(self.parts[0].digests)
                eval_set = replace(self, rows=rows.withColumn(ROW_SEED, F.lit(0)))
                cache_entry.batches = binning.batches(
                    eval_set.entries(targets, self.encoding), n_rows, targets
                )
        return cache_entry.batches

    def _divide(
        self, column: str, value: int | bool
    ) -> tuple["TrainingSet", "TrainingSet"]:
        matching = [split for split in self.parts if getattr(split, column) == value]
        remaining = [split for split in self.parts if getattr(split, column) != value]
        return (
            replace(
                self, rows=self.rows.where(F.col(column) != value), parts=remaining
            ),
            replace(self, rows=self.rows.where(F.col(column) == value), parts=matching),
        )


@contextmanager
def training_sets(
    rows: DataFrame,
    features: FeatureSet,
    targets: Sequence[str],
    row_key: str,
    by: str = "country",
) -> Iterator[dict[str, TrainingSet]]:
    """Yield a dict with one cached training set per group, largest first, and unpersist them on exit.

    ``rows`` is read more than once and should be materialized, ideally partitioned by group. The ``fold``
    and ``validation`` columns are optional. Rows with a null or non-finite target cannot be used for
    training and are filtered out.

    Small sets are repartitioned and sorted by ``row_key``. MLlib pairs rows with their residuals by
    position, so a partition recomputed after executor loss must have the same order. Sorting also makes
    the fit independent of input order. Large sets are cached only in binned form and need no sorting,
    because each row carries its own residual and is sampled by its key.
    """
    spark = rows.sparkSession
    enable_checkpoints(spark)
    defaults = {"fold": F.lit(0), "validation": F.lit(False)}
    rows = rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )
    for target in targets:
        rows = rows.where(is_finite(F.col(target)))
    split_stats = _collect_split_stats(rows, features, targets, row_key, by)
    row_counts = {
        group: sum(split.n_rows for split in splits)
        for group, splits in split_stats.items()
    }
    columns = dict.fromkeys((*features.names, *targets, *defaults))
    datasets = {}
    binning_threshold = int(
        spark.conf.get(BINNED_ROWS_CONFIG_KEY, str(DEFAULT_BINNED_ROWS))
    )
    try:
        for group in sorted(row_counts, key=row_counts.get, reverse=True):
            n_partitions = _choose_num_partitions(
                row_counts[group], spark.sparkContext.defaultParallelism
            )
            group_df, is_binned = (
                rows.where(F.col(by) == group),
                row_counts[group] >= binning_threshold,
            )
            if is_binned:
                group_df = group_df.select(
                    *columns, F.xxhash64(row_key).alias(ROW_SEED)
                )
            else:
                group_df = (
                    group_df.repartition(n_partitions, row_key)
                    .sortWithinPartitions(row_key)
                    .select(*columns)
                    .persist()
                )
            datasets[group] = TrainingSet(
                group_df,
                features,
                split_stats[group],
                n_partitions,
                group,
                is_binned=is_binned,
            )
        yield datasets
    finally:
        for dataset in datasets.values():
            dataset.rows.unpersist()
            for cache_entry in dataset.binned_copies.values():
                if cache_entry.batches is not None:
                    cache_entry.batches.unpersist()


def _collect_split_stats(
    rows: DataFrame, features: FeatureSet, targets: Sequence[str], row_key: str, by: str
) -> dict[str, list[SplitStats]]:
    """Collect row counts, categories and checksums for each split in one pass.

    Up to ``max_categories + 1`` categories are fetched, so fits that exceed the limit can be rejected.
    ``collect_set`` does not support whole-stage codegen, so the first aggregation records small category values in
    a bitmask and groups by the rest. ``collect_set`` then runs only on those groups.
    """
    keys = (by, "fold", "validation")
    overflow_cols = {}
    masks = {}
    for i, category in enumerate(map(category_of, features.categorical)):
        fits_in_mask = category.between(0, _MASK_BITS - 1)
        overflow_cols[f"_other{i}"] = F.when(~fits_in_mask, category)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), category)
        masks[f"_mask{i}"] = F.when(fits_in_mask, bit).otherwise(0)
    digests = {
        f"_digest{i}": rows_checksum("_inputs", target)
        for i, target in enumerate(targets)
    }
    mask_aggs = [F.bit_or(mask).alias(mask) for mask in masks]
    overflow_aggs = [
        F.slice(F.collect_set(name), 1, features.max_categories + 1).alias(name)
        for name in overflow_cols
    ]
    stats_df = (
        rows.withColumns(
            {"_inputs": row_hash(row_key, *features.names), **overflow_cols, **masks}
        )
        .groupBy(*keys, *overflow_cols)
        .agg(
            F.count("*").alias("_rows"),
            *mask_aggs,
            *[digest.alias(name) for name, digest in digests.items()],
        )
        .groupBy(*keys)
        .agg(
            *mask_aggs,
            *overflow_aggs,
            *[F.sum(name).alias(name) for name in ("_rows", *digests)],
        )
    )
    split_stats = defaultdict(list)
    for row in stats_df.collect():
        categories = {
            name: [bit for bit in range(_MASK_BITS) if row[mask] >> bit & 1]
            + row[overflow_col]
            for name, mask, overflow_col in zip(
                features.categorical, masks, overflow_cols
            )
        }
        target_digests = {
            target: int(row[digest]) for target, digest in zip(targets, digests)
        }
        split_stats[row[by]].append(
            SplitStats(
                row.fold, row.validation, row["_rows"], categories, target_digests
            )
        )
    return split_stats


def _choose_num_partitions(n_rows: int, n_cores: int) -> int:
    return max(
        min(n_cores, math.ceil(n_rows / _MIN_PARTITION_ROWS)),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )
