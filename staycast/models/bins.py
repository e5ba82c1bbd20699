"""Feature binning: store training rows in a few bytes each, as columnar batches of bin indices."""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import uniform
from staycast.models.binned_trees import Batch
from staycast.models.features import Encoding
from staycast.shipping import ship_package

# A hash of the row key that seeds every random draw for the row.
ROW_SEED = "_row_seed"

# Batches are already compact. At other storage levels Spark would compress them, then decompress them on every pass.
BATCH_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_MIN_SAMPLE_ROWS = 10_000
_WORD_BITS = 63
_BATCH_ROWS = 100_000
_MIN_TASK_ROWS = 500_000
_MAX_TASK_ROWS = 4_000_000


@dataclass(frozen=True)
class Binning:
    """Feature bins. Each category is a bin; continuous features are cut at ``thresholds``, the candidate splits."""

    encoding: Encoding
    thresholds: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, df: DataFrame, n_rows: int, encoding: Encoding, n_bins: int, seed: int
    ) -> "Binning":
        """Compute thresholds as quantiles of a sample of ``n_bins`` squared rows (at least 10,000), as in MLlib."""
        n_bins = min(max([n_bins, *map(len, encoding.categories.values())]), n_rows)
        continuous_cols = [
            name for name in encoding.names if name not in encoding.categories
        ]
        is_sampled = uniform(seed, ROW_SEED) < max(n_bins**2, _MIN_SAMPLE_ROWS) / n_rows
        sample = (
            df.where(is_sampled).select(*continuous_cols).toArrow()
            if continuous_cols
            else None
        )
        return cls(
            encoding,
            {
                name: _compute_thresholds(sample[name].to_numpy(), n_bins)
                for name in continuous_cols
            },
        )

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        names = self.encoding.names
        categories = self.encoding.categories
        return [
            (
                len(categories[name])
                if name in categories
                else len(self.thresholds[name]) + 1
            )
            for name in names
        ]

    def batches(self, df: DataFrame, n_rows: int, targets: Sequence[str]) -> RDD[Batch]:
        """Bin ``df`` into batches. Its columns must be the encoded features, targets and ``ROW_SEED``, in that order.

        Batches are distributed round-robin to avoid partition skew, since a holiday park's rows may share one file.
        Categories missing from the encoding are assigned to an extra bin after the last one.
        """
        ship_package(df.sparkSession)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(parallelism, math.ceil(n_rows / _MIN_TASK_ROWS)),
            math.ceil(n_rows / _MAX_TASK_ROWS),
        )
        thresholds = [self.thresholds.get(name) for name in self.encoding.names]
        bin_counts = self.sizes
        packed_df, bit_fields = self._with_shared_words(df)
        feature_cols = self.encoding.names
        label_cols = df.columns[len(bin_counts) : -1]

        def read_column(table: pa.Table, name: str) -> np.ndarray:
            if name not in bit_fields:
                return table[name].to_numpy()
            word_col, shift, mask = bit_fields[name]
            return (table[word_col].to_numpy() >> shift & mask) - 1

        def bin_partition(
            record_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            start_partition = np.random.default_rng(
                TaskContext.get().partitionId()
            ).integers(n_partitions)
            for partition, table in enumerate(
                _coalesce_batches(record_batches), start_partition
            ):
                *columns, seeds = (
                    read_column(table, name)
                    for name in (*feature_cols, *label_cols, ROW_SEED)
                )
                bins = np.empty(
                    (len(bin_counts), len(table)), np.min_scalar_type(max(bin_counts))
                )
                for feature_bins, values, edges, n_bins in zip(
                    bins, columns, thresholds, bin_counts
                ):
                    feature_bins[:] = (
                        np.where(values < 0, n_bins, values)
                        if edges is None
                        else np.searchsorted(edges, values)
                    )
                batch = Batch(
                    bins,
                    dict(zip(targets, columns[len(thresholds) :])),
                    seeds.astype(np.uint32),
                )
                yield pa.record_batch(
                    {
                        "task": pa.array([partition % n_partitions], pa.int32()),
                        "batch": [pickle.dumps(batch)],
                    }
                )

        repartitioned_df = packed_df.mapInArrow(
            bin_partition, "task int, batch binary"
        ).repartitionById(n_partitions, "task")
        return repartitioned_df.rdd.map(lambda row: pickle.loads(row.batch))

    def _with_shared_words(
        self, df: DataFrame
    ) -> tuple[DataFrame, dict[str, tuple[str, int, int]]]:
        """Bit-pack categorical features into long columns; return the DataFrame and (column, shift, mask) per feature.

        Transferring a row to Python has a fixed cost per column, regardless of how few bits the column holds.
        """
        words, bit_fields, shift = [], {}, _WORD_BITS
        for name, categories in self.encoding.categories.items():
            bit_width = len(categories).bit_length()
            if shift + bit_width > _WORD_BITS:
                words, shift = [*words, F.lit(0)], 0
            words[-1] += F.shiftleft(F.col(name).cast("long") + 1, shift)
            bit_fields[name] = f"_word{len(words)}", shift, 2**bit_width - 1
            shift += bit_width
        word_cols = [word.alias(f"_word{i}") for i, word in enumerate(words, 1)]
        return df.select(*df.drop(*bit_fields).columns, *word_cols), bit_fields


def _coalesce_batches(record_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in record_batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _compute_thresholds(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if ``n_bins`` allows, else an equal-frequency subset."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    stride = len(sample) / n_bins
    thresholds = []
    target_count = stride
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)
