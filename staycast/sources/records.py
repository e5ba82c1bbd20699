"""Parallel record splitting for CSV files with line breaks in quoted values.

Spark reads a multiline CSV file in one task, since a task starting mid-file cannot know whether it is inside quotes.
However, each line defines a transition on the quote state (inside or outside quotes), and these transitions compose:

1. A first pass reduces each file split to a single state transition.
2. A prefix scan over the splits gives the initial state of each split.
3. Each task then concatenates its lines into records, without a shuffle.
4. A small shuffle reassembles the fragments of the few records that cross a split boundary.

In well-formed files the state is the parity of the quotes seen so far. Here, as in a CSV parser, a quote only counts if
it opens a field or is inside a quoted field, so a stray quote as in ``5" nail`` does not corrupt subsequent lines.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from staycast.concurrency import map_jobs
from staycast.session import apply_default_conf
from staycast.shipping import ship_package
from staycast.sources.figures import create_dataframe
from staycast.sources.files import HadoopFileSystem

MAX_RECORD_BYTES = 128 << 20
SMALL_FILE_BYTES = 16 << 20

_FRAGMENT_SCHEMA = "start long, place long, begins boolean, ends boolean, text binary"
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


class ExportError(ValueError):
    """Raised when an export cannot be parsed as the expected table."""


class _SplitBoundaryState(NamedTuple):
    starts_inside: bool
    ends_inside: bool


class RecordScan:
    """Scans UTF-8 files for records terminated by LF or CRLF.

    ``folder_columns`` are string partition columns taken from the directories under ``base_path``. Only a few flags
    per split are collected and broadcast, which is comparable to the split list in Spark's own query plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        sep: str = ",",
        base_path: str | None = None,
        folder_columns: Sequence[str] = (),
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        # Pin Spark's default so that splits stay the same across passes when executors are added or removed.
        apply_default_conf(
            spark,
            {
                "spark.sql.files.minPartitionNum": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
        reader = spark.read.schema(
            ", ".join(f"{name} string" for name in ("value", *folder_columns))
        )
        text_df = reader.options(**({"basePath": base_path} if base_path else {})).text(
            list(paths), lineSep="\n"
        )
        unclosed_quote_pattern = (
            rf'\A(?:{build_field_pattern(sep)})*+"{_QUOTED_TEXT_PATTERN}\z'
        )
        self._spark = spark
        self._max_record_bytes = max_record_bytes
        self._origin = ["file", *folder_columns]
        self._lines = text_df.select(
            F.col("_metadata.file_path").alias("file"),
            *folder_columns,
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_block_length").alias("length"),
            F.col("value").cast("binary").alias("line"),
            F.col("value").rlike(unclosed_quote_pattern).alias("opens"),
            F.concat(F.lit('"'), "value").rlike(unclosed_quote_pattern).alias("stays"),
        ).withColumn("split", F.xxhash64("file", "start", "length"))

    @property
    def has_line_breaks(self) -> bool:
        """Whether any line ends inside quotes. Triggers the first pass."""
        return any(split.has_line_breaks for split in self._splits)

    def lines(self) -> DataFrame:
        """Return ``file``, the partition columns and ``record``, assuming one record per line. Skips the first pass."""
        return self._lines.select(
            *self._origin, _strip_line_ending(F.col("line")).alias("record")
        )

    def records(self) -> DataFrame:
        """Return ``file``, the partition columns, the exact ``record`` text and ``is_first`` (first in its file).

        Raises ``ExportError`` if an unclosed quote spans splits totalling more than ``max_record_bytes``.
        """
        ship_package(self._spark)
        source_columns = self._origin
        boundaries = self._spark.sparkContext.broadcast(self._edges)
        schema = ", ".join(
            [*(f"{name} string" for name in source_columns), _FRAGMENT_SCHEMA]
        )

        def build_fragments(lines: DataFrame) -> DataFrame:
            return lines.drop("length").mapInArrow(
                lambda batches: _pieces(batches, source_columns, boundaries.value),
                schema,
            )

        records = (
            build_fragments(self._lines)
            .where("begins AND ends")
            .select(*source_columns, "text", _is_first_record().alias("is_first"))
        )
        if fragmented_splits := [
            (split_id,) for split_id, boundary in self._edges.items() if any(boundary)
        ]:
            split_lines = self._lines.join(
                F.broadcast(
                    create_dataframe(self._spark, fragmented_splits, "split long")
                ),
                "split",
                "left_semi",
            )
            records = records.unionByName(
                _reassemble_records(
                    build_fragments(split_lines).where("NOT (begins AND ends)"),
                    source_columns,
                )
            )
        return records.select(
            *source_columns,
            _strip_line_ending(F.col("text")).alias("record"),
            "is_first",
        )

    @cached_property
    def _splits(self) -> list[Row]:
        """The quote-state transition of each split.

        ``opens`` and ``stays`` indicate whether a line ends inside quotes when it starts outside or inside them,
        respectively. If they are equal, the line resets the state regardless of earlier lines. Otherwise it either
        preserves or toggles the state.
        """
        opens = F.col("opens")
        stays = F.col("stays")
        line_id = F.col("number")
        toggles_after_reset = F.filter(
            "swaps", lambda toggle_id: 2 * toggle_id > F.coalesce("settling", F.lit(-1))
        )
        return sorted(
            self._lines.withColumn("number", F.monotonically_increasing_id())
            .groupBy(F.xxhash64("file").alias("file"), "start", "length", "split")
            .agg(
                F.max(F.when(opens == stays, 2 * line_id + opens.cast("long"))).alias(
                    "settling"
                ),
                F.collect_list(F.when(opens & ~stays, line_id)).alias("swaps"),
                F.some(opens).alias("has_line_breaks"),
                F.every(stays).alias("never_closes"),
            )
            .withColumns(
                {
                    "settled": F.col("settling") % 2 == 1,
                    "swapped": F.size(toggles_after_reset) % 2 == 1,
                }
            )
            .drop("settling", "swaps")
            .collect(),
            key=lambda split: (split.file, split.start),
        )

    @cached_property
    def _edges(self) -> dict[int, _SplitBoundaryState]:
        boundaries = {}
        for _, splits in groupby(self._splits, key=lambda split: split.file):
            in_quotes, unclosed_bytes = False, 0
            for split in splits:
                unclosed_bytes = (
                    unclosed_bytes + split.length
                    if in_quotes and split.never_closes
                    else 0
                )
                if unclosed_bytes > self._max_record_bytes:
                    file = self._lines.where(F.col("split") == split.split).first().file
                    raise ExportError(
                        f"{file} has a quote that is still open after {unclosed_bytes} bytes"
                    )
                ends_inside = (
                    in_quotes if split.settled is None else split.settled
                ) ^ split.swapped
                boundaries[split.split], in_quotes = (
                    _SplitBoundaryState(in_quotes, ends_inside),
                    ends_inside,
                )
        return boundaries


def read_records(
    spark: SparkSession, files: Sequence[str], sep: str, multiline: bool | None = None
) -> DataFrame:
    """Return ``file`` and ``record`` for every record in the given files, including headers and blank lines.

    A file of up to ``SMALL_FILE_BYTES`` that fits in one split is parsed by a single task, avoiding the extra
    pass that ``RecordScan`` needs. Set ``multiline=False`` if every line is known to be one record.
    """
    if multiline is False:
        return RecordScan(spark, _escape_glob_paths(files), sep).lines()
    size_limit = min(
        SMALL_FILE_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    uncompressed = [file for file in files if file.endswith((".csv", ".tsv"))]
    sizes = map_jobs(spark, HadoopFileSystem(spark).size_of, uncompressed)
    small_files = [
        file for file, size in zip(uncompressed, sizes) if size <= size_limit
    ]
    dfs = [_read_whole_file_records(spark, small_files, sep)] if small_files else []
    if large_files := sorted(set(files) - set(small_files)):
        scan = RecordScan(spark, _escape_glob_paths(large_files), sep)
        dfs.append(
            scan.records().drop("is_first") if scan.has_line_breaks else scan.lines()
        )
    return reduce(DataFrame.unionByName, dfs)


def build_field_pattern(sep: str) -> str:
    """Build a regex that matches one complete field and its trailing separator."""
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{re.escape(sep)}]*+{re.escape(sep)}'


def _read_whole_file_records(
    spark: SparkSession, files: Sequence[str], sep: str
) -> DataFrame:
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^{re.escape(sep)}\n]*+'
    record_pattern = rf"\G(?!\z)(?:\A\uFEFF)?+({field_pattern}(?:{re.escape(sep)}{field_pattern})*+)\n?"
    record_column = F.explode(
        F.regexp_extract_all("value", F.lit(record_pattern))
    ).alias("record")
    records = spark.read.text(_escape_glob_paths(files), wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), record_column
    )
    return records.withColumn(
        "record", _strip_line_ending(F.col("record").cast("binary"))
    )


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark reads the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def _is_first_record() -> Column:
    return (F.col("start") == 0) & (F.col("place") == 0)


def _reassemble_records(
    fragments: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Reassemble records that cross split boundaries. Each split contributes at most two fragments."""
    sorted_fragments = F.sort_array(
        F.collect_list(
            F.struct("start", "place", F.col("text").cast("string").alias("text"))
        )
    )
    return (
        fragments.withColumn(
            "number",
            F.count_if("begins").over(
                Window.partitionBy("file").orderBy("start", "place")
            ),
        )
        .groupBy(*source_columns, "number")
        .agg(
            F.array_join(sorted_fragments["text"], "\n").cast("binary").alias("text"),
            F.some(_is_first_record()).alias("is_first"),
        )
        .drop("number")
    )


def _strip_line_ending(record: Column) -> Column:
    ends_with_cr = F.substring(record, -1, 1) == F.lit(b"\r")
    return (
        F.when(ends_with_cr, F.substring(record, 1, F.length(record) - 1))
        .otherwise(record)
        .cast("string")
    )


def _pieces(
    batches: Iterable[pa.RecordBatch],
    source_columns: Sequence[str],
    boundaries: Mapping[int, _SplitBoundaryState],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's lines into fragments, breaking after every line that ends outside quotes.

    The first and last fragments of a split may be partial records.
    """
    for split_id, split_batches in groupby(
        _slice_batches_by_split(batches), key=lambda batch: batch["split"][0].as_py()
    ):
        if split_id not in boundaries:
            raise ExportError(
                "the files, or the settings by which Spark splits them, changed while they were read"
            )
        in_quotes = boundaries[split_id].starts_inside
        position = 0
        buffered = pa.array([], pa.binary())
        for batch in split_batches:
            ends_inside = _ends_inside_quotes(batch, in_quotes)
            lines = pa.concat_arrays([buffered, batch["line"].cast(pa.binary())])
            offsets = np.append(0, len(buffered) + np.flatnonzero(~ends_inside) + 1)
            yield _build_fragment_batch(
                batch.select([*source_columns, "start"]),
                lines,
                offsets,
                position,
                boundaries[split_id],
                ends=True,
            )
            in_quotes = ends_inside[-1]
            position = position + len(offsets) - 1
            buffered = lines[offsets[-1] :]
        if len(buffered):
            yield _build_fragment_batch(
                batch.select([*source_columns, "start"]),
                buffered,
                [0, len(buffered)],
                position,
                boundaries[split_id],
                ends=False,
            )


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_offsets = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        for start, end in pairwise([0, *split_offsets, len(batch)]):
            yield batch[start:end]


def _ends_inside_quotes(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return a boolean mask marking which of the consecutive lines end inside quotes."""
    opens, stays = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset >= 0, (opens ^ toggle_parity)[last_reset], starts_inside)
        ^ toggle_parity
    )


def _build_fragment_batch(
    split_metadata: pa.RecordBatch,
    lines: pa.Array,
    offsets: Sequence[int],
    first_position: int,
    boundary: _SplitBoundaryState,
    ends: bool,
) -> pa.RecordBatch:
    positions = first_position + np.arange(len(offsets) - 1)
    constants = split_metadata.take(np.zeros_like(positions))
    return pa.record_batch(
        {
            **dict(zip(constants.column_names, constants.columns)),
            "place": positions,
            "begins": (positions > 0) | (not boundary.starts_inside),
            "ends": np.full(len(positions), ends),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
            ),
        }
    )
