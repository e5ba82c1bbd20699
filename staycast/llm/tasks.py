"""Helpers for processing Arrow batches with NumPy in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.llm import arrays
from staycast.llm.texts import SLICE_BYTES, Texts
from staycast.session import freeing_shuffles
from staycast.shipping import ship_package
from staycast.sources.files import HadoopFileSystem
from staycast.sources.layouts import TableLayout, read_bucketed, write_bucketed
from staycast.sources.scratch import materialize, new_scratch_path

Columns = Mapping[str, Any]
"""Mapping from column names to equal-length NumPy arrays, Arrow arrays or lists."""


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_text_columns(
    df: DataFrame, func: Callable[[Texts], Columns], schema: str, source: str = "text"
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to the ``source`` text column.

    Only the text is serialized to Python; all other columns stay in the JVM and can still be pruned.
    """
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_columns(strings: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts), arrow_schema)
            for texts in Texts.of(strings).slices()
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Unpack the struct with a generator so that predicate pushdown cannot evaluate the UDF a second time.
    return df.drop(*arrow_schema.names).select(
        "*", F.inline(F.array(compute_columns(sanitize_text(source))))
    )


def build_text_filter(
    df: DataFrame, predicate: Callable[[Texts], np.ndarray]
) -> Column:
    """Build a filter condition on the ``text`` column from a predicate that returns a boolean mask per batch."""
    ship_package(df.sparkSession)

    @F.arrow_udf("boolean")
    def evaluate_predicate(strings: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predicate(texts) for texts in Texts.of(strings).slices()])
        )

    return evaluate_predicate(sanitize_text("text"))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batch iterator to zero or more batches matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each input batch to zero or more batches matching ``schema``."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, Texts], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but apply ``func`` to slices containing about 1 MB of the ``text`` column."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = Texts.of(batch["text"])
        for row_slice, text_slice in zip(
            arrays.iter_row_slices(texts.sizes, SLICE_BYTES), texts.slices()
        ):
            yield func(batch[row_slice], text_slice)

    return map_batches(df, process_batch, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each group to zero or more batches matching ``schema``. The caller must bound the group size."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.Table.from_batches(list(batches))):
            yield _to_record_batch(columns, arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def stored(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and release the shuffle files used to compute it.

    Spark would otherwise keep all upstream shuffle files on disk until garbage collection.
    If ``scratch_dir`` comes from ``temp_scratch_dir``, the data is deleted along with that directory.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df, scratch_dir)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``stored``, for data already partitioned by bucket. The result needs no shuffle when joined on ``key``."""
    spark = df.sparkSession
    layout = TableLayout(bucket_keys=[key], buckets=num_buckets)
    path = HadoopFileSystem(spark).qualified(new_scratch_path(spark, "buckets"))
    with freeing_shuffles(spark):
        write_bucketed(df, path, layout, shuffle=False)
    return read_bucketed(spark, path, df.schema, layout)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
