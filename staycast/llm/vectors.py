"""Embedding utilities, including the 16-bit quantization used during graph construction and traversal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.tasks import Columns, map_batches


def filter_valid_vectors(df: DataFrame, key_col: str) -> DataFrame:
    """Return ``key_col``, ``embedding`` in double precision, and ``node``, a hash of the embedding.

    Drops rows with a null key and vectors that are null, all zero, or contain a null or non-finite
    component. Rows with the same key are deduplicated by keeping the lexicographically smallest vector.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(embedding, lambda value: value != 0)
    return (
        df.where(F.col(key_col).isNotNull() & is_valid)
        .groupBy(F.col(key_col).cast("long").alias(key_col))
        .agg(F.min(embedding).alias("embedding"))
        .withColumn("node", F.xxhash64("embedding"))
    )


def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Quantize vectors of equal dimension to int16, returning one row per ``node``.

    ``scale`` is the vector's maximum absolute value, and ``code`` is the vector quantized relative to that scale.
    """

    def quantize_batch(batch: pa.RecordBatch) -> list[Columns]:
        matrix = arrays.list_array_to_matrix(
            batch["embedding"], len(batch["embedding"][0])
        )
        scales = np.abs(matrix).max(axis=1)
        codes = np.rint(matrix / scales[:, None] * np.iinfo(np.int16).max).astype("<i2")
        offsets = np.arange(len(codes) + 1) * codes.shape[1]
        return [
            {
                "node": batch["node"],
                "scale": scales,
                "code": arrays.to_binary_array(codes.ravel(), offsets),
            }
        ]

    distinct_vectors = vectors.groupBy("node").agg(
        F.min("embedding").alias("embedding")
    )
    return map_batches(
        distinct_vectors, quantize_batch, "node long, scale double, code binary"
    )


def codes_to_matrix(codes: pa.Array) -> np.ndarray:
    return arrays.get_binary_buffers(codes)[0].view("<i2").reshape(len(codes), -1)


def inner_product(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda left, right: left * right)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
