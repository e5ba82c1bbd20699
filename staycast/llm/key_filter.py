"""Bloom filter pre-filtering, to avoid shuffling large rows when few of them have a matching key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 64 << 20

# The size of the bitmaps that Spark aggregates.
_BLOCK_BITS = 1 << 15
_BITS_PER_KEY = 16
_NUM_HASHES = 3


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match the materialised ``keys`` and rows that cannot.

    The keys are broadcast as a blocked Bloom filter of at most ``max_bytes``. The false positive rate is about
    1 in 200, and rises beyond ``max_bytes / 2`` keys. The caller must still run an exact join or aggregation on
    the first DataFrame, so the filter affects only cost, not correctness. Null keys never match.
    """
    n_keys = keys.count()
    if not n_keys:
        return df.where(F.lit(False)), df
    n_blocks = max(
        min(n_keys * _BITS_PER_KEY + _BLOCK_BITS, 8 * max_bytes) // _BLOCK_BITS, 1
    )
    block_id = F.pmod(F.xxhash64(*on), F.lit(n_blocks))
    bit_positions = [
        F.pmod(F.xxhash64(*on, F.lit(seed)), F.lit(_BLOCK_BITS))
        for seed in range(_NUM_HASHES)
    ]
    bitmaps = (
        keys.select(block_id.alias("_block"), *on)
        .repartition("_block")
        .select("_block", F.explode(F.array(*bit_positions)).alias("bit"))
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        .select("_block", _to_byte_array(F.col("bitmap")).alias("_bytes"))
    )
    joined = df.join(F.broadcast(bitmaps), block_id == F.col("_block"), "left")
    conditions = [F.col(name).isNotNull() for name in (*on, "_bytes")] + [
        _is_bit_set(position) for position in bit_positions
    ]
    might_match = reduce(and_, conditions)
    return joined.where(might_match).drop(*bitmaps.columns), joined.where(
        ~might_match
    ).drop(*bitmaps.columns)


def _to_byte_array(bitmap: Column) -> Column:
    """Convert a bitmap to a tinyint array. Spark reads array elements in place, but copies a binary value per row."""
    positions = F.sequence(F.lit(1), F.lit(_BLOCK_BITS // 8))
    unsigned = F.transform(
        positions,
        lambda position: F.conv(F.hex(F.substring(bitmap, position, 1)), 16, 10).cast(
            "int"
        ),
    )
    return F.transform(
        unsigned,
        lambda byte: F.when(byte > 127, byte - 256).otherwise(byte).cast("tinyint"),
    )


def _is_bit_set(position: Column) -> Column:
    return (
        F.bit_get(
            F.get("_bytes", F.shiftright(position, 3).cast("int")),
            (position % 8).cast("int"),
        )
        == 1
    )
