"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks, which are pre-tokenized in parallel. A chunk may start
in the middle of a word or character, so its first boundaries can be wrong. However, once it shares a boundary
with the previous chunk (the ``seam`` column), both chunks tokenize identically. The chunks are stitched at
these shared boundaries, and the resulting segments are encoded in parallel.
"""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.merging import apply_bpe_merges
from staycast.llm.pretokens import (
    CONTEXT_BYTES,
    PretokenCache,
    find_pretoken_starts,
    unpack_token_ids,
)
from staycast.llm.tasks import Columns, map_texts, sanitize_text
from staycast.llm.texts import SLICE_BYTES, Texts
from staycast.llm.vocabularies import read_ranks
from staycast.shipping import ship_package

# _TEXT_KEY identifies a long text even if doc_id is not unique. _PART_KEY adds a part's starting byte offset.
_TEXT_KEY = ("doc_id", "digest", "copies")
_PART_KEY = (*_TEXT_KEY, "origin")
_PART_SCHEMA = "doc_id long, digest string, copies long, origin int"


class RankEncoder:
    """Encodes pre-tokens using BPE merge ranks. When broadcast, its cache is reused across tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def encode(self, texts: Texts, starts: np.ndarray) -> pa.ListArray:
        return arrays.to_list_array(*unpack_token_ids(texts, starts, self._packed_ids))

    @cached_property
    def _packed_ids(self) -> PretokenCache:
        return PretokenCache(self._encode_pretoken)

    def _encode_pretoken(self, pretoken: bytes) -> bytes:
        ranks = self._ranks
        if pretoken in ranks:
            return struct.pack("<I", ranks[pretoken])
        _, next_starts = apply_bpe_merges(
            pretoken, lambda pair: ranks.get(pair[0] + pair[1])
        )
        ids, start = [], 0
        while start < len(pretoken):
            ids.append(ranks[pretoken[start : next_starts[start]]])
            start = next_starts[start]
        return struct.pack(f"<{len(ids)}I", *ids)


def encode(
    docs: DataFrame,
    ranks_path: str,
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Tokenize each ``text`` with the ranks in a ``.tiktoken`` file, returning ``doc_id`` and token ``ids``.

    No special tokens are used, and chunk sizes do not affect the result. Texts that fit in one chunk are
    encoded without a shuffle. Null or empty texts produce no ids. Each input row produces exactly one output
    row, even if its ``doc_id`` is null or duplicated. Other columns are dropped.
    """
    if not 4 * CONTEXT_BYTES <= overlap_bytes <= chunk_bytes:
        raise ValueError(
            f"overlap_bytes must lie between {4 * CONTEXT_BYTES} and chunk_bytes"
        )
    encoder = docs.sparkSession.sparkContext.broadcast(
        RankEncoder(read_ranks(ranks_path))
    )
    df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").cast("binary").alias("text")
    )
    is_short = F.length("text") <= chunk_bytes + overlap_bytes

    def encode_single_chunks(batch: pa.RecordBatch, texts: Texts) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": encoder.value.encode(texts, find_pretoken_starts(texts)),
        }

    short_df = map_texts(
        df.where(is_short), encode_single_chunks, "doc_id long, ids array<int>"
    )
    chunks = _add_pretoken_boundaries(
        _split_overlapping_chunks(df.where(~is_short), chunk_bytes, overlap_bytes)
    )
    return short_df.unionByName(
        _encode_segments(_stitch_chunks(chunks, chunk_bytes, overlap_bytes), encoder)
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the tokens in ``ids``.

    The column is binary because a slice of a text's ids can end mid-character. It is null if ``ids`` is null
    or contains a null or unknown id. An existing ``decoded`` column is overwritten.
    """
    ship_package(encoded.sparkSession)
    tokens_by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
    vocabulary = encoded.sparkSession.sparkContext.broadcast(
        pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary())
    )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        row_slices = arrays.iter_row_slices(
            np.diff(arrays.get_list_offsets(ids)), SLICE_BYTES // 4
        )
        return pa.concat_arrays(
            [
                _concatenate_tokens(ids[row_slice], vocabulary.value)
                for row_slice in row_slices
            ]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


def _concatenate_tokens(ids: pa.ListArray, vocabulary: pa.Array) -> pa.BinaryArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    offsets = arrays.get_list_offsets(ids)
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    data, token_offsets = arrays.get_binary_buffers(tokens)
    all_ids_known = (
        arrays.sum_rows(tokens.is_null().to_numpy(zero_copy_only=False), offsets) == 0
    )
    decoded = arrays.to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
    return pc.if_else(pc.and_(ids.is_valid(), all_ids_known), decoded, None)


def _split_overlapping_chunks(
    df: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split long texts into chunks. One shuffle distributes and deduplicates them, with counts in ``copies``."""
    chunk_starts = F.sequence(
        F.lit(0), F.length("text") - overlap_bytes - 1, F.lit(chunk_bytes)
    )
    return (
        df.withColumn("digest", F.sha2("text", 256))
        .withColumn("origin", F.explode(chunk_starts))
        .withColumn(
            "text",
            F.substring("text", F.col("origin") + 1, chunk_bytes + overlap_bytes),
        )
        .groupBy("doc_id", "digest", "origin", "text")
        .agg(F.count("*").alias("copies"))
    )


def _add_pretoken_boundaries(chunks: DataFrame) -> DataFrame:
    """Pre-tokenize each chunk independently and add ``boundaries``, as byte offsets into the full text."""

    def pretokenize(batch: pa.RecordBatch, texts: Texts) -> Columns:
        starts = find_pretoken_starts(texts)
        offsets = starts.searchsorted(texts.offsets)
        shifts = np.repeat(
            batch["origin"].to_numpy() - texts.offsets[:-1], np.diff(offsets)
        )
        boundaries = arrays.to_list_array(starts + shifts, offsets)
        return {name: batch[name] for name in (*_PART_KEY, "text")} | {
            "boundaries": boundaries
        }

    return map_texts(
        chunks, pretokenize, f"{_PART_SCHEMA}, text binary, boundaries array<int>"
    )


def _stitch_chunks(
    chunks: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Stitch chunks into contiguous, non-overlapping segments of complete pre-tokens.

    Adjacent chunks share no boundary if a single pre-token spans their overlap. In that case they are joined at
    the midpoint of the overlap, where both are correct, and belong to the same segment.
    """
    window = Window.partitionBy(*_TEXT_KEY).orderBy("origin")
    origin = F.col("origin")
    begin = F.col("begin")
    end = F.col("end")
    head = F.filter(
        "boundaries", lambda offset: offset < origin + overlap_bytes - CONTEXT_BYTES
    )
    tail = F.filter("boundaries", lambda offset: offset >= origin + chunk_bytes)
    shared_boundary = F.when(origin == 0, 0).otherwise(
        F.array_min(F.array_intersect(head, F.lag(tail).over(window)))
    )
    trimmed_chunk = F.struct(
        begin,
        F.substring("text", begin - origin + 1, end - begin).alias("text"),
        F.filter("boundaries", lambda offset: (offset >= begin) & (offset < end)).alias(
            "boundaries"
        ),
    )
    return (
        chunks.withColumn("seam", shared_boundary)
        .withColumn("begin", F.coalesce("seam", origin + overlap_bytes // 2))
        .withColumn(
            "end", F.coalesce(F.lead("begin").over(window), origin + F.length("text"))
        )
        .select(
            *_TEXT_KEY,
            F.max("seam").over(window).alias("stretch"),
            trimmed_chunk.alias("part"),
        )
        .withColumnRenamed("stretch", "origin")
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY)
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            *_PART_KEY,
            F.aggregate(
                "parts.text", F.lit(b""), lambda acc, text: F.concat(acc, text)
            ).alias("text"),
            F.flatten("parts.boundaries").alias("boundaries"),
        )
    )


def _encode_segments(segments: DataFrame, encoder: Broadcast) -> DataFrame:
    """Encode the stitched segments and concatenate each text's token ids in order."""

    def encode_pretokens(batch: pa.RecordBatch, texts: Texts) -> Columns:
        counts = np.diff(arrays.get_list_offsets(batch["boundaries"]))
        shifts = np.repeat(texts.offsets[:-1] - batch["origin"].to_numpy(), counts)
        ids = encoder.value.encode(
            texts, batch["boundaries"].flatten().to_numpy() + shifts
        )
        return {name: batch[name] for name in _PART_KEY} | {"ids": ids}

    return (
        map_texts(segments, encode_pretokens, f"{_PART_SCHEMA}, ids array<int>")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("origin", "ids")))["ids"]
            ).alias("ids")
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "ids")
    )
