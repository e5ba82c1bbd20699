"""Pack documents into training sequences of bounded length, splitting only those longer than one sequence."""

import struct
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycast.llm import arrays
from staycast.llm.packing_plan import Placement, plan_packing
from staycast.llm.pretokens import PretokenCache, find_pretoken_starts, unpack_token_ids
from staycast.llm.tasks import Columns, map_texts, stored, sanitize_text
from staycast.llm.texts import Texts
from staycast.llm.vocabularies import TokenizerDefinition, bytes_to_token_string


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers). A null or
    empty text yields only the end token. Rows with null or duplicate ids are processed normally, and other
    columns are dropped.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        _BatchEncoder(TokenizerDefinition.read(tokenizer_path))
    )

    def tokenize_and_split(batch: pa.RecordBatch, texts: Texts) -> Columns:
        ids, offsets = encoder.value.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(n_pieces))
        piece_idx = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.to_binary_array(
                np.insert(ids, offsets[1:], end_id), arrays.sizes_to_offsets(lengths)
            ),
        }

    texts_df = docs.select("doc_id", sanitize_text("text").alias("text"))
    return map_texts(
        texts_df,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces contiguously into sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    The plan is computed from the ``length`` histogram of the whole table (see ``packing_plan``); the n-th piece
    of each length is assigned to the n-th slot for that length. Pieces of equal length, including duplicate
    rows, are assigned in read order. Existing ``sequence_id`` and ``offset`` columns are overwritten. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    length = F.col("length").cast("long")
    indexed_pieces = stored(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.when(length.between(1, capacity), length).alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("position"),
        )
    )
    histogram = dict(indexed_pieces.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    placements = _build_placements_df(
        pieces.sparkSession, plan_packing(histogram, capacity)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(indexed_pieces)
        .join(F.broadcast(placements), "length")
        .where(relative_rank.between(0, F.col("sequences") * F.col("per_sequence") - 1))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("offset")
                + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows with ``sequence_id``, ``ids`` and the pieces' start ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length, windowing by input partition to avoid skew on common lengths."""
    cumulative_window = Window.partitionBy("length").orderBy("part")
    partition_offsets = (
        pieces.groupBy("length", "part")
        .count()
        .select(
            "length",
            "part",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("before"),
        )
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("position"))
        - 1
    )
    ranked = pieces.withColumn("in_part", local_rank).join(
        partition_offsets, ["length", "part"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("in_part"))


def _build_placements_df(spark: SparkSession, plan: list[Placement]) -> DataFrame:
    """Convert the plan to a DataFrame, adding the rank of each placement's first piece.

    Its size is bounded by a function of the capacity, regardless of the number of pieces.
    """
    next_rank, rows = Counter(), []
    for placement in plan:
        rows.append(placement._asdict() | {"first_rank": next_rank[placement.length]})
        next_rank[placement.length] += placement.sequences * placement.per_sequence
    schema = pa.schema(
        (name, pa.int64()) for name in (*Placement._fields, "first_rank")
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


class _BatchEncoder:
    """Encodes batches with the ``tokenizers`` library, caching the result for each distinct pre-token."""

    def __init__(self, definition: TokenizerDefinition):
        self._definition = definition

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return unpack_token_ids(
            texts,
            find_pretoken_starts(texts, self._definition.special_tokens),
            self._packed_ids,
        )

    @cached_property
    def _packed_ids(self) -> PretokenCache:
        tokenizer = Tokenizer.from_str(self._definition.source)
        model = tokenizer.model
        special_tokens = frozenset(self._definition.special_tokens)

        def encode_pretoken(pretoken: bytes) -> bytes:
            if pretoken in special_tokens:
                return struct.pack("<I", tokenizer.token_to_id(pretoken.decode()))
            ids = [
                token.id for token in model.tokenize(bytes_to_token_string(pretoken))
            ]
            return struct.pack(f"<{len(ids)}I", *ids)

        return PretokenCache(encode_pretoken)
