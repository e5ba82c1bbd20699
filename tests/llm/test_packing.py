"""Test packing plans against brute-force and best-fit references, and packed rows with a round trip."""

import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from staycast.llm import packing, queries
from staycast.llm.packing_plan import best_fit_decreasing, plan_packing, reduce_instance
from staycast.sources.figures import create_dataframe
from tests.llm.corpus import create_documents_df, make_edge_case_rows

CAPACITY = 40


@cache
def fewest_sequences(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(rooms)
    choices = [
        (*rooms[:i], remaining - lengths[0], *rooms[i + 1 :])
        for i, remaining in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


def assert_no_gaps(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(
    strategies.lists(
        strategies.integers(4, 26) | strategies.integers(1, CAPACITY), max_size=9
    )
)
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_instance(Counter(lengths), CAPACITY)
    assert sum(
        (Counter(pattern * count) for pattern, count in fixed), remaining
    ) == Counter(lengths)
    assert all(sum(pattern) <= CAPACITY for pattern, _ in fixed)
    n_sequences = sum(count for _, count in fixed) + fewest_sequences(
        tuple(sorted(remaining.elements(), reverse=True))
    )
    assert n_sequences == fewest_sequences(tuple(sorted(lengths, reverse=True)))


def test_reduction_fixes_singletons_pairs_and_triples():
    fixed, remaining = reduce_instance(
        {39: 2, 28: 1, 15: 1, 13: 1, 12: 1, 11: 1}, CAPACITY
    )
    assert (fixed, remaining) == ([((39,), 2), ((28, 12), 1), ((15, 13, 11), 1)], {})


@given(strategies.lists(strategies.integers(1, CAPACITY), max_size=80))
def test_best_fit_on_counts_matches_per_item_best_fit(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in expected if fill + length <= CAPACITY), default=0
        )
        if best_fill:
            expected.remove(best_fill)
        expected.append(best_fill + length)
    sequence_lengths = Counter()
    for placement in best_fit_decreasing(Counter(lengths), CAPACITY):
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.sequences
        ):
            assert sequence_lengths[sequence_id] == placement.offset
            sequence_lengths[sequence_id] += placement.per_sequence * placement.length
    assert sorted(sequence_lengths.values()) == sorted(expected)


def test_plan_size_is_bounded_for_large_piece_counts():
    assert (
        len(plan_packing({length: 10**12 // length for length in range(1, 1025)}, 1024))
        < 10_000
    )


def test_packed_sequences_contain_every_document(spark, tokenizer_path, tokenizer):
    rows = make_edge_case_rows() + [
        (60, " a" * 63),
        (61, " a" * 64),
        *[(62, "the same short text")] * 40,
    ]
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(spark, rows).withColumn("length", F.lit(0)),
        tokenizer_path,
        64,
        end_id=2,
    )
    packed_df = packing.pack(
        pieces_df.withColumns(
            {"offset": F.lit("stale"), "rank": F.lit(7), "row": F.lit(8)}
        ),
        64,
    )
    packed_pieces = packed_df.collect()
    assert_no_gaps(packed_pieces, 64)
    assert {(piece["rank"], piece.row) for piece in packed_pieces} == {(7, 8)}

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            piece_tokens = token_ids[max(end - 64, 0) : end]
            expected[
                doc_id,
                piece_index,
                end - len(piece_tokens),
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
            ] += 1
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in packing.sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            piece.doc_id,
            piece.piece,
            piece.start,
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length],
        )
        for piece in packed_pieces
    )


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(create_dataframe(spark, [(5,), (length,)], "length int"), CAPACITY)


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_layout(create_documents_df(spark, [])).collect() == []


def test_corpus_packing_is_near_optimal(spark, medium_dir, tokenizer):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in docs
    }
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_no_gaps(pieces, 1024) <= 1.005 * total_tokens / 1024
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
        )
