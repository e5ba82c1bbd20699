"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import hashlib
import struct
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staycast.llm import bpe, queries
from staycast.llm.merging import apply_bpe_merges
from staycast.llm.pretokens import SPLIT_PATTERN, PretokenCache, find_pretoken_starts
from staycast.llm.texts import Texts
from staycast.llm.token_counts import TokenCounter, count_tokens
from staycast.llm.vocabularies import TokenizerDefinition, get_tokenizer_path
from staycast.sources.figures import create_dataframe
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    edge_case_batch_strategy,
)


@settings(max_examples=500, deadline=None)
@given(edge_case_batch_strategy)
def test_pretokens_match_split_pattern(batch):
    texts = Texts.of(batch)
    data = texts.data.tobytes()
    starts = find_pretoken_starts(texts).tolist()
    pretokens = [
        data[start:end].decode() for start, end in zip(starts, [*starts[1:], len(data)])
    ]
    assert pretokens == [
        match for text in batch for match in regex.findall(SPLIT_PATTERN, text)
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    ranks = {(b"b", b"c"): 0, (b"a", b"a"): 1, (b"a", b"b"): 2, (b"a", b"bc"): 3}
    n_merges, next_offsets = apply_bpe_merges(b"aaabc", ranks.get)
    assert (n_merges, next_offsets[0], next_offsets[2]) == (3, 2, 5)


@settings(max_examples=500, deadline=None)
@given(
    st.text("ab", max_size=60),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.integers(1, 70),
)
def test_merges_match_naive_bpe_for_any_ranks_and_page_size(text, tokens, page_size):
    ranks = {token.encode(): rank for rank, token in enumerate(tokens)}
    symbols = [char.encode() for char in text]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    n_merges, next_offsets = apply_bpe_merges(
        text.encode(), lambda pair: ranks.get(b"".join(pair)), page_size
    )
    assert n_merges == len(text) - len(symbols)
    assert [end for end in next_offsets if end > 0] == list(
        accumulate(map(len, symbols))
    )


def test_pretoken_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(PretokenCache, "MAX_ENTRIES", 10)
    cache = PretokenCache(len)
    assert [cache[b"x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10


@pytest.mark.parametrize(("chunk_bytes", "overlap_bytes"), [(32_768, 256), (37, 32)])
def test_token_ids_are_independent_of_chunking(
    spark, ranks_path, rank_encoding, chunk_bytes, overlap_bytes
):
    shifted_rows = [
        (100 + shift, "." * shift + "".join(EDGE_CASE_TEXTS[2:7]) * 3)
        for shift in range(40)
    ]
    rows = make_edge_case_rows() + shifted_rows
    docs_df = create_documents_df(spark, rows).withColumns(
        {"ids": F.lit(1), "origin": F.lit("web")}
    )
    decoded_rows = bpe.decode(
        bpe.encode(docs_df, ranks_path, chunk_bytes, overlap_bytes), ranks_path
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in decoded_rows
    ) == Counter(
        (
            doc_id,
            tuple(rank_encoding.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(
    spark, ranks_path, rank_encoding
):
    partial_char_ids = rank_encoding.encode_ordinary("😀")[:1]
    id_lists = [partial_char_ids, [], None, [64, None], [-1], [64, 99_999]]
    decoded_df = bpe.decode(
        create_dataframe(spark, enumerate(id_lists), "row int, ids array<int>"),
        ranks_path,
    )
    expected = [
        rank_encoding.decode_bytes(partial_char_ids),
        b"",
        None,
        None,
        None,
        None,
    ]
    assert [row.decoded for row in decoded_df.orderBy("row").collect()] == expected


@pytest.fixture(scope="module")
def counter(tokenizer_path):
    return TokenCounter(TokenizerDefinition.read(tokenizer_path))


@settings(max_examples=300, deadline=None)
@given(edge_case_batch_strategy)
def test_token_counts_match_reference_with_special_tokens(counter, tokenizer, batch):
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in batch]
    assert counter.count(Texts.of(batch))["n_tokens"].tolist() == expected


def test_counts_tokens_for_each_edge_case_row(spark, tokenizer_path, tokenizer):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"n_tokens": F.lit("stale"), "a.b": F.lit(1)}
    )
    counts_df = count_tokens(docs_df, tokenizer_path)
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_bytes", "n_tokens"]
    assert Counter(
        to_sorted_tuples(counts_df.select("doc_id", "n_bytes", "n_tokens"))
    ) == Counter(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerDefinition.read(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, ranks_path, tokenizer_path):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )
    assert count_tokens(create_documents_df(spark, []), tokenizer_path).collect() == []


def test_queries_match_reference_tokenizers(spark, small_dir, rank_encoding, tokenizer):
    expected_round_trips, expected_counts = [], []
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        data, ids = doc["text"].encode(), rank_encoding.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), data)
        )
        expected_round_trips.append((doc["doc_id"], len(ids), *digests))
        n_tokens = len(tokenizer.encode(doc["text"], add_special_tokens=False))
        expected_counts.append((doc["doc_id"], len(data), n_tokens, n_tokens > 1024))
    assert (
        to_sorted_tuples(queries.bpe_round_trip(spark, small_dir))
        == expected_round_trips
    )
    assert to_sorted_tuples(queries.token_counts(spark, small_dir)) == expected_counts
