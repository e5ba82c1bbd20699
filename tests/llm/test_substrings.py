"""Test chunking, and compare substring deduplication with a brute-force search of all 50-word windows."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.chunking import GEAR_TABLE, Chunks, gear_hashes, max_chunk_length
from staycast.llm.substrings import remove_repeated_passages
from staycast.llm.texts import Texts
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    make_edge_case_rows,
    prose,
)


def split_into_chunks(*texts: str) -> list[list[bytes]]:
    batch = Texts.of(texts)
    bounds = Chunks.of(batch, max_words=17).bounds
    spans = batch.spans(
        batch.words.starts[bounds[:-1]], batch.words.ends[bounds[1:] - 1]
    )
    chunks = [
        batch.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]
    return [chunks[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


def deduplicate_words_brute_force(texts: list[str], min_words: int) -> list[list[str]]:
    """Return each text's words, excluding those covered by a repeat of an earlier `min_words`-word window."""
    seen, deduplicated = set(), []
    for words in map(WORD_PATTERN.findall, texts):
        duplicate_mask = np.zeros(len(words), bool)
        for start in range(len(words) - min_words + 1):
            window = " ".join(words[start : start + min_words])
            duplicate_mask[start : start + min_words] |= window in seen
            seen.add(window)
        deduplicated.append(
            [
                word
                for word, is_duplicate in zip(words, duplicate_mask)
                if not is_duplicate
            ]
        )
    return deduplicated


def test_gear_hashes_match_recurrence():
    data = np.frombuffer(prose(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_all_words_and_are_stable_under_insertion():
    words = prose(1, 2000).split()
    before, after = split_into_chunks(
        " ".join(words), " ".join([*words[:700], "inserted", *words[700:]])
    )
    assert b" ".join(before).decode().split() == words
    assert 8 < len(words) / len(before) < 10
    assert len(set(before) - set(after)) <= 3
    assert split_into_chunks("other text", "", " ".join(words)) == [
        [b"other text"],
        [],
        before,
    ]


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from(["a", "b", "the", "größe", "x" * 40]),
        min_size=9,
        max_size=60,
    )
)
def test_window_anchor_is_independent_of_position(window):
    batch = Texts.of(
        [" ".join(window), "\n ".join([prose(1, 30), *window, prose(2, 30)])]
    )
    chunks = Chunks.of(batch, max_chunk_length(len(window)))
    standalone_digest, embedded_digest = chunks.digests(
        chunks.anchors[[0, len(window) + 30]]
    )
    assert standalone_digest == embedded_digest


@pytest.mark.parametrize("min_words", [9, 50])
def test_deduplication_matches_brute_force_on_long_words_repeats_and_edited_excerpts(
    spark, min_words
):
    rng, texts = random.Random(1), []
    sources = [
        prose("plain", 400).split(),
        [word * 15 for word in prose("long", 400).split()],
        rng.choices("ab", k=400),
        ["echo"] * 70 + ["tick", "tock"] * 40 + prose("loop", 7).split() * 20,
    ]
    for doc_id in range(160):
        source = sources[doc_id % len(sources)]
        start = rng.randrange(len(source) - 40)
        excerpt = [
            word if rng.random() > 0.01 else "edit"
            for word in source[start : start + rng.randint(40, 90)]
        ]
        words = [
            *prose(doc_id, doc_id % 7).split(),
            *excerpt,
            *prose(f"after {doc_id}", doc_id % 5).split(),
        ]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)
        )
    deduplicated_rows = to_sorted_tuples(
        remove_repeated_passages(
            create_documents_df(spark, enumerate(texts)), min_words
        ).select("doc_id", "text")
    )
    assert [
        text.split() for _, text in deduplicated_rows
    ] == deduplicate_words_brute_force(texts, min_words)


def test_passages_are_removed_per_text_when_doc_ids_are_duplicated(spark):
    passage = prose("passage", 60)
    unique_text = prose("clean", 70)
    rows = [
        (1, passage),
        (2, f"new {passage}"),
        (2, f"new {passage}"),
        (2, unique_text),
    ]
    deduplicated_df = remove_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert Counter(to_sorted_tuples(deduplicated_df)) == Counter(
        [(1, passage), (2, "new"), (2, "new"), (2, unique_text)]
    )


def test_rejects_min_words_too_small_for_chunking(spark):
    with pytest.raises(ValueError, match="more than 8 words"):
        remove_repeated_passages(create_documents_df(spark, []), min_words=8)


def test_removes_exact_duplicate_spans_and_keeps_first_occurrence(spark):
    rows, expected = [], []
    for case in range(150):
        passage = prose(f"passage {case}", 49 + case % 3)
        for copy in range(2):
            prefix = f"{prose(f'{case} {copy}', case % 20 + 1)}{copy}"
            suffix = f"{copy}{prose(f'{copy}-{case}', 12)}"
            rows.append((2 * case + copy, f"{prefix} {passage} {suffix}"))
            should_remove = copy and case % 3
            span = (len(prefix) + 1, len(prefix) + len(passage) + 2)
            expected_values = (
                (f"{prefix} {suffix}", [span], len(passage) + 1)
                if should_remove
                else (rows[-1][1], [], 0)
            )
            expected.append((2 * case + copy, *expected_values))
    assert (
        to_sorted_tuples(
            remove_repeated_passages(create_documents_df(spark, reversed(rows)))
        )
        == expected
    )


def test_handles_full_duplicates_line_breaks_and_repeats_within_document(spark):
    passage = prose("passage", 80)
    other_passage = prose("other", 60)
    cases = [
        (f"{passage}\nfirst", f"{passage}\nfirst"),
        (f" {passage} \n", ""),
        (f"above\n{passage}\nbelow", "above\nbelow"),
        (f"Ünï 😀 {passage}\nnext line", "Ünï 😀\nnext line"),
        (f"{passage}\nrest", "rest"),
        (f"1 {other_passage} 2 {other_passage} 3 {passage}", f"1 {other_passage} 2 3"),
        (f"3 {passage} 3", "3"),
        ("again and " * 2000, "again and "),
    ]
    cases += [
        (f"{number} {passage} {number}", f"{number} {number}")
        for number in range(4, 504)
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == list(
        enumerate(text for _, text in cases)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    extra_columns = {
        "row": F.lit(1),
        "excerpts": F.lit(2),
        "spans": F.lit(3),
        "removed_chars": F.lit("stale"),
    }
    result_df = remove_repeated_passages(
        create_documents_df(spark, make_edge_case_rows()).withColumns(extra_columns)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "excerpts",
        "spans",
        "removed_spans",
        "removed_chars",
    ]
    assert Counter(to_sorted_tuples(result_df.drop("removed_spans"))) == Counter(
        (*row, 1, 2, 3, 0) for row in make_edge_case_rows()
    )


def test_corpus_deduplication_matches_brute_force(spark, medium_dir):
    deduplicated = (
        queries.deduplicated_passages(spark, medium_dir).toArrow().sort_by("doc_id")
    )
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert list(
        map(WORD_PATTERN.findall, deduplicated["text"].to_pylist())
    ) == deduplicate_words_brute_force(texts, 50)
    assert np.count_nonzero(deduplicated["removed_chars"]) > 50
