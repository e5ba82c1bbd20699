"""Test that 10 MB texts are processed without truncation and within a small executor's memory."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staycast.llm import bpe
from staycast.llm.near_duplicates import find_near_duplicate_groups
from staycast.llm.quality_rules import RULES, apply_rules
from staycast.llm.substrings import remove_repeated_passages
from staycast.llm.texts import Texts
from staycast.llm.token_counts import TokenCounter
from staycast.llm.vocabularies import TokenizerDefinition
from tests.compare import to_sorted_tuples
from tests.llm.corpus import create_documents_df, prose

TEXT_BYTES = 10_000_000
PROC_STATUS_PATH = Path("/proc/self/status")


@pytest.fixture(scope="module")
def long_text() -> str:
    """Build a text from unique three-word phrases so that no word 5-gram repeats."""
    text = " ".join(
        f"row{row} meets column{column}" for row in range(680) for column in range(680)
    )
    assert len(text) > TEXT_BYTES
    return text


def count_with_peak_bytes(tokenizer_path: str, text: str) -> tuple[int, int]:
    (n_tokens,) = TokenCounter(TokenizerDefinition.read(tokenizer_path)).count(
        Texts.of([text])
    )["n_tokens"]
    return n_tokens, 1024 * int(
        re.search(r"VmHWM:\s*(\d+)", PROC_STATUS_PATH.read_text())[1]
    )


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(),
    reason="the peak memory of a process is read from Linux",
)
def test_single_long_pretoken_is_fully_merged_in_bounded_memory(
    tokenizer_path, tokenizer
):
    text = "tion" * (TEXT_BYTES // 4)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(count_with_peak_bytes, tokenizer_path, text)
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        n_tokens, peak_bytes = future.result()
    assert n_tokens == expected
    assert peak_bytes < 50 * TEXT_BYTES


def test_token_ids_match_tiktoken_and_round_trip(
    spark, long_text, ranks_path, rank_encoding
):
    row = (
        bpe.decode(
            bpe.encode(create_documents_df(spark, [(1, long_text)]), ranks_path),
            ranks_path,
        )
        .toArrow()
        .to_pylist()[0]
    )
    assert row["ids"] == rank_encoding.encode_ordinary(long_text)
    assert row["decoded"] == long_text.encode()


def test_quality_rules_detect_opening_phrase_repeated_in_last_line(spark, long_text):
    words = long_text.split()
    docs_df = create_documents_df(spark, [(1, f"{long_text}\n{' '.join(words[:6])} #")])
    count_cols = ("n_words", "n_repeat_words", "n_symbols")
    assert to_sorted_tuples(
        apply_rules(docs_df, RULES, count_cols).select(*count_cols)
    ) == [(len(words) + 7, 12, 1)]


def test_removes_repeated_passage_at_end_of_text(spark, long_text):
    passage = prose("passage", 60)
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, [(1, passage), (2, f"{long_text} {passage}")])
    )
    lengths_df = deduplicated_df.select("doc_id", F.length("text"), "removed_chars")
    assert to_sorted_tuples(lengths_df) == [
        (1, len(passage), 0),
        (2, len(long_text), len(passage) + 1),
    ]


def test_groups_near_duplicate_but_not_first_half_of_text(spark, long_text):
    texts = [
        long_text,
        f"another opening {long_text}",
        long_text[: len(long_text) // 2],
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts))
    ).select("doc_id", "n_shingles", "component_id")
    assert to_sorted_tuples(groups_df) == list(
        zip(range(3), (len(text.split()) - 4 for text in texts), (0, 0, 2))
    )
