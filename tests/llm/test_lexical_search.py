"""Test ranked lexical search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staycast.llm import lexical_search, queries, queries_sql
from staycast.llm.key_filter import split_by_bloom_filter
from staycast.llm.lexical_search import group_identical_bags, rank_documents
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    run_corpus_sql,
    prose,
)


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    query_terms = defaultdict(set)
    ranking = []
    for item_id, text in items:
        if item_id is not None:
            query_terms[item_id] |= set(terms(text))

    def score_term(bag: Counter, term: bytes) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        return idf * (
            10**9
            * bag[term]
            // (1000 * bag[term] + 20 * (50 + 50 * bag.total() * n_docs // n_terms))
        )

    for item_id in sorted(query_terms):
        top_k = sorted(
            (-sum(score_term(bag, term) for term in query_terms[item_id]), doc_id)
            for doc_id, bag in bags
        )[:k]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranking


def search(spark, docs: list[tuple], items: list[tuple], **options) -> list[tuple]:
    conflicting_cols = dict.fromkeys(("bag", "m", "n", "score", "rank"), F.lit("other"))
    queries_df = (
        create_documents_df(spark, items)
        .toDF("item_id", "text")
        .withColumns(conflicting_cols)
    )
    return to_sorted_tuples(
        rank_documents(
            create_documents_df(spark, docs).withColumns(conflicting_cols),
            queries_df,
            **options,
        )
    )


def test_benchmark_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.BENCHMARK_MATCHES)
    assert_same_rows(queries.benchmark_matches(spark, medium_dir), expected)


@pytest.mark.parametrize("block_bytes", [250, 1 << 20])
def test_ranking_handles_edge_cases_large_duplicate_groups_and_ties(spark, block_bytes):
    rng = random.Random(1)
    words = ["Sea", "sea", "dune", "ÖL", "öl", "a1", "word", "海"]
    texts = [
        "sea, dune",
        "sea_x",
        "dune-y",
        "SEA z",
        *("!".join(rng.choices(words, k=4)) for _ in range(40)),
    ]
    docs = make_edge_case_rows() + [
        (doc_id, rng.choice(texts[: 4 if doc_id % 3 else None]))
        for doc_id in range(900, 100, -1)
    ]
    items = [
        (1, "sea dune"),
        (2, "ÖL öl ÖL"),
        (3, None),
        (4, "unknown"),
        (None, "sea"),
        (5, "a1"),
        (5, "海 one"),
    ]
    items += [
        (6, prose("long", 40)),
        (6, prose("long", 40)),
        (7, "Größe 中文　テキスト don't"),
    ]
    expected = rank_brute_force(docs, items, 7)
    assert {row[0] for row in expected} == {1, 2, 5, 6, 7}
    assert search(spark, docs, items, k=7, block_bytes=block_bytes) == expected


def test_ties_across_groups_break_by_id_and_zero_idf_terms_match_nothing(spark):
    docs = [(doc_id, f"the {('sea', 'dune')[doc_id % 2]}") for doc_id in range(600)]
    results = search(spark, docs, [(1, "sea dune"), (2, "the")], k=5)
    assert [row[:3] for row in results] == [
        (1, doc_id + 1, doc_id) for doc_id in range(5)
    ]


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    rows = [
        (doc_id, 100 + (doc_id == 8), b"b" if doc_id == 9 else b"a")
        for doc_id in range(9, -1, -1)
    ]
    monkeypatch.setattr(lexical_search.F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    groups_df = group_identical_bags(
        create_dataframe(spark, rows, "doc_id long, m long, bag binary"), max_members=3
    )
    assert to_sorted_tuples(groups_df) == [
        (100, b"a", [0, 1, 2]),
        (100, b"b", [9]),
        (101, b"a", [8]),
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "?")])]
)
def test_returns_no_results_without_documents_or_query_terms(spark, docs, items):
    assert search(spark, docs, items) == []


@pytest.mark.parametrize(("max_bytes", "most"), [(1 << 20, 20_400), (1, 60_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bytes, most
):
    df = spark.range(60_001).select(
        F.when(F.col("id") < 60_000, F.col("id")).alias("id")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(0, 60_000, 3), ["id"], max_bytes
    )
    assert (
        candidates_df.where("id % 3 = 0").count()
        == 20_000
        <= candidates_df.count()
        <= most
    )
    assert (
        unmatched_df.count() == 60_001 - candidates_df.count()
        and unmatched_df.where("id IS NULL").count() == 1
    )
