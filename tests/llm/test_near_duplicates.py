"""Test near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import near_duplicates, queries, queries_sql
from staycast.llm.components import connected_components
from staycast.llm.minhash import ShingleSets, MinHashParams
from staycast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from staycast.llm.texts import Texts
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import WORD_PATTERN, create_documents_df, run_corpus_sql, prose


def cluster_brute_force(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    group_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = prose(rng.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def mixed_texts() -> list[str | None]:
    """Build near-threshold variants (with and without the original), a chain, exact duplicates and edge cases."""
    rng = random.Random(1)
    original = prose("original", 150)
    texts = [original] * 30 + [
        apply_random_edits(original, rng.randint(1, 5), rng) for _ in range(120)
    ]
    texts += [
        apply_random_edits(prose("lost", 200), rng.randint(1, 4), rng)
        for _ in range(80)
    ]
    words = prose("chain", 400).split()
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 7)]
    texts += [" ".join(prose("edge", 104).split()[:size]) for size in (104, 89)]
    texts += [" ".join(prose("below", 104).split()[:size]) for size in (104, 88)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        prose("long", 30_000),
    ]
    texts += [
        apply_random_edits(texts[-1], 100, rng),
        *(prose(seed, 30) for seed in range(20)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [1_000_000, 4000])
def test_groups_match_brute_force(spark, mixed_texts, block_shingles):
    docs_df = create_documents_df(spark, enumerate(mixed_texts)).withColumns(
        {"component_id": F.lit(0), "digest": F.lit("x")}
    )
    groups_df = find_near_duplicate_groups(
        docs_df, MinHashParams(percent=85), block_shingles
    )
    assert to_sorted_tuples(groups_df) == cluster_brute_force(mixed_texts, 85)


def test_templated_texts_avoid_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(2)
    template = prose("template", 300)
    verified_links = near_duplicates._verified_links
    texts = [f"{template} {prose(seed, 100)}" for seed in range(200)]
    texts += [apply_random_edits(text, 1, rng) for text in texts]
    row_counts = []

    def verified_links_spy(blocks_df, *args):
        row_counts.append(blocks_df.count())
        return verified_links(blocks_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), block_shingles=40_000
    )
    assert to_sorted_tuples(groups_df) == cluster_brute_force(texts, 80)
    assert sum(row_counts) < 4 * len(
        texts
    ), "a text goes to its hub, to its copy's bucket and to its rare shingles' block"


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_single_block_components_match_brute_force(mixed_texts, percent):
    roots = ShingleSets.of(Texts.of(mixed_texts), 5).components(MinHashParams(percent))
    assert roots.tolist() == [
        row[2] for row in cluster_brute_force(mixed_texts, percent)
    ]


def test_minhash_and_band_collision_rates_match_independent_permutations():
    params, texts = MinHashParams(), []
    for seed in range(400):
        words = prose(seed, 104).split()
        texts += [" ".join(words[:94]), " ".join(words[10:])]
    shingles = ShingleSets.of(Texts.of(texts), 5)
    signatures = shingles.signatures(200)
    band_keys = shingles.band_keys(params)
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / 200)
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.8**params.band_rows, abs=0.015
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((900, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
        (None, 501),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 200), 900)
    ]
    assert (
        to_sorted_tuples(
            connected_components(create_dataframe(spark, edges, "one long, other long"))
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (prose(seed, 30) for seed in range(3))
    rows = [(1, first), (1, first), (2, first), (2, second), (3, second)]
    rows += [(4, third), (None, third), (5, None), (6, None)]
    docs_df = create_documents_df(spark, rows).select(
        F.lit(0).alias("count"), "text", "doc_id", F.lit(False).alias("kept")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, third),
        (1, first),
        (4, third),
        (5, None),
        (6, None),
    ]


def test_near_duplicates_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.near_duplicates(spark, medium_dir),
        run_corpus_sql(medium_dir, queries_sql.NEAR_DUPLICATES),
    )
