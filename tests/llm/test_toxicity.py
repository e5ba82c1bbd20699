"""Test the CRF against brute-force enumeration, and the tagger on held-out rows. Toxic examples are synthetic."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import arrays, queries
from staycast.llm.crf import FEATURE_BITS, LinearChainCRF, fit_crf, forward_backward
from staycast.llm.texts import SPANS_TYPE, Texts
from staycast.llm.toxic_tokens import Tokens, find_toxic_cues
from staycast.llm.toxicity import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose


@pytest.mark.parametrize("stay", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(stay):
    rng = np.random.default_rng(1)
    offsets = arrays.sizes_to_offsets(rng.integers(0, 8, 60))
    emissions = rng.normal(-1, 3, offsets[-1])
    marginals = []
    expected_transitions = 0.0
    log_partition = 0.0
    for sequence in np.split(emissions, offsets[1:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(sequence))))
        transition_counts = (paths[:, 1:] * paths[:, :-1]).sum(axis=1)
        weights = np.exp(paths @ sequence + stay * transition_counts)
        marginals.extend(weights @ paths / weights.sum())
        expected_transitions += weights @ transition_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, offsets, stay)
    assert actual[0] == pytest.approx(marginals)
    assert actual[1:] == pytest.approx((expected_transitions, log_partition))


def test_long_sequence_with_extreme_emissions_does_not_overflow():
    emissions = np.repeat([500.0, -500.0], 500_000)
    marginals, _, _ = forward_backward(emissions, np.array([0, len(emissions)]), 5.0)
    assert np.allclose(marginals, emissions > 0, atol=1e-6)


def test_transition_weight_resolves_ambiguous_token():
    neutral, toxic, ambiguous = range(3)
    features = np.array(
        [[neutral, toxic, ambiguous, neutral, neutral, ambiguous, neutral] * 50]
    )
    tags = np.array([0, 1, 1, 0, 0, 0, 0] * 50, bool)
    offsets = np.arange(51) * 7
    assert np.array_equal(
        fit_crf(features, tags, offsets).marginals(features, offsets) > 0.5, tags
    )


def test_annotated_spans_are_learned_and_reported_in_code_points(spark):
    examples = [(prose(seed, 12), None) for seed in range(300)] + [(None, [])]
    for seed in range(300, 360):
        prefix = prose(seed, 5) + " "
        examples.append(
            (
                f"{prefix}zorvy quux {prose(-seed, 5)}",
                [{"start": len(prefix), "end": len(prefix) + 10}],
            )
        )
    tagger = fit_tagger(
        create_dataframe(spark, examples, f"text string, spans {SPANS_TYPE}")
    )
    texts = [
        "İ 😀 said “ZORVY, Quux!” to me",
        prose("clean", 2000),
        prose("clean", 30_000) + " zorvy quux",
    ]
    scored_rows = (
        score_toxicity(
            create_documents_df(spark, enumerate(texts)), ToxicityModel(tagger)
        )
        .orderBy("doc_id")
        .collect()
    )
    toxic_phrases = [
        [row.text[start:end] for start, end in row.toxic_spans] for row in scored_rows
    ]
    assert toxic_phrases == [["ZORVY, Quux"], [], ["zorvy quux"]]
    assert [row.score >= 0.5 for row in scored_rows] == [True, False, True]


def test_duplicate_documents_and_repeated_words_do_not_create_toxic_cues(spark):
    rows = [(prose(seed, 40), False) for seed in range(200)]
    rows += [
        (f"{prose(seed, 20)} zorvy {prose(-seed, 20)}", True)
        for seed in range(200, 215)
    ]
    rows += [
        ("a harmless zorvy remark", True),
        (" sentence ".join(prose(1, 40).split()), True),
    ] * 50
    cues = find_toxic_cues(create_dataframe(spark, rows, "text string, label boolean"))
    tokens = Tokens.of(Texts.of(["zorvy harmless sentence"]))
    assert np.isin(tokens.cues(), cues).any(axis=0).tolist() == [True, False, False]


def test_detects_toxic_phrase_of_benign_words_without_label_leakage(spark, tmp_path):
    templates = (
        "{} shut up {} {}",
        "{} shut {} up {}",
        "{} up {} shut {}",
        "{} {} up {} shut",
    )
    texts = [
        templates[doc_id % 4].format(
            *(prose(f"{doc_id}/{part}", 11) for part in range(3))
        )
        for doc_id in range(600)
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(600)]
    scores = []
    for flip_labels in (False, True):
        labels = [
            (doc_id, int((doc_id % 4 == 0) != (flip_labels and held_out[doc_id])))
            for doc_id in range(600)
        ]
        create_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet", "overwrite"
        )
        scores.append(queries.toxicity_scores(spark, str(tmp_path)).toArrow())
    assert_same_rows(*(table.drop_columns("toxic_spans") for table in scores))
    for row in scores[0].filter(scores[0]["held_out"]).to_pylist():
        toxic_phrases = [
            texts[row["doc_id"]][span["start"] : span["end"]]
            for span in row["toxic_spans"]
        ]
        assert (toxic_phrases, row["predicted"]) == (
            (["shut up"], 1) if row["doc_id"] % 4 == 0 else ([], 0)
        )


def test_scores_and_spans_match_brute_force(spark):
    texts = [prose(seed, seed % 7 + 1) for seed in range(30)]
    features = [
        (
            Tokens.of(Texts.of([text])).features() >> np.uint64(64 - FEATURE_BITS)
        ).T.tolist()
        for text in texts
    ]
    feature_ids = sorted(
        {
            feature
            for text_features in features
            for token_features in text_features
            for feature in token_features
        }
    )
    weights = (
        np.random.default_rng(1).normal(0, 0.7, len(feature_ids)).astype(np.float32)
    )
    model = ToxicityModel(LinearChainCRF(np.array(feature_ids), weights, -1.0, 1.5))
    weight_by_feature = dict(zip(feature_ids, weights.tolist()))
    for row in score_toxicity(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        emissions = [
            sum(map(weight_by_feature.get, token_features)) - 1
            for token_features in features[row.doc_id]
        ]
        paths = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        path_weights = np.exp(
            paths @ emissions + 1.5 * (paths[:, 1:] * paths[:, :-1]).sum(axis=1)
        )
        marginals = path_weights @ paths / path_weights.sum()
        assert row.score == pytest.approx(
            1 / (1 + np.exp(4 - 6 * marginals.max() - 2 * np.log1p(marginals.sum())))
        )
        runs = itertools.groupby(
            zip(row.text.split(), marginals), key=lambda token: token[1] > 0.5
        )
        expected = [
            " ".join(word for word, _ in run) for is_toxic, run in runs if is_toxic
        ]
        assert [row.text[start:end] for start, end in row.toxic_spans] == expected


def test_classifies_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    held_out_pdf = scores_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    recall_by_class = (
        (held_out_pdf["predicted"] == held_out_pdf["toxic"])
        .groupby(held_out_pdf["toxic"])
        .mean()
    )
    assert recall_by_class[0] > 0.99 and recall_by_class[1] > 0.9


@pytest.mark.parametrize(
    "votes", [[], [(4, 1)], [(0, 1), (1, 0), (5, 1), (50, 0), (51, None)]]
)
def test_scores_all_edge_case_rows_with_few_or_no_labels(spark, votes):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"score": F.lit("stale"), "label": F.lit("other")}
    )
    model = fit_toxicity_model(
        docs_df, create_dataframe(spark, votes, "doc_id long, toxic int")
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.toxic_spans == [] for row in scored_rows)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
