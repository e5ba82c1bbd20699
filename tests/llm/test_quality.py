"""Test the quality rules against Python and SQL references, and the classifier on held-out rows."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from staycast.llm import quality_classifier, queries, queries_sql
from staycast.llm.additive import AdditiveParams, fit_additive_model
from staycast.llm.measures import TextMetrics
from staycast.llm.quality_rules import (
    RULES,
    QualityRule,
    RuleProfile,
    apply_rules,
    drop_rejected,
    profile_rules,
    run_cascade,
)
from staycast.llm.sampling import bounded_sample, sample_labelled_texts
from staycast.llm.texts import Texts
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    make_edge_case_rows,
    run_corpus_sql,
    prose,
)

_FRAGMENTS = [
    "a ",
    "a b c d e ",
    "é",
    "\n",
    "\r\n",
    "#|",
    "\x00",
    " ",
    "long-long-word ",
    " ",
]
repetitive_text_strategy = strategies.lists(
    strategies.sampled_from(_FRAGMENTS), max_size=25
).map("".join)


def compute_expected_counts(text: str) -> dict[str, int]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.none() | repetitive_text_strategy, min_size=1, max_size=6
    )
)
def test_text_metrics_match_python_reference(batch):
    metrics = TextMetrics(Texts.of(batch))
    for i, text in enumerate(batch):
        expected = compute_expected_counts(text or "")
        assert {name: getattr(metrics, name)[i] for name in expected} == expected


def test_each_rule_rejects_violating_text():
    valid_text = prose(1, 60)
    invalid_text_by_rule = {
        "too_few_words": prose(1, 9),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "repeated_lines": valid_text + "\nagain" * 4,
        "many_symbols": valid_text.replace(" ", "## "),
        "shouting": valid_text.upper(),
        "few_lettered_words": " ".join(map(str, range(100, 160))),
        "odd_word_length": " ".join(word * 20 for word in valid_text.split()),
    }
    verdicts = run_cascade(
        TextMetrics(
            Texts.of([valid_text, prose(1, 10), *invalid_text_by_rule.values()])
        ),
        RULES,
    )
    assert verdicts[:2].tolist() == [-1, -1]
    assert [RULES[rule_index].name for rule_index in verdicts[2:]] == list(
        invalid_text_by_rule
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, redundant, costly, idle = (
        QualityRule(name, len) for name in ("cheap", "redundant", "costly", "idle")
    )
    profile = RuleProfile(
        seconds={idle: 0.5, costly: 10, redundant: 2, cheap: 1},
        outcomes={
            frozenset({cheap, redundant}): 20,
            frozenset({costly}): 50,
            frozenset(): 900,
        },
    )
    assert profile.cascade() == [cheap, costly, idle, redundant]


def test_cascade_skips_rows_rejected_by_earlier_rules():
    seen_word_counts = []

    def spy_predicate(metrics: TextMetrics) -> np.ndarray:
        seen_word_counts.extend(metrics.n_words)
        return metrics.n_words > 0

    cascade = [
        RULES[0],
        QualityRule("watching", spy_predicate),
        QualityRule("never_reached", spy_predicate),
    ]
    assert run_cascade(
        TextMetrics(Texts.of(["short", prose(1, 12), None])), cascade
    ).tolist() == [0, 1, 0]
    assert seen_word_counts == [12]


def test_edge_case_verdicts_are_independent_of_rule_order(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "kept", F.lit("stale")
    )
    profile = profile_rules(docs_df)
    assert sum(profile.outcomes.values()) == len(make_edge_case_rows())
    verdicts_df = apply_rules(docs_df, profile.cascade())
    assert_same_rows(
        verdicts_df.drop("rejected_by"),
        apply_rules(docs_df, RULES[::-1]).drop("rejected_by"),
    )
    assert (
        to_sorted_tuples(verdicts_df.where("kept").select("doc_id", "rejected_by"))
        == [(50, None)] * 2
    )
    assert (
        to_sorted_tuples(drop_rejected(docs_df, RULES).drop("text"))
        == [(50, "stale")] * 2
    )


def test_quality_verdicts_match_sql_reference(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.QUALITY_VERDICTS)
    assert_same_rows(queries.quality_verdicts(spark, medium_dir), expected)


def test_additive_model_detects_and_learns_pairwise_interaction():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    for n_pairs, min_accuracy, max_accuracy in ((0, 0.4, 0.6), (1, 0.95, 1)):
        model = fit_additive_model(
            features[:4000], labels[:4000], AdditiveParams(pairs=n_pairs)
        )
        assert list(model.pairs.by_features) == [(1, 3)] * n_pairs
        assert (
            min_accuracy
            < np.mean((model.chances(features[4000:]) >= 0.5) == labels[4000:])
            <= max_accuracy
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() > 0.9

    flipped_label = F.col("quality").bitwiseXOR(
        F.col("doc_id").isin(held_out_pdf["doc_id"].tolist()).cast("int")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)


def test_sampling_handles_null_duplicate_and_tied_labels(spark):
    votes = [
        (0, 1),
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (4, None),
        (99, 1),
    ]
    labelled_df = sample_labelled_texts(
        create_documents_df(spark, make_edge_case_rows()),
        create_dataframe(spark, votes, "doc_id long, y int"),
        "y",
        10,
    )
    assert to_sorted_tuples(labelled_df.drop("text")) == [(0, True), (4, False)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_sample, second_sample = (
        to_sorted_tuples(
            bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 20)
        )
        for n_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 20


@pytest.mark.parametrize(
    "votes", [[], [(50, 1)], [(0, 0), (1, 0), (7, 0), (50, 1), (51, 1)]]
)
def test_scores_all_edge_case_rows_with_few_or_no_labels(spark, votes):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"score": F.lit("stale"), "label": F.lit("other")}
    )
    model = quality_classifier.fit_quality_model(
        docs_df, create_dataframe(spark, votes, "doc_id long, quality int")
    )
    scores = [
        row.score for row in quality_classifier.score_quality(docs_df, model).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 1 for score in scores
    )
    assert votes or set(scores) == {0.5}
    assert quality_classifier.drop_low_quality(docs_df, model).count() == sum(
        score >= 0.5 for score in scores
    )


def test_scores_match_row_by_row_table_lookup(spark, small_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    model = quality_classifier.fit_quality_model(docs_df, labels_df)
    for row in quality_classifier.score_quality(docs_df, model).collect():
        (features,), log_odds = (
            quality_classifier.compute_text_features(Texts.of([row.text])),
            model.intercept,
        )
        for tables in (model.singles, model.pairs):
            bins = [
                sum(edge < value for edge in edges)
                for edges, value in zip(tables.bins.thresholds, features)
            ]
            log_odds += sum(
                table[tuple(bins[i] for i in key)]
                for key, table in tables.by_features.items()
            )
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert quality_classifier.score_quality(
        create_documents_df(spark, []), model
    ).isEmpty()
    assert apply_rules(create_documents_df(spark, []), RULES).isEmpty()
