"""Test the corpus pipeline stages, both individually and chained together."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staycast.llm.quality_classifier import fit_quality_model, score_quality
from staycast.llm.queries import END_ID, build_training_sequences
from staycast.llm.tables import read_table
from staycast.llm.tasks import stored
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows


def test_documents_are_dropped_at_expected_stage(spark, medium_dir, tokenizer):
    corpus_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    high_quality_df = corpus_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality = 1"),
        "doc_id",
        "left_semi",
    )
    lines = sorted(
        {
            line
            for row in high_quality_df.collect()
            for line in row.text.split("\n")
            if 80 < len(line.split()) < 120
        }
    )
    first, second, third, fourth = (
        "\n".join(lines[start:60:20]) for start in (0, 5, 10, 15)
    )
    passage = first.split("\n")[1]
    texts = {
        1: first,
        2: None,
        3: second.upper(),
        4: " ".join(
            f"{word}!!" for word in second.replace(".", "").split() if len(word) > 5
        ),
        5: first + " One more.",
        6: f"{third}\n{passage}",
        7: fourth,
        8: passage,
    }
    rows = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df, doc_ids_by_stage = create_dataframe(spark, rows, corpus_df.schema), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, medium_dir))
        assert docs_df.dtypes == corpus_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 4, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 6, 7],
    ]

    expected_texts = {1: first, 6: third, 7: fourth}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, medium_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in expected_texts.items()
    }


@pytest.fixture
def odd_docs(spark):
    conflicting_columns = dict.fromkeys(
        ("kept", "score", "row", "document", "removed_chars", "count", "length"),
        F.lit("mine"),
    )
    return create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"n_chars": F.lit(None).cast("long"), **conflicting_columns}
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_filters_edge_case_rows_and_preserves_columns(
    spark, small_dir, odd_docs, name, stage
):
    if name == "quality_classifier":
        model = fit_quality_model(
            *(read_table(spark, small_dir, table) for table in ("documents", "labels"))
        )
        expected_df = (
            score_quality(odd_docs, model)
            .where("score >= 0.5")
            .withColumn("score", F.lit("mine"))
        )
    else:
        expected_df = {
            "quality_rules": odd_docs.where("doc_id = 50"),
            "near_dedup": odd_docs.where("NOT text <=> 'one'").distinct(),
            "substring_dedup": odd_docs,
        }[name]
    assert_same_rows(
        stage(spark, odd_docs, small_dir), expected_df.select(*odd_docs.columns)
    )


def test_training_sequences_contain_all_tokens_of_edge_case_rows(
    spark, small_dir, odd_docs, tokenizer
):
    expected = Counter(
        token
        for _, text in make_edge_case_rows()
        for token in (*tokenizer.encode(text or "").ids, END_ID)
    )
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in build_training_sequences(odd_docs).collect()
    ]
    assert Counter(np.concatenate(sequences).tolist()) == expected
    sequence_lengths_df = (
        corpus_pipeline.pack_sequences(spark, odd_docs, small_dir)
        .groupBy("sequence_id")
        .sum("length")
    )
    assert sorted(length for _, length in sequence_lengths_df.collect()) == sorted(
        map(len, sequences)
    )


def test_empty_corpus_returns_no_sequences(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
