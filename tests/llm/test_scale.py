"""Test properties the operators rely on at scale: efficient query plans, safe task retries and concurrency."""

import re

from pyspark.sql import functions as F

from staycast.concurrency import map_jobs
from staycast.llm import packing, quality_classifier
from staycast.llm.near_duplicates import find_near_duplicate_groups
from staycast.llm.quality_rules import RULES, apply_rules
from staycast.llm.substrings import remove_repeated_passages
from staycast.llm.tasks import stored
from staycast.llm.token_counts import count_tokens
from staycast.sources.figures import create_dataframe
from tests.compare import to_sorted_tuples
from tests.llm.corpus import create_documents_df, prose
from tests.llm.test_packing import assert_no_gaps
from tests.test_lost_work import fail_first_task_attempt
from tests.test_query_plans import get_query_plan


def test_scoring_plan_has_pruned_scan_single_udf_evaluation_and_no_shuffle(
    spark, small_dir, tokenizer_path
):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = quality_classifier.fit_quality_model(
        docs_df, create_dataframe(spark, [], "doc_id long, quality int")
    )
    for result_df in (
        apply_rules(docs_df, RULES).where("kept").select("doc_id", "kept"),
        count_tokens(docs_df, tokenizer_path)
        .where("n_tokens > 9")
        .select("doc_id", "n_bytes"),
        quality_classifier.score_quality(docs_df, model)
        .where("score > 0.3")
        .select("doc_id", "score"),
    ):
        plan = get_query_plan(result_df)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
        assert re.search(r"FileScan parquet \[doc_id#\d+L,text#\d+\]", plan)


def test_task_retries_do_not_change_results(spark):
    passage = prose("passage", 300)
    docs_df = fail_first_task_attempt(
        create_documents_df(
            spark, [(doc_id, f"{passage} {doc_id // 2}") for doc_id in range(6)]
        ).coalesce(2)
    )
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    ) == [(doc_id, 0) for doc_id in range(6)]
    deduplicated_df = remove_repeated_passages(docs_df).select("doc_id", "text")
    assert to_sorted_tuples(deduplicated_df.where("doc_id % 2 = 0")) == [
        (0, f"{passage} 0"),
        (2, "1"),
        (4, "2"),
    ]

    length = F.when(F.col("id") % 3 == 0, 10).otherwise(F.col("id") % 9 + 1)
    packed_pieces = packing.pack(
        fail_first_task_attempt(spark.range(0, 900, 1, 4).withColumn("length", length)),
        10,
    ).collect()
    assert sorted(piece.id for piece in packed_pieces) == list(range(900))
    assert_no_gaps(packed_pieces, 10)


def test_concurrent_materialization_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    sizes = [10**power for power in range(7)]
    assert (
        map_jobs(
            spark, lambda size: stored(spark.range(size).repartition(2)).count(), sizes
        )
        == sizes
    )
    assert spark.conf.get(config_key) == original_value
