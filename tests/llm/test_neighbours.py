"""Test nearest-neighbour graph construction and search against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.graph_search import (
    RecallTargetError,
    exact_search,
    find_nearest_neighbours,
    recall,
    search,
    search_with_target_recall,
)
from staycast.llm.neighbour_graph import NNDescentParams, build_index
from staycast.llm.vector_blocks import BlockPartitioning
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.test_query_plans import get_query_plan


def create_embeddings_df(spark, rows):
    return create_dataframe(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(
    results: list, vectors: np.ndarray, query_vectors: dict[int, np.ndarray], k: int
) -> float:
    ground_truth = set()
    for query_id, query in query_vectors.items():
        nearest = np.argsort(-(vectors * query).sum(axis=1), kind="stable")
        ground_truth |= {
            (query_id, vec_id) for vec_id in nearest[nearest != query_id][:k]
        }
    assert len(results) == len(ground_truth)
    assert all(
        row.score
        == pytest.approx(vectors[row.vec_id] @ query_vectors[row.query_id], rel=1e-12)
        for row in results
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_nearest_neighbours_query_has_high_recall(spark, large_dir):
    vectors = np.array(
        pq.read_table(f"{large_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    query_vectors = {
        query_id: vectors[query_id] for query_id in range(0, len(vectors), 20)
    }
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, large_dir).collect(),
            vectors,
            query_vectors,
            20,
        )
        > 0.97
    )


def test_recall_for_unseen_queries_on_clusters_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 1540)] + 0.5 * rng.normal(
        size=(1540, 16)
    )
    vectors *= rng.lognormal(0, 0.5, (1540, 1))
    vectors, query_vectors = vectors[:1500], dict(enumerate(vectors[1500:], 5000))
    vectors[::3] = 3 * vectors[0]
    index = build_index(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        NNDescentParams(degree=16, start_group=32),
    )
    queries_df = create_embeddings_df(
        spark, ((query_id, query.tolist()) for query_id, query in query_vectors.items())
    ).toDF("query_id", "embedding")
    results_df = search(index, queries_df, k=10, beam=80)
    measured_recall = compute_recall(results_df.collect(), vectors, query_vectors, 10)
    assert measured_recall > 0.9
    assert recall(index, queries_df, results_df, 10) == pytest.approx(measured_recall)


def test_low_recall_widens_beam_falls_back_to_exact_search_or_raises(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 32))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, NNDescentParams(degree=4, start_group=32, max_iterations=1)
    )
    queries_df = embeddings_df.where("vec_id % 20 = 0").toDF("query_id", "embedding")
    with pytest.raises(RecallTargetError, match="recall is 0.[0-7]"):
        search_with_target_recall(index, queries_df, k=5, beam=12, max_beam=12)
    query_vectors = {query_id: vectors[query_id] for query_id in range(0, 600, 20)}
    exact_result = search_with_target_recall(
        index, queries_df, k=5, beam=12, max_beam=12, or_exact=True
    )
    assert (
        exact_result.beam,
        compute_recall(exact_result.neighbours.collect(), vectors, query_vectors, 5),
    ) == (None, 1)
    assert_same_rows(
        exact_search(index, queries_df, k=5, block_queries=13), exact_result.neighbours
    )

    widened_result = search_with_target_recall(index, queries_df, k=5, beam=32)
    measured_recall = compute_recall(
        widened_result.neighbours.collect(), vectors, query_vectors, 5
    )
    assert widened_result.beam > 32 and measured_recall >= 0.93
    assert widened_result.recall == pytest.approx(measured_recall)


def test_block_and_hub_sizes_do_not_affect_graph_or_results_with_ties(spark):
    embeddings_df = create_embeddings_df(
        spark,
        enumerate(np.random.default_rng(3).choice([-1.0, 1.0], (300, 12)).tolist()),
    )
    params = NNDescentParams(degree=6, start_group=24, max_iterations=2)
    index = build_index(embeddings_df, params)
    partitioned_index = build_index(
        embeddings_df, replace(params, block_bytes=20_000, hub_bytes=9000)
    )
    assert_same_rows(
        *(
            variant.graph.select("node", F.to_json("neighbours").alias("edges"))
            for variant in (index, partitioned_index)
        )
    )
    assert index.hubs.count() > 250 and partitioned_index.hubs.count() == 10
    queries_df = embeddings_df.where("vec_id % 20 = 0").toDF("query_id", "embedding")
    assert_same_rows(
        search(index, queries_df, k=3, beam=8),
        search(partitioned_index, queries_df, k=3, beam=8),
    )

    visits_df = spark.range(1000).select(F.xxhash64("id").alias("node"))
    plan = get_query_plan(visits_df.join(partitioned_index.graph.hint("merge"), "node"))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_vector_code_shared_by_neighbourhoods_is_sent_once_per_block(spark, tmp_path):
    members = F.expr(
        "array(struct(0L AS node, true AS fresh), struct(id AS node, false AS fresh))"
    )
    neighbourhoods_df = spark.range(1, 401).select(
        F.col("id").alias("centre"), members.alias("members")
    )
    nodes_df = spark.range(500).selectExpr(
        "id AS node", "1D AS scale", "0D AS floor", "X'0100' AS code"
    )
    block_nodes_df = BlockPartitioning(4, str(tmp_path)).map(
        neighbourhoods_df, nodes_df, lambda block: [{"node": block.nodes}], "node long"
    )
    assert sorted(row.node for row in block_nodes_df.collect()) == [0] * 4 + list(
        range(1, 401)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [-2.0, 0.0]),
        (5, [3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    ).withColumn("node", F.lit("other"))
    queries_df = embeddings_df.where("vec_id = 2 OR vec_id >= 10").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert to_sorted_tuples(search(build_index(embeddings_df), queries_df, k=20)) == [
        (2, 1, 5, 3),
        (2, 2, 1, 1),
        (2, 3, 3, 1),
        (2, 4, 4, -2),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    embeddings_df = create_embeddings_df(
        spark, enumerate([[1.0], [2.0], [3.0], [1.0, 1.0], [0.0, 2.0], None])
    )
    results_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 2 = 1").toDF("query_id", "embedding"),
        k=1,
    )
    assert to_sorted_tuples(results_df.drop("beam")) == [
        (1, 1, 2, 6, 1),
        (3, 1, 4, 2, 1),
    ]
    with pytest.raises(ValueError, match="one length"):
        build_index(embeddings_df)


@pytest.mark.parametrize("copies", [0, 2])
def test_search_handles_empty_input_and_single_distinct_vector(spark, copies):
    embeddings_df = create_embeddings_df(spark, enumerate([[2.0]] * copies))
    result = search_with_target_recall(
        build_index(embeddings_df), embeddings_df.toDF("query_id", "embedding"), k=3
    )
    assert to_sorted_tuples(result.neighbours) == [(0, 1, 1, 4), (1, 1, 0, 4)][:copies]
    assert result.recall == 1
