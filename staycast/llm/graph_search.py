"""Greedy beam search over a nearest-neighbour graph, run for all queries at once.

Each query's graph traversal (``walk``) keeps a beam of the highest-scoring nodes so far. Each hop joins the frontier,
the nodes just added to the beam, with the graph and scores their neighbours. A walk ends when no neighbour enters
its beam.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.neighbour_graph import NeighbourIndex, build_index
from staycast.llm.ranking import top_n_per_group
from staycast.llm.sampling import bounded_sample
from staycast.llm.tasks import Columns, map_batches, stored
from staycast.llm.vectors import (
    codes_to_matrix,
    quantize_vectors,
    inner_product,
    filter_valid_vectors,
)
from staycast.sources.figures import create_dataframe

_WALK_SCHEMA = "walk long, code binary, nodes array<long>, scores array<double>, floor double, frontier array<long>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_ENTRY_NODES_PER_WALK = 4
_MAX_SCORES = 1 << 21


class RecallTargetError(RuntimeError):
    """Raised when recall is below the target even at the maximum beam width."""


@dataclass(frozen=True)
class SearchResult:
    """Search results, with the recall measured on a query sample and the beam width (None for an exact search)."""

    neighbours: DataFrame
    beam: int | None
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Index the vectors and run ``search_with_target_recall`` with exact fallback, adding ``recall`` and ``beam``.

    The inner product requires equal dimensions, so a separate index is built for each query dimension.
    """
    embedding_size = F.array_size("embedding")
    results = [
        create_dataframe(
            vectors.sparkSession, [], f"{_RESULT_SCHEMA}, recall double, beam int"
        )
    ]
    for (dimension,) in (
        queries.where(embedding_size > 0).select(embedding_size).distinct().collect()
    ):
        result = search_with_target_recall(
            build_index(vectors.where(embedding_size == dimension)),
            queries,
            k,
            or_exact=True,
        )
        metrics = {
            "recall": F.lit(result.recall),
            "beam": F.lit(result.beam).cast("int"),
        }
        results.append(result.neighbours.withColumns(metrics))
    return reduce(DataFrame.unionByName, results)


def search_with_target_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.93,
    beam: int = 160,
    max_beam: int = 5120,
    max_queries: int = 200,
    or_exact: bool = False,
) -> SearchResult:
    """Run ``search`` for all queries with a beam wide enough to reach ``target_recall``.

    No fixed beam width suits every table: larger and less structured data needs a wider beam. Recall is measured
    against one brute-force pass over all rows for at most ``max_queries`` queries; the default target leaves a
    margin above 0.9 for sampling error. If recall is too low, the beam is repeatedly doubled on the sample alone
    before all queries are searched again. ``max_beam`` bounds the memory per walk. If recall is still too low at
    ``max_beam``, raise ``RecallTargetError``, or fall back to ``exact_search`` if ``or_exact`` is set.
    """
    sample = stored(
        bounded_sample(_filter_valid_queries(index, queries), "query_id", max_queries)
    )
    ground_truth = exact_search(index, sample, k)
    results = stored(search(index, queries, k, beam))
    sample_recall = _compute_recall(ground_truth, results)
    current_beam = beam
    while sample_recall < target_recall and current_beam < max_beam:
        current_beam = min(2 * current_beam, max_beam)
        sample_recall = _compute_recall(
            ground_truth, search(index, sample, k, current_beam)
        )
    if sample_recall >= target_recall:
        return SearchResult(
            (
                results
                if current_beam == beam
                else stored(search(index, queries, k, current_beam))
            ),
            current_beam,
            sample_recall,
        )
    if not or_exact:
        raise RecallTargetError(
            f"recall is {sample_recall:.3f} with a beam of {current_beam}; the index needs a higher degree"
        )
    return SearchResult(exact_search(index, queries, k), None, 1.0)


def exact_search(
    index: NeighbourIndex, queries: DataFrame, k: int, block_queries: int = 10_000
) -> DataFrame:
    """Find the exact nearest neighbours. Each block of ``block_queries`` queries is broadcast and takes one full scan."""
    results = [create_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)]
    valid_queries = _filter_valid_queries(index, queries).select(
        "query_id", "embedding"
    )
    for block in batched(valid_queries.toLocalIterator(), block_queries):
        results.append(
            stored(
                _select_top_k(
                    _top_k_per_batch(index, *map(np.array, zip(*block)), k + 1), k
                )
            )
        )
    return reduce(DataFrame.unionByName, results)


def search(
    index: NeighbourIndex, queries: DataFrame, k: int, beam: int = 160
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``query_id`` and ``embedding``.

    Results have a 1-based ``rank``, a ``vec_id`` and a ``score``, which is the double-precision inner product of
    the original vectors. Ties are broken by ascending id, and the row with the query's own id is excluded.
    A wider ``beam`` improves recall, which ``recall`` measures. Queries are validated like the indexed rows;
    invalid queries produce no results.
    """
    valid_queries = stored(_filter_valid_queries(index, queries))
    # Identical queries share a walk, which starts from the query's own node, if any, and a sample of entry nodes.
    walks = stored(
        quantize_vectors(valid_queries).select(
            F.col("node").alias("walk"),
            "code",
            F.array().cast("array<long>").alias("nodes"),
            F.array().cast("array<double>").alias("scores"),
            F.lit(float("-inf")).alias("floor"),
            F.array("node", *_sample_entry_nodes(index)).alias("frontier"),
        )
    )
    # Quantization is lossy, so rerank at least twice as many candidates as needed by their exact scores.
    n_candidates = max(2 * (k + 1), beam // 4)
    hops = [walks]
    while not (active_walks := hops[-1].where(F.size("frontier") > 0)).isEmpty():
        hops.append(
            stored(
                _update_beams(
                    active_walks,
                    _score_neighbours(active_walks, index),
                    max(beam, n_candidates),
                )
            )
        )
    finished_walks = reduce(DataFrame.unionByName, hops).where(F.size("frontier") == 0)
    top_nodes = F.array_union(F.slice("nodes", 1, n_candidates), F.array("walk"))
    candidates = finished_walks.select("walk", F.explode(top_nodes).alias("node"))

    # Among duplicate vectors, only those with the smallest ids can appear in a query's results.
    eligible_vectors = top_n_per_group(index.vectors, ["node"], ["vec_id"], k + 1).drop(
        "rank"
    )
    scored_pairs = (
        candidates.join(eligible_vectors, "node")
        .join(
            valid_queries.select(
                "query_id",
                F.col("node").alias("walk"),
                F.col("embedding").alias("query"),
            ),
            "walk",
        )
        .select(
            "query_id", "vec_id", inner_product("query", "embedding").alias("score")
        )
    )
    return _select_top_k(scored_pairs, k)


def recall(
    index: NeighbourIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 200,
) -> float:
    """Estimate the recall@k of ``results`` against a brute-force search for a sample of the queries."""
    sample = bounded_sample(
        _filter_valid_queries(index, queries), "query_id", max_queries
    )
    return _compute_recall(exact_search(index, sample, k), results)


def _sample_entry_nodes(index: NeighbourIndex) -> list[Column]:
    """Sample the index's entry nodes per walk, to avoid join skew from all walks starting at the same node."""
    entry_nodes = F.from_json(F.lit(json.dumps(index.entry_nodes)), "array<long>")
    seeds = range(_ENTRY_NODES_PER_WALK if index.entry_nodes else 0)
    return [
        F.get(
            entry_nodes,
            F.pmod(F.hash("node", F.lit(seed)), F.lit(len(index.entry_nodes))),
        )
        for seed in seeds
    ]


def _top_k_per_batch(
    index: NeighbourIndex, query_ids: np.ndarray, query_matrix: np.ndarray, k: int
) -> DataFrame:
    broadcast_queries = index.vectors.sparkSession.sparkContext.broadcast(
        (query_ids, query_matrix)
    )

    def select_batch_top_k(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch, (ids, query_vectors) = batch.sort_by("vec_id"), broadcast_queries.value
        vectors = arrays.list_array_to_matrix(
            batch["embedding"], query_vectors.shape[1]
        )
        for query_slice in arrays.iter_row_slices(
            np.full(len(ids), len(batch)), _MAX_SCORES
        ):
            scores = np.einsum("qd,nd->qn", query_vectors[query_slice], vectors)
            top_indices = np.argsort(-scores, kind="stable")[:, :k]
            yield {
                "query_id": np.repeat(ids[query_slice], top_indices.shape[1]),
                "vec_id": batch["vec_id"].take(top_indices.ravel()),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }

    return map_batches(
        index.vectors, select_batch_top_k, "query_id long, vec_id long, score double"
    )


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float:
    n_expected = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
        / n_expected
        if n_expected
        else 1.0
    )


def _filter_valid_queries(index: NeighbourIndex, queries: DataFrame) -> DataFrame:
    return filter_valid_vectors(queries, "query_id").where(
        F.size("embedding") == index.dimension
    )


def _score_neighbours(walks: DataFrame, index: NeighbourIndex) -> DataFrame:
    """Return each walk's frontier neighbours that score above ``floor``, the lowest score in its beam once full."""

    def score_batch(batch: pa.RecordBatch) -> list[Columns]:
        neighbours = batch["neighbours"].flatten()
        offsets = arrays.get_list_offsets(batch["neighbours"])
        codes = codes_to_matrix(neighbours.field("code"))
        queries = codes_to_matrix(batch["code"]).astype(float)
        code_query_pairs = zip(np.split(codes, offsets[1:-1]), queries)
        scores = np.concatenate(
            [
                neighbour_codes.astype(float) @ query
                for neighbour_codes, query in code_query_pairs
            ]
        )
        scores *= neighbours.field("scale").to_numpy()
        above_threshold = scores > np.repeat(
            batch["floor"].to_numpy(), np.diff(offsets)
        )
        filtered_offsets = arrays.sizes_to_offsets(
            arrays.sum_rows(above_threshold, offsets)
        )
        nodes = arrays.to_list_array(
            neighbours.field("node").filter(above_threshold), filtered_offsets
        )
        return [
            {
                "walk": batch["walk"],
                "nodes": nodes,
                "scores": arrays.to_list_array(
                    scores[above_threshold], filtered_offsets
                ),
            }
        ]

    frontier_neighbours = index.with_neighbours(
        walks.select("walk", "code", "floor", F.explode("frontier").alias("node"))
    )
    return (
        map_batches(
            frontier_neighbours,
            score_batch,
            "walk long, nodes array<long>, scores array<double>",
        )
        .groupBy("walk")
        .agg(F.collect_list(F.struct("nodes", "scores")).alias("seen"))
    )


def _update_beams(walks: DataFrame, candidates: DataFrame, beam: int) -> DataFrame:
    """Merge each walk's scored candidates into its beam. The newly added nodes form the next frontier."""

    def merge_batch(batch: pa.RecordBatch) -> list[Columns]:
        offsets = arrays.get_list_offsets(batch["nodes"])
        merged = []
        nodes = batch["nodes"].flatten().to_numpy()
        scores = batch["scores"].flatten().to_numpy()
        for start, end, n_existing in zip(
            offsets, offsets[1:], batch["known"].to_numpy()
        ):
            unique_indices = start + np.unique(nodes[start:end], return_index=True)[1]
            top_indices = unique_indices[
                np.argsort(-scores[unique_indices], kind="stable")[:beam]
            ]
            threshold = scores[top_indices[-1]] if len(top_indices) == beam else -np.inf
            merged.append(
                (
                    nodes[top_indices],
                    scores[top_indices],
                    threshold,
                    nodes[top_indices[top_indices >= start + n_existing]],
                )
            )
        beams = dict(zip(("nodes", "scores", "floor", "frontier"), zip(*merged)))
        return [{"walk": batch["walk"], "code": batch["code"], **beams}]

    concatenated_columns = (
        F.coalesce(F.concat(name, F.flatten(f"seen.{name}")), name).alias(name)
        for name in ("nodes", "scores")
    )
    joined = walks.join(candidates, "walk", "left").select(
        "walk", "code", F.size("nodes").alias("known"), *concatenated_columns
    )
    return map_batches(joined, merge_batch, _WALK_SCHEMA)


def _select_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(
        scored_pairs.where("vec_id != query_id"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
