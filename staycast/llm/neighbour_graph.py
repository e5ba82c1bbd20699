"""Inner-product nearest neighbour graph, built with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour too. Each iteration gathers every
node's forward and reverse neighbours, compares them pairwise, and emits the best matches for each as candidates.
Every node then keeps the top-scoring of its existing neighbours and its candidates.

The joins shuffle only ids. Quantised codes are attached in blocks of bounded size (see ``vector_blocks``), and
neighbourhoods with no new members are skipped. The final graph is bucketed so that searches never shuffle it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.ranking import top_n_per_group
from staycast.llm.tasks import Columns, stored, materialize_bucketed
from staycast.llm.vector_blocks import VectorBlock, BlockPartitioning
from staycast.llm.vectors import quantize_vectors, filter_valid_vectors
from staycast.sources.scratch import temp_scratch_dir

_NO_SCORE_THRESHOLD = float("-inf")
_NUM_ENTRY_NODES = 4096
# Bytes per member in addition to its code: an id, a scale and a score threshold.
_MEMBER_BYTES = 24
# The largest power of two that Spark accepts as a number of buckets.
_MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class NNDescentParams:
    degree: int = 32
    """Number of neighbours kept per node. Its neighbourhood also includes up to this many reverse neighbours."""
    offers: int = 2
    """Number of candidates generated for each member of a neighbourhood."""
    start_group: int = 256
    """Approximate size of the two random groups from which a node's initial neighbours are selected."""
    settled_share: float = 0.2
    """Convergence threshold: stop once an iteration replaces less than this fraction of the edges."""
    max_iterations: int = 30
    block_bytes: int = 128 << 20
    """Approximate size limit for the codes of one task's neighbourhoods. Does not affect the graph."""
    hub_bytes: int = 4 << 20
    """Size limit for the part of the graph that is broadcast during a search. Does not affect results."""


@dataclass(frozen=True)
class NeighbourIndex:
    """Graph index for approximate nearest neighbour search.

    ``vectors`` holds the indexed rows. ``graph`` holds the ``neighbours`` of each ``node`` with their codes.
    Storing the codes with the edges lets a search score all of a node's neighbours after a single join.
    ``hubs`` holds a copy of the graph rows for the nodes with the highest in-degree.
    """

    vectors: DataFrame
    graph: DataFrame
    hubs: DataFrame
    dimension: int
    entry_nodes: tuple[int, ...]

    def with_neighbours(self, visits: DataFrame) -> DataFrame:
        """Add the ``neighbours`` of each visited ``node``, dropping rows whose node is not in the graph.

        Rows are shuffled to their node's bucket. Nearly every search may visit the hubs, so those rows use a
        broadcast join instead to avoid skew.
        """
        non_hub_visits = visits.join(
            F.broadcast(self.hubs.select("node")), "node", "left_anti"
        )
        return non_hub_visits.join(self.graph, "node").unionByName(
            visits.join(F.broadcast(self.hubs), "node")
        )


def build_index(
    df: DataFrame, params: NNDescentParams = NNDescentParams()
) -> NeighbourIndex:
    """Index every valid ``embedding`` by its ``vec_id``; see ``vectors.filter_valid_vectors`` for the criteria.

    Any number of identical vectors share one node. Empty input produces an empty index, and other columns are
    ignored. Raises ``ValueError`` if the vectors differ in dimension; use ``graph_search.find_nearest_neighbours``
    for mixed dimensions.
    """
    spark = df.sparkSession
    vectors = stored(filter_valid_vectors(df, "vec_id"))
    min_dimension, dimension = (
        vectors.agg(F.min(F.size("embedding")), F.max(F.size("embedding")))
        .fillna(0)
        .first()
    )
    if min_dimension != dimension:
        raise ValueError(
            f"an index holds vectors of one length, not of {min_dimension} to {dimension}"
        )
    row_bytes = 3 * params.degree * (2 * dimension + _MEMBER_BYTES)

    with temp_scratch_dir(spark) as scratch_dir:
        nodes = stored(quantize_vectors(vectors), scratch_dir)
        n_nodes = nodes.count()
        min_blocks = max(
            n_nodes * row_bytes // params.block_bytes + 1,
            spark.sparkContext.defaultParallelism,
        )
        # Round up to a power of two so each block maps to one bucket, even with more blocks than buckets.
        partitioning = BlockPartitioning(
            1 << (min_blocks - 1).bit_length(), scratch_dir
        )
        adjacency = _descend(nodes, n_nodes, partitioning, params)
        graph = _materialize_graph(adjacency, partitioning, 2 * params.degree)
        hubs = stored(
            _select_hub_nodes(graph, adjacency, params.hub_bytes // row_bytes)
        )
        entry_nodes = tuple(
            row.node
            for row in nodes.select("node").orderBy("node").take(_NUM_ENTRY_NODES)
        )
    return NeighbourIndex(vectors, graph, hubs, dimension, entry_nodes)


def _descend(
    nodes: DataFrame,
    n_nodes: int,
    partitioning: BlockPartitioning,
    params: NNDescentParams,
) -> DataFrame:
    """Run NN-descent until convergence or ``max_iterations``, and return each node with its best ``edges``."""
    groups = _assign_random_groups(nodes, n_nodes // params.start_group + 1)
    candidates = _generate_candidates(
        groups,
        nodes.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)),
        partitioning,
        params.degree,
    )
    adjacency = stored(
        _select_top_neighbours(nodes, candidates, params.degree), partitioning.folder
    )
    for _ in range(params.max_iterations):
        edges = adjacency.select("node", F.inline("edges"))
        if (
            edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0
        ) < params.settled_share:
            break
        active = _build_neighbourhoods(adjacency, params.degree).where(
            F.array_contains("members.fresh", True)
        )
        candidates = _generate_candidates(
            active, adjacency, partitioning, params.offers
        ).unionByName(edges.withColumn("fresh", F.lit(False)))
        adjacency = stored(
            _select_top_neighbours(nodes, candidates, params.degree),
            partitioning.folder,
        )
    return adjacency


def _assign_random_groups(nodes: DataFrame, n_groups: int) -> DataFrame:
    """Return the ``members`` of each group in two independent random partitionings that together connect all nodes."""
    group_id = F.pmod(F.xxhash64("node", "division"), F.lit(n_groups))
    member = F.struct("node", F.lit(True).alias("fresh"))
    return (
        nodes.withColumn("division", F.explode(F.lit([0, 1])))
        .groupBy((2 * group_id + F.col("division")).alias("centre"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )


def _build_neighbourhoods(adjacency: DataFrame, n_incoming: int) -> DataFrame:
    """Return the sorted ``members`` of each ``centre``: its neighbours and a random sample of its reverse neighbours.

    Spark also applies the sample limit before the shuffle, so a node with a high in-degree cannot overload a task.
    """
    edges = adjacency.select("node", F.inline("edges")).select(
        F.col("neighbour").alias("centre"), "node", "fresh"
    )
    incoming = (
        top_n_per_group(
            edges, ["centre"], [F.hash("centre", "node"), "node"], n_incoming
        )
        .groupBy("centre")
        .agg(F.collect_list(F.struct("node", "fresh")).alias("incoming"))
    )
    outgoing = adjacency.select(
        F.col("node").alias("centre"),
        F.col("edges.neighbour").alias("node"),
        "edges.fresh",
    )
    forward_members = F.arrays_zip("node", "fresh")
    reverse_members = F.filter(
        "incoming", lambda member: ~F.array_contains(F.col("node"), member["node"])
    )
    members = F.sort_array(
        F.coalesce(F.concat(forward_members, reverse_members), forward_members)
    )
    return outgoing.join(incoming, "centre", "left").select(
        "centre", members.alias("members")
    )


def _generate_candidates(
    neighbourhoods: DataFrame, nodes: DataFrame, partitioning: BlockPartitioning, k: int
) -> DataFrame:
    """Return candidate edges from each member to the ``k`` nearest other members of its neighbourhood.

    Candidates must score above the member's ``floor``, the score of its worst current neighbour. Pairs whose
    members were both present in the previous iteration have already been compared and are skipped.
    """

    def score_block(block: VectorBlock) -> list[Columns]:
        pair_keys, pair_scores = [], []
        for _, offsets, all_indices, new_flags in block.slices():
            for indices, is_new in zip(
                np.split(all_indices, offsets[1:-1]), np.split(new_flags, offsets[1:-1])
            ):
                scores = block.products(indices)
                scores[~(is_new[:, None] | is_new)] = _NO_SCORE_THRESHOLD
                np.fill_diagonal(scores, _NO_SCORE_THRESHOLD)
                src, dst = np.nonzero(
                    _top_k_mask(scores, k) & (scores > block.floors[indices, None])
                )
                pair_keys.append(indices[src] * len(block.nodes) + indices[dst])
                pair_scores.append(scores[src, dst])
        unique_keys, first_indices = np.unique(
            np.concatenate(pair_keys), return_index=True
        )
        src, dst = (
            block.nodes[indices] for indices in np.divmod(unique_keys, len(block.nodes))
        )
        return [
            {
                "node": src,
                "neighbour": dst,
                "score": np.concatenate(pair_scores)[first_indices],
            }
        ]

    candidates = partitioning.map(
        neighbourhoods, nodes, score_block, "node long, neighbour long, score double"
    )
    return candidates.withColumn("fresh", F.lit(True))


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest scores in each row, breaking ties by lowest column index."""
    threshold = np.sort(scores)[:, -min(k, len(scores)), None]
    mask = scores >= threshold
    if np.count_nonzero(mask) <= k * len(scores):
        return mask
    above = scores > threshold
    tied = scores == threshold
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


def _select_top_neighbours(
    nodes: DataFrame, candidates: DataFrame, degree: int
) -> DataFrame:
    """Return each node with its top ``edges`` and score threshold (``floor``). New edges are flagged ``fresh``."""
    score_window = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    threshold = F.when(F.count("*") == degree, F.min("score")).otherwise(
        _NO_SCORE_THRESHOLD
    )
    return (
        candidates.withColumn("place", F.dense_rank().over(score_window))
        .where(F.col("place") <= degree)
        .groupBy("node", "neighbour", "place")
        .agg(F.max("score").alias("score"), F.bool_and("fresh").alias("fresh"))
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("neighbour", "score", "fresh")).alias("edges"),
            threshold.alias("floor"),
        )
        .join(nodes, "node")
    )


def _materialize_graph(
    adjacency: DataFrame, partitioning: BlockPartitioning, n_incoming: int
) -> DataFrame:
    """Store each neighbourhood with its members' codes. The task that attaches them also writes the block's bucket."""

    def attach_codes(block: VectorBlock) -> Iterator[Columns]:
        for centres, offsets, indices, _ in block.slices():
            members = {
                "node": block.nodes[indices],
                "scale": block.scales[indices],
                "code": block.codes.take(indices),
            }
            yield {
                "node": centres,
                "neighbours": arrays.to_list_array(
                    arrays.to_struct_array(**members), offsets
                ),
            }

    schema = (
        "node long, neighbours array<struct<node: long, scale: double, code: binary>>"
    )
    graph = partitioning.map(
        _build_neighbourhoods(adjacency, n_incoming), adjacency, attach_codes, schema
    )
    return materialize_bucketed(graph, "node", min(partitioning.count, _MAX_BUCKETS))


def _select_hub_nodes(graph: DataFrame, adjacency: DataFrame, n_hubs: int) -> DataFrame:
    """Return the graph rows for the ``n_hubs`` nodes with the highest in-degree."""
    in_degrees = (
        adjacency.select(F.explode("edges.neighbour").alias("node"))
        .groupBy("node")
        .count()
    )
    return graph.join(
        F.broadcast(in_degrees.orderBy(F.desc("count"), "node").limit(n_hubs)),
        "node",
        "left_semi",
    )
