"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.tasks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the minimum reachable id) for every node except that minimum itself.

    ``links`` is an edge list with two id columns; self-loops, duplicates and nulls are ignored. Each step is an
    aggregation and a join against one row per node, so no task collects the neighbours of a high-degree node.
    The number of steps is logarithmic in the length of the longest path, and each step is materialized.
    """
    edges = _edges(links, *map(F.col, links.columns))
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
        edges = _edges(
            edges.join(min_neighbours, "low", "left"),
            F.col("high"),
            F.coalesce("least", "low"),
        )
        if _is_star_forest(edges):
            break
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        src = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = _edges(
            edges.join(_find_min_neighbours(edges), "high"), src, F.col("least")
        )
    return edges.toDF("doc_id", "component_id")


def _edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    canonical_edges = df.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return stored(canonical_edges.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("high").agg(F.min("low").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where("side = 0 AND edges > 1").isEmpty()
