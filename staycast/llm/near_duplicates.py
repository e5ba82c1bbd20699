"""Near-duplicate document detection using circulant MinHash, LSH banding, and exact Jaccard verification.

No step enumerates the pairs within a bucket, because a third of the corpus may be copies of one text:

1. Identical shingle sets are matched by digest and deduplicated to one representative.
2. The most central set in each LSH bucket is selected as its hub. All buckets with the same hub form a
   neighbourhood, so two sets that share a bucket also share a neighbourhood.
3. Every set is verified against its most central hub, in small blocks. This resolves almost all near-duplicates.
4. Neighbourhoods that still span multiple components are verified exhaustively, in blocks of bounded size.
   A pair of blocks is skipped only if comparing them provably cannot merge components.
5. Texts that share a template form large neighbourhoods without matching. These are first split by prefix
   filtering: two matching texts must share at least one of their rarest shingles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numbers import clip
from staycast.llm import arrays
from staycast.llm.components import connected_components
from staycast.llm.minhash import ShingleSets, MinHashParams
from staycast.llm.tasks import (
    Columns,
    map_texts,
    stored,
    sanitize_text,
    with_text_columns,
)
from staycast.llm.texts import Texts

# Fixed overhead added to each set's shingle count, which bounds the number of short texts per block.
_SET_WEIGHT = 100
# Fraction of the block size used for sets that need few comparisons, where smaller blocks cost nothing extra.
_SMALL_BLOCK_SHARE = 0.05
# Bit flags. A pair can merge components only if at least one set is flagged stray and at least one typical.
_STRAY, _TYPICAL = 1, 2


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashParams = MinHashParams(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each
    input row. Other columns are dropped. Every match is verified on the full shingle sets. ``block_shingles``
    bounds the memory used per comparison block and does not affect the result.

    Null texts and texts with no words never match. Rows that share an id are treated as one document with the
    matches of all its texts, and each produces an output row. Rows with a null id never match, have a null
    component and are kept. Long texts are not truncated, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    signatures = stored(_compute_signatures(texts, similarity))
    valid_signatures = signatures.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = stored(
        valid_signatures.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
    )
    duplicate_digests = stored(
        distinct_sets.where("copies > 1").select(
            "digest", F.col("doc_id").alias("other")
        )
    )
    exact_links = valid_signatures.join(duplicate_digests, "digest").select(
        "doc_id", "other"
    )

    members = _build_neighbourhoods(distinct_sets)
    candidates = stored(
        texts.join(members, "doc_id", "left_semi")
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    small_block_weight = block_shingles * _SMALL_BLOCK_SHARE
    hub_links = _verified_links(
        _assign_hub_blocks(members, small_block_weight), candidates, similarity
    )
    components = connected_components(exact_links.union(hub_links))

    unresolved = _find_unresolved_members(members, components, small_block_weight)
    if not unresolved.isEmpty():
        blocks = _build_all_pairs_blocks(
            unresolved, candidates, similarity, block_shingles, components
        )
        components = connected_components(
            components.union(_verified_links(blocks, candidates, similarity))
        )

    component = F.coalesce("component_id", "doc_id")
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashParams = MinHashParams()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with columns unchanged.

    If several rows share that id, one with the greatest text is kept. All rows with a null id are kept.
    """
    duplicate_ids = stored(
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    deduplicated_rows = (
        docs.join(stored(duplicate_ids.where("kept")), "doc_id", "left_semi")
        .select(
            "doc_id",
            sanitize_text("text").alias("text"),
            F.struct(docs["*"]).alias("row"),
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
        .select("row.*")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).union(deduplicated_rows)


def _compute_signatures(texts: DataFrame, similarity: MinHashParams) -> DataFrame:
    def hash_batch(batch: Texts) -> Columns:
        sets = ShingleSets.of(batch, similarity.shingle_words)
        buckets = arrays.matrix_to_list_array(sets.band_keys(similarity))
        return {"n_shingles": sets.sizes, "digest": sets.digests(), "buckets": buckets}

    return with_text_columns(
        texts, hash_batch, "n_shingles long, digest binary, buckets array<long>"
    ).drop("text")


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return each ``hub`` and its ``centrality`` with the ``doc_id`` and ``weight`` of every member, itself included.

    A set's centrality is the total size of its buckets. Among edited copies, the original scores highest.
    """
    entries = sets.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = stored(entries.groupBy("bucket").count().where("count > 1"))
    entries = stored(entries.join(shared_buckets, "bucket"))
    weights = sets.select("doc_id", (F.col("n_shingles") + _SET_WEIGHT).alias("weight"))
    centralities = (
        entries.groupBy("doc_id")
        .agg(F.sum("count").alias("centrality"))
        .join(weights, "doc_id")
    )
    entries = stored(entries.drop("count").join(centralities, "doc_id"))
    most_central = F.max(F.struct("centrality", F.col("doc_id").alias("hub")))
    hubs = stored(entries.groupBy("bucket").agg(most_central.alias("best")))
    return stored(
        entries.join(hubs, "bucket").select("best.*", "doc_id", "weight").distinct()
    )


def _assign_hub_blocks(members: DataFrame, block_weight: float) -> DataFrame:
    """Hash each set to one block of its most central hub, and replicate each hub to all of its blocks."""
    assigned = stored(
        members.where("doc_id != hub")
        .groupBy("doc_id", "weight")
        .agg(F.max(F.struct("centrality", "hub"))["hub"].alias("hub"))
    )
    hubs = stored(
        _aggregate_totals(assigned, "hub").select(
            "hub", _block_count(block_weight).alias("blocks")
        )
    )
    replicas = hubs.select(
        "hub",
        F.explode(_all_block_ids(F.col("blocks"))).alias("block"),
        F.col("hub").alias("doc_id"),
    )
    return (
        assigned.join(hubs, "hub")
        .select("hub", _hash_block_id(F.col("blocks")).alias("block"), "doc_id")
        .unionByName(replicas)
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Return the members of neighbourhoods that span multiple components.

    ``stray`` flags members outside their neighbourhood's largest component by weight.
    """
    labelled_members = stored(
        members.join(components, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    unresolved_hubs = stored(
        labelled_members.groupBy("hub", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max_by("component_id", "weight").alias("main"),
            F.sum("weight").alias("total"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
    )
    return stored(
        labelled_members.join(unresolved_hubs, "hub").select(
            "hub",
            "doc_id",
            "weight",
            (F.col("component_id") != F.col("main")).alias("stray"),
            (F.col("total") > block_weight).alias("oversized"),
        )
    )


def _build_all_pairs_blocks(
    members: DataFrame,
    candidates: DataFrame,
    similarity: MinHashParams,
    block_weight: int,
    components: DataFrame | None,
) -> DataFrame:
    """Build one block per small neighbourhood, and split oversized ones by ``kind`` into paired sub-blocks.

    If most members are outside the main component, nearly all sub-blocks would be paired. When ``components`` is
    provided, such neighbourhoods are instead regrouped by their members' rarest shingles, at most once.
    """
    blocks = members.where("NOT oversized").select(
        "hub", F.array().cast("array<long>").alias("block"), "doc_id"
    )
    oversized = members.where("oversized")
    if oversized.isEmpty():
        return blocks

    kind = F.when(F.col("stray"), _STRAY).otherwise(0) + F.when(
        F.col("typical"), _TYPICAL
    ).otherwise(0)
    match_candidates = _filter_match_candidates(
        candidates.join(oversized, "doc_id", "left_semi"), similarity
    )
    classified = stored(
        oversized.join(match_candidates, "doc_id").withColumn("kind", kind)
    )
    if components is not None:
        small_block_weight = block_weight * _SMALL_BLOCK_SHARE
        stray_weight = F.sum(F.when(F.col("stray"), F.col("weight")))
        is_fragmented = (
            stray_weight > F.greatest(F.sum("weight") / 2, F.lit(small_block_weight))
        ).alias("scattered")
        fragmented_hubs = stored(
            classified.groupBy("hub").agg(is_fragmented).where("scattered")
        )
        if not fragmented_hubs.isEmpty():
            texts = candidates.join(
                classified.join(fragmented_hubs, "hub"), "doc_id", "left_semi"
            )
            regrouped = _find_unresolved_members(
                _build_neighbourhoods(_compute_rare_prefixes(texts, similarity)),
                components,
                small_block_weight,
            )
            prefix_blocks = _build_all_pairs_blocks(
                regrouped, candidates, similarity, block_weight, None
            )
            blocks = blocks.unionByName(
                prefix_blocks.withColumn(
                    "block", F.array_append("block", F.lit(-1).cast("long"))
                )
            )
            classified = stored(classified.join(fragmented_hubs, "hub", "left_anti"))
    return blocks.unionByName(_pair_sub_blocks(classified, block_weight))


def _pair_sub_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    # Larger sub-blocks reduce replication and smaller ones balance better: target one pair per shuffle partition.
    hub_window = Window.partitionBy("hub")
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair_cost = F.sum(F.col("weight") * F.col("stray").cast("double")).over(
        hub_window
    ) * F.sum("weight").over(hub_window)
    sub_block_weight = clip(
        F.sqrt(pair_cost / n_partitions),
        F.lit(block_weight * _SMALL_BLOCK_SHARE / 2),
        F.lit(block_weight / 2),
    )
    sub_block_counts = stored(
        _aggregate_totals(members, "hub", "kind", "stray")
        .withColumn("parts", _block_count(sub_block_weight))
        .groupBy("hub")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "parts"))).alias("parts")
        )
    )
    n_kinds = _STRAY + _TYPICAL + 1
    sub_block_id = _hash_block_id(F.col("parts")[F.col("kind")]) * n_kinds + F.col(
        "kind"
    )
    other_sub_block_id = F.col("other_part") * n_kinds + F.col("other_kind")
    return (
        members.join(sub_block_counts, "hub")
        .select("*", F.explode("parts").alias("other_kind", "other_parts"))
        .where(F.col("kind").bitwiseOR(F.col("other_kind")) == _STRAY + _TYPICAL)
        .withColumn("other_part", F.explode(_all_block_ids(F.col("other_parts"))))
        .select(
            "hub",
            F.sort_array(F.array(sub_block_id, other_sub_block_id)).alias("block"),
            "doc_id",
        )
    )


def _compute_rare_prefixes(
    candidates: DataFrame, similarity: MinHashParams
) -> DataFrame:
    """Return each text's rarest shingles as its ``buckets``, taking one more than a matching text could be missing.

    All texts use the same shingle ordering, so the first shingle that two matching texts share is in both prefixes
    (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    shingles = _explode_shingles(candidates, similarity)
    shared_shingles = stored(shingles.groupBy("shingle").count().where("count > 1"))
    min_overlap = F.floor((similarity.percent * F.col("size") + 99) / 100)
    # Shingles unique to one text rank first, so they count towards the prefix but need no bucket.
    prefix_length = F.greatest(F.count("*") - min_overlap + 1, F.lit(0))
    prefix = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"],
        1,
        prefix_length.cast("int"),
    )
    prefixes = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("text_id", "size")
        .agg(prefix.alias("buckets"))
    )
    doc_prefixes = prefixes.join(candidates.select("text_id", "doc_id"), "text_id")
    return stored(doc_prefixes.withColumnRenamed("size", "n_shingles"))


def _explode_shingles(candidates: DataFrame, similarity: MinHashParams) -> DataFrame:
    def extract_shingles(batch: pa.RecordBatch, texts: Texts) -> Columns:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        shingles = arrays.to_list_array(sets.hashes.view(np.int64), sets.offsets)
        return {"text_id": batch["text_id"], "size": sets.sizes, "shingles": shingles}

    shingle_arrays = map_texts(
        candidates, extract_shingles, "text_id long, size long, shingles array<long>"
    )
    return shingle_arrays.select(
        "text_id", "size", F.explode("shingles").alias("shingle")
    )


def _filter_match_candidates(
    candidates: DataFrame, similarity: MinHashParams
) -> DataFrame:
    """Return the ``doc_id`` of each text that could match another candidate, with a ``typical`` flag.

    Shingles unique to a text lower its similarity to every other text. If they exceed the difference allowed by
    the threshold, it cannot match. A text is typical if it uses at most half of that budget, which holds for at
    least one text in every matching pair.
    """
    unique_shingle_counts = (
        _explode_shingles(candidates, similarity)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("text_id").alias("text_id"),
            F.min("size").alias("size"),
        )
        .where("texts = 1")
        .groupBy("text_id", "size")
        .agg(F.count("*").alias("private"))
    )
    mismatch_budget = (100 - similarity.percent) * F.coalesce(
        F.col("size") - F.col("private"), F.lit(0)
    )
    mismatch_cost = similarity.percent * F.coalesce("private", F.lit(0))
    return (
        candidates.select("doc_id", "text_id")
        .join(unique_shingle_counts, "text_id", "left")
        .where(mismatch_cost <= mismatch_budget)
        .groupBy("doc_id")
        .agg(F.max(2 * mismatch_cost <= mismatch_budget).alias("typical"))
    )


def _verified_links(
    blocks: DataFrame, candidates: DataFrame, similarity: MinHashParams
) -> DataFrame:
    """Link each text to the root of its connected component within each block, using exact Jaccard similarity."""

    def verify_block(block: pa.Table) -> pa.Table:
        sets = ShingleSets.of(
            Texts.of(block["text"].combine_chunks()), similarity.shingle_words
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "other": block["doc_id"].take(sets.components(similarity)),
            }
        )

    with_texts = blocks.join(candidates.drop("text_id"), "doc_id")
    return with_texts.groupBy("hub", "block").applyInArrow(
        verify_block, "doc_id long, other long"
    )


def _aggregate_totals(members: DataFrame, *by: str) -> DataFrame:
    return members.groupBy(*by).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("sets")
    )


def _block_count(block_weight: float | Column) -> Column:
    """Return the number of blocks for a group from ``_aggregate_totals``, capped at its number of sets."""
    return F.least(F.ceil(F.col("weight") / block_weight), "sets")


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)
