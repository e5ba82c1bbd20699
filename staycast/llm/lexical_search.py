"""Exact BM25 top-k search that scores each class of equivalent documents only once.

1. Reduce each document to its length and a bag of words, restricted to terms that occur in at least one item.
2. Compute the corpus statistics from all bags.
3. Group documents with the same bag and length norm into equivalence classes, by hash and then by full comparison.
4. Score each class against all items, emitting only the top classes per item from each partition.
5. Expand the top classes to their member documents, by ascending ``doc_id``.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.key_filter import split_by_bloom_filter
from staycast.llm.ranking import top_n_per_group, top_n_per_group_salted
from staycast.llm.tasks import Columns, map_partitions, map_texts, stored, sanitize_text
from staycast.llm.term_bags import Bags, ItemBlock
from staycast.llm.texts import Texts
from staycast.sources.figures import create_dataframe
from staycast.sources.scratch import temp_scratch_dir

_BAG_GROUP_KEY = ["hash", "m", "bag"]
_MAX_CELLS = 1 << 20
_ITEM_BYTES = 64


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return the top ``k`` documents with a positive ``score`` per ``item_id``, with ``doc_id`` and a 1-based ``rank``.

    Both tables have a ``text`` column, tokenized as in ``term_bags.extract_terms``. Given N documents with at least one
    term, L terms in total and document frequency df, a term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``.
    A document of n terms has the length norm ``m = 50 + (50 n N) div L``. Its score is the sum, over the item's distinct
    terms, of ``weight * ((10^9 tf) div (1000 tf + 20 m))``. Ties are broken by ascending ``doc_id``.

    Items are broadcast in blocks of up to ``block_bytes`` of text plus one item, and each block takes one pass over
    all documents. Texts are never truncated. A null text has no terms, and rows with a null id are skipped.
    Item rows with the same id are merged into one item, while each document row is a separate document. Other
    columns are ignored, and either table may be empty.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    rankings = [
        create_dataframe(spark, [], "item_id long, rank int, doc_id long, score long")
    ]
    for block in _iter_item_blocks(items, block_bytes):
        broadcast_block = spark.sparkContext.broadcast(block)
        with temp_scratch_dir(spark) as scratch_dir:
            bags = stored(_build_term_bags(texts, broadcast_block), scratch_dir)
            n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
            if n_docs:
                classes = group_identical_bags(
                    _with_length_norms(bags, n_docs, n_terms), k, scratch_dir
                )
                rankings.append(
                    stored(
                        _rank_top_documents(
                            classes,
                            broadcast_block,
                            _compute_idf_weights(bags, block, n_docs),
                            k,
                        )
                    )
                )
        broadcast_block.unpersist()
    return reduce(DataFrame.unionByName, rankings)


def group_identical_bags(
    bags: DataFrame, max_members: int, scratch_dir: str | None = None
) -> DataFrame:
    """Group by ``m`` and ``bag``, collecting the ``max_members`` smallest ``doc_id`` values into sorted ``members``.

    Members have equal scores, so the rest cannot appear in a ranking of that length. Only hashes are shuffled
    at first; a bag with a unique hash forms its own class without further comparison.
    """
    hashed_bags = bags.select(
        "doc_id", F.xxhash64("m", "bag").alias("hash"), "m", "bag"
    )
    duplicate_hashes = stored(
        hashed_bags.groupBy("hash").count().where("count > 1"), scratch_dir
    )
    possible_duplicates, unique_bags = split_by_bloom_filter(
        hashed_bags, duplicate_hashes, ["hash"]
    )
    members = F.sort_array(F.collect_list("doc_id")).alias("members")
    grouped_bags = (
        top_n_per_group_salted(
            possible_duplicates, _BAG_GROUP_KEY, ["doc_id"], max_members
        )
        .groupBy(*_BAG_GROUP_KEY)
        .agg(members)
    )
    return grouped_bags.drop("hash").unionByName(
        unique_bags.select("m", "bag", F.array("doc_id").alias("members"))
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[ItemBlock]:
    valid_items = items.select(
        F.col("item_id").cast("long"), sanitize_text("text")
    ).where(F.col("item_id").isNotNull())
    item_ids, texts, n_bytes = [], [], 0
    for item_id, text in valid_items.distinct().orderBy("item_id").toLocalIterator():
        if n_bytes >= block_bytes and item_id != item_ids[-1]:
            yield ItemBlock.of(item_ids, texts)
            item_ids, texts, n_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        n_bytes += len(text.encode()) + _ITEM_BYTES
    if item_ids:
        yield ItemBlock.of(item_ids, texts)


def _build_term_bags(texts: DataFrame, broadcast_block: Broadcast) -> DataFrame:
    def build_bags(batch: pa.RecordBatch, batch_texts: Texts) -> Columns:
        lengths, bags = broadcast_block.value.restrict(batch_texts)
        return {"doc_id": batch["doc_id"], "n": lengths, "bag": bags.pack()}

    return map_texts(texts, build_bags, "doc_id long, n long, bag binary")


def _with_length_norms(bags: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Drop empty bags and add the length norm ``m``. Uses decimals, as a large corpus would overflow a long."""
    relative_length = F.call_function(
        "div", F.col("n").cast("decimal(18)") * (50 * n_docs), F.lit(n_terms)
    )
    return bags.where(F.octet_length("bag") > 0).withColumn("m", 50 + relative_length)


def _compute_idf_weights(bags: DataFrame, block: ItemBlock, n_docs: int) -> np.ndarray:
    vocab_size = len(block.vocabulary)

    def count_doc_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            doc_counts += np.bincount(
                Bags.unpack(batch["bag"]).terms, minlength=vocab_size
            )
        yield {"term": np.flatnonzero(doc_counts), "df": doc_counts[doc_counts > 0]}

    totals = (
        map_partitions(bags.select("bag"), count_doc_frequencies, "term int, df long")
        .groupBy("term")
        .sum("df")
        .toArrow()
    )
    doc_frequencies = np.zeros(vocab_size, np.int64)
    doc_frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_frequencies + 1))).astype(
        np.int64
    )


def _rank_top_documents(
    classes: DataFrame, broadcast_block: Broadcast, weights: np.ndarray, k: int
) -> DataFrame:
    """Return the top ``k`` documents per item.

    A class's first member outranks its other members, so the top ``k`` documents are all in the top ``k`` classes.
    """

    def select_partition_top_k(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        block, hit_tables = broadcast_block.value, []
        thresholds = np.ones(len(block.item_ids), np.int64)
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in arrays.iter_row_slices(
                    block.work(Bags.unpack(batch["bag"])), _MAX_CELLS
                )
            ):
                scores = block.scores(
                    Bags.unpack(chunk["bag"]), chunk["m"].to_numpy(), weights
                )
                rows, items = np.nonzero(scores >= thresholds)
                hits = {name: chunk[name].take(rows) for name in ("first", "members")}
                hit_tables.append(
                    pa.table({"item": items, "score": scores[rows, items], **hits})
                )
                if sum(map(len, hit_tables)) + len(hit_tables) > 2 * k * len(
                    thresholds
                ):
                    hit_tables = [_keep_top_k(hit_tables, thresholds, k)]
        if hit_tables:
            for top_hits in _keep_top_k(hit_tables, thresholds, k).to_batches():
                yield {
                    "item_id": block.item_ids[top_hits["item"]],
                    **dict(zip(top_hits.column_names, top_hits.columns)),
                }

    schema = "item_id long, score long, first long, members array<long>"
    candidates = map_partitions(
        classes.withColumn("first", F.col("members")[0]), select_partition_top_k, schema
    )
    top_classes = top_n_per_group_salted(
        candidates, ["item_id"], [F.desc("score"), "first"], k
    )
    members = top_classes.select(
        "item_id", F.explode("members").alias("doc_id"), "score"
    )
    return top_n_per_group(members, ["item_id"], [F.desc("score"), "doc_id"], k).select(
        "item_id", "rank", "doc_id", "score"
    )


def _keep_top_k(hit_tables: list[pa.Table], thresholds: np.ndarray, k: int) -> pa.Table:
    """Return the top ``k`` classes per item, updating ``thresholds`` in place to each item's k-th score, if it has one."""
    sorted_hits = pa.concat_tables(hit_tables).sort_by(
        [("item", "ascending"), ("score", "descending"), ("first", "ascending")]
    )
    items = sorted_hits["item"].to_numpy()
    ranks = np.arange(len(items)) - np.searchsorted(items, items)
    thresholds[items[ranks == k - 1]] = sorted_hits["score"].to_numpy()[ranks == k - 1]
    return sorted_hits.filter(ranks < k)
