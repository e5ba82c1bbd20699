"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.tasks import sanitize_text

_HASH_RANGE = 1 << 40


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes, independent of input order.

    A pre-filter keeps about twice the required fraction, so the final sort sees a bounded number of rows
    regardless of the partition count.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.where(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for a sample of at most ``max_labels`` labelled ids.

    Labels other than 0 and 1 are ignored. Multiple labels for an id are resolved by majority vote, and ties are
    dropped. The sample is broadcast to avoid shuffling the documents.
    """
    majority_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("vote"))
        .where(F.col("doc_id").isNotNull() & F.col("vote").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("vote").alias("vote"))
        .where(F.col("vote") != 0.5)
        .select("doc_id", (F.col("vote") > 0.5).alias("label"))
    )
    sample = bounded_sample(majority_labels, "doc_id", max_labels)
    return docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
