"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as
``<table>.parquet``.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import (
    arrays,
    bpe,
    extraction,
    packing,
    quality_classifier,
    quality_rules,
    substrings,
    toxicity,
    warc,
)
from staycast.llm.graph_search import find_nearest_neighbours
from staycast.llm.lexical_search import rank_documents
from staycast.llm.minhash import MinHashParams
from staycast.llm.near_duplicates import find_near_duplicate_groups
from staycast.llm.tables import read_table
from staycast.llm.tasks import stored
from staycast.llm.token_counts import count_tokens
from staycast.llm.vocabularies import get_tokenizer_path
from staycast.sources.scratch import temp_scratch_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
END_ID = 2


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded bytes."""
    ranks_path = get_tokenizer_path(RANKS_FILE)

    @F.arrow_udf("string")
    def sha256_of_ids(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        offsets = arrays.get_list_offsets(ids)
        return pa.array(
            [
                hashlib.sha256(flat_ids[start:end]).hexdigest()
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product, excluding self-matches, for ids divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 20 == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
    return find_nearest_neighbours(embeddings, queries, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    evaluated = quality_rules.apply_rules(
        docs, quality_rules.profile_rules(docs).cascade(), metric_names
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. A third of the ids are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = quality_classifier.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return quality_classifier.score_quality(docs, model).select(
        *_prediction_columns(held_out)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans. A fifth of the ids are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(held_out), "toxic_spans"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85, and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashParams(percent=85)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 words or more, keeping the first occurrence, and report what was removed."""
    return substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each page through WARC, returning its payload size, digest and the page it duplicates, if any."""
    with temp_scratch_dir(spark) as scratch_dir:
        index = warc.write_archives(
            read_table(spark, data_dir, "pages"), f"{scratch_dir}/archives"
        )
        metrics = {
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
        }
        records = warc.read_records(index).withColumns(metrics)
        records = stored(
            records.select("page_id", *metrics, "record_type", "record_id", "refers_to")
        )
    responses = records.where(F.col("refers_to").isNull())
    originals = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *metrics,
    )
    revisits = records.select(
        "page_id", "record_type", F.col("refers_to").alias("original")
    )
    responses = responses.select(
        "page_id", *metrics, "record_type", F.lit(None).cast("long").alias("refers_to")
    )
    return responses.unionByName(revisits.join(originals, "original").drop("original"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical match for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k=50,
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and context length, first replacing token ids with checksums."""
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER_FILE), CONTEXT_TOKENS, END_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents like ``build_packing_layout``, but keep the token ids and return ``packing.sequences`` rows."""
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER_FILE), CONTEXT_TOKENS, END_ID
    )
    return packing.sequences(packing.pack(pieces, CONTEXT_TOKENS))


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _prediction_columns(held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
