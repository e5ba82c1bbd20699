"""Pipeline from raw documents to packed sequences: ``run`` returns the layout, ``write_sequences`` writes the tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages but the last preserve the input columns. See the operators' docstrings
for how null, empty, very long and duplicate rows are handled; an empty table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import quality_classifier, quality_rules
from staycast.llm.near_duplicates import drop_near_duplicates
from staycast.llm.queries import build_packing_layout, build_training_sequences
from staycast.llm.substrings import remove_repeated_passages
from staycast.llm.tables import read_table, tune_session
from staycast.llm.tasks import stored


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    tune_session(spark)
    return quality_rules.drop_rejected(
        docs, quality_rules.profile_rules(docs).cascade()
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. Nothing is dropped if there are no labels.

    The model is trained on the labelled raw documents, since few low-quality examples pass the rule-based filter.
    """
    raw_docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.fit_quality_model(raw_docs, labels)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    tune_session(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and drop documents that become empty."""
    tune_session(spark)
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    is_unchanged = F.col("removed_chars") == 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length("text")
        )
        document = document.withField("n_chars", length)
    return (
        deduped_df.where(is_unchanged | (F.col("text") != ""))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 1024-token sequence."""
    tune_session(spark)
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each result as Parquet in the shared directory."""
    return _apply_stages(spark, sf_dir, len(STAGES))


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Filter and deduplicate like ``run``, then write the sequences and their token ids to a new Parquet directory."""
    build_training_sequences(
        _apply_stages(spark, sf_dir, len(STAGES) - 1)
    ).write.parquet(path)


def _apply_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:n_stages]:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
