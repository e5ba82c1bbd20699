"""Small test corpora. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

from staycast.sources.figures import create_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "It's  we'll 'tis\r\n\r\n  don't!'s ",
    "Größe 中文　テキスト 😀😀 ½ ٣٤ é \x00\x1c\x85  end",
    "before<|endoftext|> after <|endoftext|><|endoftext|>\n<|endoftext",
    "a" * 3000,
    " " * 700 + "x",
    "海" * 500,
]

_FRAGMENTS = [
    *"'stdmre lv\n\t1½.!aZé中😀  　\x85\x1c",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(_FRAGMENTS), max_size=30
).map("".join)
edge_case_batch_strategy = strategies.lists(
    edge_case_text_strategy, min_size=1, max_size=8
)


def prose(seed: int | str, n_words: int) -> str:
    """Generate random lowercase words. Texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case and very long texts, a null ID, duplicates, and one ID with two texts."""
    long_text = prose("long", 30_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, long_text),
        (50, long_text),
        (51, "one"),
        (51, "other"),
    ]


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            if Path(f"{data_dir}/{table}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
        return pa.table(connection.sql(sql))
