"""Tests for resuming a hyperparameter sweep, replacing a model and concurrent logging, using synthetic weekly data."""

import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from staycast.concurrency import map_jobs
from staycast.functions.numbers import rows_checksum, uniform
from staycast.models.boosting import BoostParams
from staycast.models.features import WEEKLY
from staycast.models.training_sets import training_sets
from staycast.sources.figures import create_dataframe
from staycast.sources.files import HadoopFileSystem
from staycast.sources.scratch import materialize
from staycast.sources.store import Store
from tests.compare import to_sorted_tuples

SHORT, LONG = GRID = [
    BoostParams(trees=trees, depth=1, rate=0.5, min_leaf_rows=2) for trees in (1, 2)
]


@pytest.fixture(scope="module")
def weeks(spark):
    """Return synthetic weekly data where rows with line_id < 150 form the training split."""
    line_id = F.col("line_id")
    features = {
        name: F.floor(uniform(seed, line_id) * 3).cast("int")
        for seed, name in enumerate(WEEKLY.names)
    }
    df = (
        spark.range(0, 200, 1, 1)
        .toDF("line_id")
        .withColumns({**features, "country": F.lit("DE")})
    )
    revenue = 10 * F.col("week") + 5 * F.col("elevation") + uniform(99, line_id)
    return materialize(
        df.withColumns(
            {
                "revenue": revenue,
                "side": F.when(line_id < 150, "train").otherwise("test"),
            }
        )
    )


def update_line_value(df, line_id: int, column: str, value):
    return df.withColumn(
        column, F.when(F.col("line_id") == line_id, value).otherwise(F.col(column))
    )


def fail(*_):
    raise OSError("stopped on purpose")


def test_fingerprint_covers_every_training_column(weeks):
    df = weeks.withColumn("validation", F.col("line_id") % 5 == 0)
    columns = [*WEEKLY.names, "revenue", "line_id", "validation"]
    variants_df = df.withColumn(
        "country", F.explode(F.lit([*columns, "same", "again"]))
    )
    edits = {
        name: ~F.col(name) if name == "validation" else F.col(name) + 1000
        for name in columns
    }
    is_edited = {
        name: (F.col("country") == name) & (F.col("line_id") == 3) for name in columns
    }
    values = {
        name: F.when(is_edited[name], edits[name]).otherwise(F.col(name))
        for name in columns
    }
    with training_sets(
        variants_df.withColumns(values), WEEKLY, ["revenue"], "line_id"
    ) as sets:
        fingerprints = {
            name: variant.fingerprint("revenue") for name, variant in sets.items()
        }
    assert fingerprints.pop("again") == fingerprints["same"]
    assert len(set(fingerprints.values())) == len(columns) + 1


def test_checksum_detects_moved_nulls_swapped_values_and_duplicate_pairs(spark):
    tables = [
        [(1, None), (3, 4)],
        [(None, 1), (3, 4)],
        [(1, 4), (3, None)],
        [(1, None), (3, 4), (5, 6), (5, 6)],
    ]
    rows = [(table_id, *row) for table_id, table in enumerate(tables) for row in table]
    checksums_df = (
        create_dataframe(spark, rows, "number int, a int, b int")
        .groupBy("number")
        .agg(rows_checksum("a", "b"))
    )
    assert len({checksum for _, checksum in checksums_df.collect()}) == len(tables)


def test_concurrent_appends_from_independent_writers_lose_no_entries(spark, store):
    writer_ids = range(6)
    barrier = threading.Barrier(6)

    def append_entries(writer_id: int) -> None:
        writer_store = Store(spark.newSession(), store.root)
        for entry in range(2):
            barrier.wait(timeout=120)
            writer_store.append(
                "log",
                writer_store.spark.range(0, 4, 1, 2).select(
                    "id", F.lit(10 * writer_id + entry).alias("entry")
                ),
            )

    map_jobs(spark, append_entries, writer_ids)
    expected = [
        (10 * writer_id + entry, 4) for writer_id in writer_ids for entry in range(2)
    ]
    assert to_sorted_tuples(store.read("log").groupBy("entry").count()) == expected


def test_append_is_atomic(spark, store, monkeypatch):
    with pytest.raises(PySparkException):
        store.append(
            "log",
            spark.range(0, 4, 1, 2).where(F.assert_true(F.col("id") < 3).isNull()),
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(HadoopFileSystem, "write_line", fail)
        store.append("log", spark.range(9))
    assert not store.has("log")
    store.append("log", spark.range(2))
    assert to_sorted_tuples(store.read("log")) == [(0,), (1,)]

    store.write("table", spark.range(1))
    store.append("table", spark.range(1, 2))
    assert to_sorted_tuples(store.read("table")) == [(0,), (1,)]
