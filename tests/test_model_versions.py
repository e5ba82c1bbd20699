"""Tests for paired prediction comparison and model versioning, using synthetic weekly data."""

from dataclasses import replace

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from staycast.functions.codes import CODE_COLUMN
from staycast.functions.numbers import uniform
from staycast.models.boosting import score
from staycast.models.features import WEEKLY
from staycast.operators.comparison import compare_paired_errors
from staycast.operators.comparison_sql import PAIRED_ERRORS
from staycast.sources.figures import create_dataframe
from staycast.sources.scratch import materialize
from tests.compare import assert_same_rows, to_sorted_tuples

SCORED_COLUMNS = f"country string, {CODE_COLUMN} string, actual double, previous double, latest double"


def compute_paired_errors(scored_df):
    return compare_paired_errors(scored_df, "actual", "previous", "latest", ["country"])


@pytest.fixture(scope="module")
def weeks(spark):
    line_id = F.col("line_id")
    features = {
        name: F.floor(uniform(seed, line_id) * 3).cast("int")
        for seed, name in enumerate(WEEKLY.names)
    }
    df = (
        spark.range(0, 600, 1, 1)
        .toDF("line_id")
        .withColumns({**features, CODE_COLUMN: (line_id % 40).cast("string")})
    )
    return materialize(
        df.withColumn("revenue", 10 * F.col("week") + uniform(99, line_id))
    )


def test_paired_errors_match_sql_on_skewed_and_edge_case_rows(spark):
    actual = 100 * uniform(1, "id")
    country = F.col("id") % 3
    skewed_df = spark.range(3000).select(
        country.cast("string").alias("country"),
        F.floor(50 * uniform(2, "id") ** 4).cast("string").alias(CODE_COLUMN),
        actual.alias("actual"),
        (actual + 10 * uniform(3, "id")).alias("previous"),
        (actual + (5 + 5 * country) * uniform(4, "id")).alias("latest"),
    )
    edge_cases = [
        ("0", None, 1.0, 2.0, 3.0),
        ("0", "a", None, 2.0, 3.0),
        ("1", "a", 1.0, float("nan"), 3.0),
    ] * 2
    edge_cases += [
        ("alone", "a", 1.0, 2.0, 9.0),
        ("unscored", "a", 1.0, 2.0, None),
        ("2", "a", float("inf"), 2.0, 3.0),
    ]
    scored_df = skewed_df.unionByName(
        create_dataframe(spark, edge_cases, SCORED_COLUMNS)
    )
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("scored", scored_df.toArrow()).sql(PAIRED_ERRORS)
        )
    assert set(expected["verdict"].to_pylist()) == {"better", "worse", "unclear"}
    assert_same_rows(compute_paired_errors(scored_df), expected)
    assert compute_paired_errors(scored_df.limit(0)).isEmpty()


def test_paired_errors_are_clustered_by_property(spark):
    park_rows = [("park", "p", 0.0, 1.0, 2.0)] * 100 + [
        ("park", str(code), 0.0, 1.0, 1.0) for code in range(200)
    ]
    house_rows = [
        ("houses", str(code), 0.0, 1.0, 2.0 if code < 100 else 1.0)
        for code in range(300)
    ]
    verdicts_df = compute_paired_errors(
        create_dataframe(spark, park_rows + house_rows, SCORED_COLUMNS)
    ).select("country", "mse_change", "verdict")
    assert to_sorted_tuples(verdicts_df) == [
        ("houses", 1.0, "worse"),
        ("park", 1.0, "unclear"),
    ]
