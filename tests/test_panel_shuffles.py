"""Panel joins colocate a property's adjacent weeks. The availability data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.operators import panel
from staycast.operators.stays import WEEK_KEY
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows


def make_booked_weeks(availability_df: DataFrame) -> DataFrame:
    return availability_df.select(
        *WEEK_KEY,
        *[(F.col("line_id") + 1.0).alias(name) for name in panel.METRIC_COLUMNS],
    )


@pytest.fixture
def unmerged(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_property_year_spans_two_to_four_partitions(unmerged):
    availability_df = unmerged.range(1, 53).selectExpr(
        "id AS line_id",
        f"concat('FR-', id div 99) AS {CODE_COLUMN}",
        "int(2019 + id div 99) AS year",
        "int(id) AS week",
    )
    joined_df = panel.join_availability(
        make_booked_weeks(availability_df),
        availability_df.withColumn("availability", F.lit(1.0)),
    )
    assert (
        1
        < len(
            {
                partition_id
                for _, partition_id in joined_df.select(
                    "revenue", F.spark_partition_id()
                ).collect()
            }
        )
        <= 4
    )


def test_join_availability_matches_left_join_on_edge_case_keys(unmerged):
    keys = [
        (code, year, week)
        for code in ("FR-1", None)
        for year in (2019, None)
        for week in (-1, 0, 15, 16, 99, None)
    ]
    rows = [(*key, line_id, 1.0) for line_id, key in enumerate(keys * 2)]
    availability_df = create_dataframe(
        unmerged,
        rows,
        f"{CODE_COLUMN} string, year int, week int, line_id long, availability double",
    )
    weekly_df = make_booked_weeks(availability_df.where("week IS DISTINCT FROM 0"))
    expected = availability_df.join(weekly_df, list(WEEK_KEY), "left").fillna(
        0, list(panel.METRIC_COLUMNS)
    )
    listed_df = panel.join_availability(weekly_df, availability_df).where(
        F.col("line_id").isNotNull()
    )
    assert_same_rows(listed_df.select(*expected.columns), expected)
