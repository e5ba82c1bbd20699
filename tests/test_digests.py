"""Tests for the checksums that a resumed sweep uses to identify its input rows."""

from pyspark.sql import functions as F

from staycast.functions.numbers import row_hash, rows_checksum


def test_checksum_is_exact_sum_of_row_hashes_without_per_row_decimals(spark):
    df = spark.range(500).withColumn(
        "value", F.when(F.col("id") % 3 > 0, F.col("id") / 7)
    )
    checksum_df = df.agg(rows_checksum("id", "value").alias("digest"))
    assert checksum_df.first().digest == sum(
        hash_value for (hash_value,) in df.select(row_hash("id", "value")).collect()
    )
    (partial_agg,) = [
        line
        for line in checksum_df._jdf.queryExecution().sparkPlan().toString().split("\n")
        if "partial" in line
    ]
    assert "decimal" not in partial_agg
