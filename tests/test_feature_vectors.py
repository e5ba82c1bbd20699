"""Tests for building feature vectors with the encoding selected by each row's model key."""

from pyspark.sql import functions as F

from staycast.models.features import Encoding, build_feature_vector


def test_selects_encoding_by_key_without_per_feature_group_lookup(spark):
    names = ("a", "b", "size")
    encodings = {
        1: Encoding(names, {"a": [3, 7], "b": [5]}),
        2: Encoding(names, {"a": [7], "b": [1, 2]}),
    }
    df = spark.range(0, 4, 1, 1).withColumns(
        {"a": F.lit(7), "b": F.lit(5), "size": F.lit(0.5)}
    )
    vectors_df = df.select(build_feature_vector(encodings, F.nullif("id", F.lit(0))))
    assert [list(vector) for (vector,) in vectors_df.collect()] == [
        [7, 5, 0.5],
        [1, 0, 0.5],
        [0, -1, 0.5],
        [7, 5, 0.5],
    ]
    assert (
        "element_at"
        not in vectors_df.toDF("vector")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
