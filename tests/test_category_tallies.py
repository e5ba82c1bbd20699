"""Tests for the aggregation that finds the distinct categories in a training set."""

from pyspark.sql import functions as F

from staycast.models.features import MISSING_VALUE, FeatureSet
from staycast.models.training_sets import training_sets


def test_finds_all_categories_without_object_hash_aggregate_on_input_rows(
    spark, monkeypatch
):
    categories = [None, -1, 0, 5, 63, 64, 2019]
    kind = F.get(F.lit(categories), (F.col("id") % len(categories)).cast("int"))
    df = spark.range(70).withColumns(
        {"country": F.lit("A"), "kind": kind, "y": F.col("id") / 2}
    )
    plans, original_collect = [], type(df).collect

    def collect_spy(counts_df):
        plans.append(counts_df._jdf.queryExecution().executedPlan().toString())
        return original_collect(counts_df)

    monkeypatch.setattr(type(df), "collect", collect_spy)
    with training_sets(df, FeatureSet(("kind",), ("kind",)), ["y"], "id") as datasets:
        assert (datasets["A"].n_rows, datasets["A"].encoding.categories) == (
            70,
            {"kind": [MISSING_VALUE, *categories[1:]]},
        )
    (plan,) = plans
    assert (
        "ObjectHashAggregate"
        not in [line for line in plan.splitlines() if "Aggregate" in line][-1]
    )
