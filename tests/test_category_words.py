"""Tests for packing categorical features into a few columns before they are sent to the binning tasks."""

import numpy as np
from pyspark.sql import functions as F

from staycast.models.bins import ROW_SEED, Binning
from staycast.models.features import Encoding


def test_categorical_features_are_packed_into_shared_columns_and_binned_separately(
    spark, monkeypatch
):
    cardinalities = {
        f"c{i}": size for i, size in enumerate([1, 2, 255, 256, *[1000] * 6])
    }
    binning = Binning(
        Encoding(
            tuple(cardinalities),
            {name: range(size) for name, size in cardinalities.items()},
        ),
        {},
    )
    index_cols = [
        (F.col("id") % (size + 1) - 1.0).alias(name)
        for name, size in cardinalities.items()
    ]
    encoded_df = spark.range(0, 1100, 1, 1).select(
        *index_cols, (F.col("id") / 2).alias("y"), F.col("id").alias(ROW_SEED)
    )
    column_counts = []
    original_map_in_arrow = type(encoded_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        column_counts.append(len(df.columns))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(encoded_df), "mapInArrow", map_in_arrow_spy)
    (batch,) = binning.batches(encoded_df, 1100, ["y"]).collect()
    assert column_counts == [4]
    assert np.array_equal(
        batch.bins,
        [(np.arange(1100) - 1) % (size + 1) for size in cardinalities.values()],
    )
    assert np.array_equal(batch.labels["y"], batch.seeds / 2)
