"""Feature definitions and the vector encoding shared by training and scoring."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numbers import is_finite

# Sentinel for missing feature values. It is below all normal values, so a single split isolates it.
MISSING_VALUE = -999

# Name of the feature vector column passed to MLlib.
VECTOR_COLUMN = "_features"


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns and the subset that is categorical."""

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    max_categories: int = 10_000
    """Training fails if a categorical feature exceeds this cardinality, as an ID or a mistyped numeric column would."""

    def without(self, *excluded: str) -> "FeatureSet":
        return FeatureSet(
            tuple(name for name in self.names if name not in excluded),
            tuple(name for name in self.categorical if name not in excluded),
            self.max_categories,
        )


_PROPERTY_ATTRIBUTES = (
    "accommodation_type",
    "number_of_persons",
    "bedroom_count",
    "bathroom_count",
    "has_wifi",
    "has_pool",
)

WEEKLY = FeatureSet(
    names=(
        "week",
        "year",
        "availability",
        *_PROPERTY_ATTRIBUTES,
        "latitude",
        "longitude",
        "elevation",
    ),
    categorical=("week", "year", *_PROPERTY_ATTRIBUTES),
)
WEEKLY_EXTENDED = FeatureSet(
    names=(*WEEKLY.names, "if_near_coast", "distance_from_coast", "price"),
    categorical=(*WEEKLY.categorical, "if_near_coast"),
)
ANNUAL = FeatureSet(
    names=(
        *_PROPERTY_ATTRIBUTES,
        "has_private_pool",
        "elevation",
        "distance_from_coast",
        "weeks_in_2019",
    )
)
ANNUAL_EXTENDED = FeatureSet(
    names=(*ANNUAL.names, "has_shared_pool", "if_near_coast"),
    categorical=(
        *_PROPERTY_ATTRIBUTES,
        "has_private_pool",
        "has_shared_pool",
        "if_near_coast",
    ),
)


@dataclass(frozen=True)
class Encoding:
    """A model's feature order and, for each categorical feature, the categories in index order."""

    names: Sequence[str]
    categories: Mapping[str, Sequence[int]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        return df.withColumn(VECTOR_COLUMN, self.vector)

    @cached_property
    def vector(self) -> Column:
        return build_feature_vector({"": self}, F.lit(""))

    @cached_property
    def entries(self) -> list[Column]:
        """The encoded features as separate columns."""
        return encode_feature_columns({"": self}, F.lit(""))

    def attributes(self) -> dict:
        """Return the column metadata that MLlib uses to identify categorical features."""
        attrs_by_type = defaultdict(list)
        for index, name in enumerate(self.names):
            if name in self.categories:
                attrs_by_type["nominal"].append(
                    {"idx": index, "name": name, "num_vals": len(self.categories[name])}
                )
            else:
                attrs_by_type["numeric"].append({"idx": index, "name": name})
        return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(self.names)}}


def category_of(feature: str) -> Column:
    """Cast a categorical feature to int, treating ``MISSING_VALUE`` as a separate category."""
    return _fill_missing(feature).cast("int")


def build_category_dictionary(
    df: DataFrame, features: FeatureSet, group_col: str = "country"
) -> DataFrame:
    """Return the index (by ascending value) and row count of each ``category``, per group and categorical ``feature``."""
    feature_window = Window.partitionBy(group_col, "feature")
    return (
        _unpivot_categories(df, features, [group_col])
        .groupBy(group_col, "feature", "category")
        .agg(F.count("*").alias("n_rows"))
        .select(
            group_col,
            "feature",
            "category",
            (F.row_number().over(feature_window.orderBy("category")) - 1).alias(
                "category_index"
            ),
            F.count("*").over(feature_window).cast("int").alias("n_categories"),
            "n_rows",
        )
    )


def find_unseen_categories(
    df: DataFrame, keys: Sequence[str], features: FeatureSet, dictionary_df: DataFrame
) -> DataFrame:
    """Return ``country``, ``keys``, ``feature`` and ``category`` for each value not in the category dictionary."""
    unpivoted_df = _unpivot_categories(df, features, ["country", *keys])
    return unpivoted_df.join(
        dictionary_df, ["country", "feature", "category"], "left_anti"
    ).select(*unpivoted_df.columns)


def build_feature_vector(encodings: Mapping[object, Encoding], key: Column) -> Column:
    """Build each row's feature vector with the encoding matching its ``key``. All encodings must have the same features.

    No rows are dropped: null and non-finite values become ``MISSING_VALUE``, and unseen categories get index -1.
    """
    return array_to_vector(F.array(*encode_feature_columns(encodings, key)))


def encode_feature_columns(
    encodings: Mapping[object, Encoding], key: Column
) -> list[Column]:
    """Return the elements of ``build_feature_vector`` as separate columns."""
    encoded_cols = []
    encoding_index = (
        F.array_position(F.lit(list(map(str, encodings))), key.cast("string")).cast(
            "int"
        )
        - 1
    )
    for name in next(iter(encodings.values())).names:
        value = _fill_missing(name)
        categories = [encoding.categories.get(name) for encoding in encodings.values()]
        if any(categories):
            lookup = F.from_json(F.lit(json.dumps(categories)), "array<array<int>>")
            category_index = (
                F.array_position(F.get(lookup, encoding_index), value.cast("int")) - 1
            )
            value = F.coalesce(category_index, value)
        encoded_cols.append(value.cast("double"))
    return encoded_cols


def _unpivot_categories(
    df: DataFrame, features: FeatureSet, id_cols: list[str]
) -> DataFrame:
    categories_df = df.select(
        *id_cols, *[category_of(name).alias(name) for name in features.categorical]
    )
    return categories_df.unpivot(
        id_cols, list(features.categorical), "feature", "category"
    )


def _fill_missing(feature: str) -> Column:
    value = F.col(feature)
    return F.when(is_finite(value), value).otherwise(MISSING_VALUE)
