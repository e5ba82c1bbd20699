import math

import pytest
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.operators import rows as row_operators
from staycast.operators import splits
from staycast.plans import annual, annual_sql, geography_sql, panel, panel_sql
from staycast.sources.figures import create_dataframe
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture
def weeks(spark):
    rows = [("DE-1", 1, 1.0), ("DE-1", 2, None), ("FR-1", 2, math.nan), (None, 3, 4.0)]
    return create_dataframe(
        spark, rows, f"{CODE_COLUMN} string, week int, value double"
    )


def test_conform_renames_casts_and_selects(spark):
    raw_df = create_dataframe(
        spark, [("3", 2.0, "x"), ("?", None, "y")], "A string, b double, c string"
    )
    conformed_df = row_operators.conform(
        raw_df, rename={"A": "a"}, casts={"a": "int", "b": "int"}, keep=["b", "a"]
    )
    assert conformed_df.dtypes == [("b", "int"), ("a", "int")]
    assert to_sorted_tuples(conformed_df) == [(None, None), (2, 3)]


def test_excluding_countries_keeps_rows_with_null_code(weeks):
    assert to_sorted_tuples(
        row_operators.filter_countries(weeks, ["FR"]).select(CODE_COLUMN)
    ) == [("FR-1",)]
    assert to_sorted_tuples(
        row_operators.filter_countries(weeks, exclude=["DE", "XX"]).select(CODE_COLUMN)
    ) == [(None,), ("FR-1",)]
    assert row_operators.filter_countries(weeks, []).isEmpty()


def test_drill_down_combines_filters(weeks):
    assert row_operators.drill_down(weeks, week=2).count() == 2
    assert to_sorted_tuples(
        row_operators.drill_down(weeks, code="DE-1", where=F.col("value") > 0)
    ) == [("DE-1", 1, 1.0)]


def test_sentinels_replace_null_and_nan(weeks):
    assert to_sorted_tuples(
        row_operators.fill_with_sentinels(weeks, -999).select("value")
    ) == [(-999,), (-999,), (1,), (4,)]


def test_filter_by_keys_does_not_duplicate_rows(weeks):
    keys_df = weeks.where(F.col(CODE_COLUMN) == "DE-1")
    assert row_operators.filter_by_keys(weeks, keys_df, [CODE_COLUMN]).count() == 2
    assert (
        row_operators.filter_by_keys(weeks, keys_df, [CODE_COLUMN], keep=False).count()
        == 2
    )


def test_require_unique_rejects_duplicate_keys(weeks):
    row_operators.require_unique(weeks, [CODE_COLUMN, "week"])
    with pytest.raises(ValueError, match="'DE-1' occurs 2 times"):
        row_operators.require_unique(weeks, [CODE_COLUMN])


def test_require_no_leakage_rejects_property_in_both_splits(weeks):
    splits.require_no_leakage(splits.assign_group_split(weeks))
    with pytest.raises(ValueError, match="1 values of accommodation_code"):
        splits.require_no_leakage(
            weeks.withColumn(
                "side", F.when(F.col("week") == 1, "train").otherwise("test")
            )
        )


@pytest.mark.parametrize("size", [80, 1500])
def test_holdout_contains_last_rows_of_each_group(spark, size):
    group = (
        F.when(F.col("id") < 4, "tiny").when(F.col("id") < 103, None).otherwise("large")
    )
    df = spark.range(10_000).select("id", group.alias("group"))
    holdout_df = splits.assign_tail_holdout(df, size, ["id"], ["group"]).where(
        "holdout"
    )
    assert [row_id for row_id, in to_sorted_tuples(holdout_df.select("id"))] == [
        *range(103 - 19, 103),
        *range(10_000 - size, 10_000),
    ]


def test_splits_do_not_depend_on_row_order(spark):
    def assign_splits(df):
        split_df = splits.assign_validation_split(splits.assign_group_split(df), "id")
        return splits.assign_equal_folds(split_df, "id", 10, ["side"])

    df = spark.range(2000).withColumn(CODE_COLUMN, (F.col("id") % 97).cast("string"))
    assert_same_rows(
        assign_splits(df),
        assign_splits(df.repartition(5).sortWithinPartitions(F.desc("id"))),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_train_test_split_covers_all_modelling_rows_without_leakage(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exported_df = panel.train_test_export(spark, data_dir)
    columns = ", ".join(exported_df.drop("side").columns)
    expected_sql = f"""SELECT {columns} FROM ({panel_sql.MODELLING_ROWS})
                   LEFT JOIN ({geography_sql.NEWEST_ELEVATIONS}) USING (accommodation_code)"""
    assert_same_rows(exported_df.drop("side"), run_sql(data_dir, expected_sql))
    audit_df = (
        panel.split_leakage_audit(spark, data_dir)
        .where("split_name = 'by_property'")
        .drop("split_name")
    )
    assert_same_rows(audit_df, splits.audit_split(exported_df, ["country"]))
    for row in audit_df.collect():
        assert row.shared_properties == 0
        assert abs(row.train_properties - 0.8 * row.properties) <= 2 * math.sqrt(
            row.properties
        )


def test_leakage_audit_reports_shared_properties_for_year_split(spark, odd_dir):
    expected_sql = f"""
        SELECT country, 'by_year' AS split_name, count(*) AS n_rows, count(DISTINCT accommodation_code) AS properties,
               count(*) FILTER (year < 2019) AS train_rows, count(*) FILTER (year = 2019) AS test_rows,
               count(DISTINCT accommodation_code) FILTER (year < 2019) AS train_properties,
               count(DISTINCT accommodation_code) FILTER (year = 2019) AS test_properties,
               train_properties + test_properties - properties AS shared_properties
        FROM ({panel_sql.MODELLING_ROWS}) GROUP BY 1"""
    assert_same_rows(
        panel.split_leakage_audit(spark, odd_dir).where("split_name = 'by_year'"),
        run_sql(odd_dir, expected_sql),
    )


def test_validation_split_takes_one_fifth_of_training_rows(spark, medium_dir):
    split_df = panel.validation_split(spark, medium_dir)
    assert split_df.where(
        (F.col("split_role") == "test") != (splits.train_test_label() == "test")
    ).isEmpty()
    for row in (
        split_df.groupBy("country")
        .pivot("split_role", ["fit", "validation"])
        .count()
        .collect()
    ):
        assert abs(row.validation - 0.2 * (row.fit + row.validation)) <= 2 * math.sqrt(
            row.fit + row.validation
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_annual_folds_are_balanced_with_remainder_in_first_folds(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    folds_pdf = annual.annual_fold_assignment(spark, data_dir).toPandas()
    cohort_pdf = run_sql(data_dir, annual_sql.ANNUAL_COHORT).to_pandas()
    assert sorted(folds_pdf[CODE_COLUMN]) == sorted(
        cohort_pdf[~cohort_pdf["holdout"]][CODE_COLUMN]
    )
    for _, country_pdf in folds_pdf.groupby("country"):
        base_size, remainder = divmod(len(country_pdf), 10)
        assert set(country_pdf["n_properties"]) == {len(country_pdf)}
        fold_sizes = [(country_pdf["fold"] == fold).sum() for fold in range(1, 11)]
        assert fold_sizes == [base_size + 1] * remainder + [base_size] * (
            10 - remainder
        )
