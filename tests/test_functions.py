import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from staycast.functions import codes, dates, errors, geo, numbers, replies
from staycast.functions.errors import ZeroActualPolicy
from staycast.sources.figures import create_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def test_parse_iso_date_accepts_only_valid_zero_padded_dates(spark):
    valid = {"2019-01-05": date(2019, 1, 5), "2020-02-29 16:00:00": date(2020, 2, 29)}
    invalid = [
        "2019-02-29",
        "2019-1-5",
        " 2019-01-05",
        "2019",
        "0000-01-01",
        "05/01/2019",
        "",
        None,
    ]
    expected = [*valid.values()] + [None] * len(invalid)
    assert (
        evaluate_expression(spark, dates.parse_iso_date(F.col("x")), [*valid, *invalid])
        == expected
    )


def test_parse_day_first_date_requires_full_match(spark):
    valid = {"5-1-2019": date(2019, 1, 5), "31-12-9999": date(9999, 12, 31)}
    invalid = [
        "31-04-2019",
        "05-01-19",
        "05-01-2019 ",
        "05-01-2019\n",
        "2019-01-05",
        "",
        None,
    ]
    expected = [*valid.values()] + [None] * len(invalid)
    assert (
        evaluate_expression(
            spark, dates.parse_day_first_date(F.col("x")), [*valid, *invalid]
        )
        == expected
    )


def test_country_is_exact_code_prefix(spark):
    values = ["DE-1-2", "de-1", "DEU-1", "DE", "-1", None]
    assert evaluate_expression(spark, codes.extract_country("x"), values) == [
        "DE",
        "de",
        "DEU",
        "DE",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, codes.is_in_countries(F.col("x"), ["DE"]), values
    ) == [True, False, False, True, False, None]


def test_parse_elevation_extracts_value_between_first_key_and_comma(spark):
    # Synthetic response bodies, some intentionally malformed.
    bodies = [
        '{"srtm3": -3.5 ,"lat":1}',
        '<p>{"srtm3":-32768,</p>',
        '{"srtm3":7}',
        '{"srtm3":"x","srtm3":7,}',
        None,
    ]
    assert evaluate_expression(spark, replies.parse_elevation("x"), bodies) == [
        -3.5,
        -32768,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("policy", "ratios", "relative_errors"),
    [
        (ZeroActualPolicy.SKIP, [1.5, None, None], [0.5, None, None]),
        (ZeroActualPolicy.SENTINEL, [1.5, -1, -1], [0.5, -1, -1]),
        (ZeroActualPolicy.ZERO, [1.5, 0, None], [0.5, 0, None]),
    ],
)
def test_error_metrics_apply_zero_actual_policy(spark, policy, ratios, relative_errors):
    df = create_dataframe(
        spark, [(150.0, 100.0), (5.0, 0.0), (0.0, 0.0)], "p double, y double"
    )
    metrics_df = df.select(
        errors.ratio(df.p, df.y, policy), errors.relative_error(df.p, df.y, policy)
    )
    assert [tuple(row) for row in metrics_df.collect()] == list(
        zip(ratios, relative_errors)
    )


def test_clip_preserves_null(spark):
    clipped = numbers.clip(F.col("x"), F.lit(0.0), F.lit(1.0))
    assert evaluate_expression(spark, clipped, [-1.0, 0.5, 2.0, None], "double") == [
        0,
        0.5,
        1,
        None,
    ]


def test_uniform_samples_are_evenly_distributed_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(50_000).select(
        numbers.uniform(1, "id").alias("a"), numbers.uniform(2, "id").alias("b")
    )
    minimum, maximum, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= minimum and maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.02


def test_haversine_along_the_equator(spark):
    distance = geo.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.col("x"))
    assert evaluate_expression(
        spark, distance, [0.0, 1.0, 180.0, 359.0, None], "double"
    ) == pytest.approx([0, 111.195, 20015.087, 111.195, None], abs=1e-3)


def test_min_distance_to_box_is_lower_bound_on_true_distance(spark):
    rng = random.Random(3)
    cases = []
    for _ in range(3000):
        south, inner_lat, north = sorted(rng.uniform(-90, 90) for _ in range(3))
        west, inner_lon, east = sorted(rng.uniform(-180, 180) for _ in range(3))
        cases.append(
            (
                rng.uniform(-90, 90),
                rng.uniform(-180, 180),
                inner_lat,
                inner_lon,
                south,
                north,
                west,
                east,
            )
        )
    df = create_dataframe(spark, cases, ", ".join(f"c{i} double" for i in range(8)))
    lat, lon, inner_lat, inner_lon, *bounds = (df[name] for name in df.columns)
    lower_bound = geo.min_distance_to_box_km(lat, lon, geo.Box(*bounds))
    assert df.where(
        lower_bound > geo.haversine_km(lat, lon, inner_lat, inner_lon) + 1e-9
    ).isEmpty()
