"""Test the grid-based coast searches against a brute-force comparison of every property with every vertex."""

import numpy as np
import pytest

from staycast.operators import coast_search
from staycast.operators.coastline import parse_coastline_vertices
from staycast.plans import geography, geography_sql
from staycast.sources.figures import create_dataframe
from tests.compare import run_sql

# Cluster centres: a dense harbour area, near the North Pole, the antimeridian, and the equator at longitude 0.
CENTRES = np.array([(54.1, 10.9), (88.8, 40.0), (-16.0, 179.9), (0.0, 0.0)])


def generate_points(seed: int, count: int, std_devs: list[float]) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = CENTRES[rng.choice(len(CENTRES), count, p=[0.55, 0.15, 0.15, 0.15])]
    return np.round(
        centres + rng.normal(size=(count, 2)) * rng.choice(std_devs, (count, 1)), 5
    )


def haversine_km(point: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    dlat, dlon = np.radians(vertices - point).T
    cos_product = np.cos(np.radians(point[0])) * np.cos(np.radians(vertices[:, 0]))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(
                    1, np.sin(dlat / 2) ** 2 + cos_product * np.sin(dlon / 2) ** 2
                )
            )
        )
    )


def in_bounding_box(
    point: np.ndarray, vertices: np.ndarray, radius_km: float
) -> np.ndarray:
    half_extent = np.degrees(
        [radius_km / 6371, np.arcsin(radius_km / 6371) / np.cos(np.radians(point[0]))]
    )
    return (np.abs(vertices - point) <= half_extent).all(axis=1) & (abs(point[0]) <= 89)


def has_valid_coordinates(points: np.ndarray) -> np.ndarray:
    return (np.abs(points) <= (90, 180)).all(axis=-1)


QUERY_POINTS = np.vstack([generate_points(1, 300, [0.002, 0.2, 0.5]), CENTRES, CENTRES])
COASTLINES = np.array_split(generate_points(2, 3000, [0.001, 0.001, 0.1]), 30)
COASTLINES += COASTLINES[:3]
VERTICES = np.vstack(COASTLINES)
VERTEX_SHAPE_IDS = np.repeat(range(len(COASTLINES)), [len(line) for line in COASTLINES])


def create_properties_df(spark, points: np.ndarray):
    return create_dataframe(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "id int, latitude double, longitude double",
    )


@pytest.fixture
def shapes(spark):
    wkt_strings = [
        f"MULTILINESTRING (({','.join(f'{lon} {lat}' for lat, lon in line)}))"
        for line in COASTLINES
    ]
    return create_dataframe(spark, enumerate(wkt_strings), "shape_id long, wkt string")


@pytest.mark.parametrize(("km", "cell_capacity"), [(30, 100_000), (30, 50), (4, 400)])
def test_nearest_vertex_is_exact_at_any_grid_depth(spark, shapes, km, cell_capacity):
    actual = coast_search.find_nearest_coast(
        create_properties_df(spark, QUERY_POINTS),
        parse_coastline_vertices(shapes),
        km,
        cell_capacity,
    ).collect()
    assert sorted(row.id for row in actual) == list(range(len(QUERY_POINTS)))
    for row in actual:
        candidates = VERTICES[in_bounding_box(QUERY_POINTS[row.id], VERTICES, km)]
        ranked = sorted(
            zip(
                haversine_km(QUERY_POINTS[row.id], candidates),
                candidates[:, 1],
                candidates[:, 0],
            )
        )
        assert row[3:] == (
            pytest.approx((1, *ranked[0]), abs=1e-9)
            if ranked
            else (0, None, None, None)
        )


@pytest.mark.parametrize("cell_capacity", [100_000, 200])
def test_bounding_box_counts_are_exact_at_any_grid_depth(spark, shapes, cell_capacity):
    actual = coast_search.count_points_in_range(
        create_properties_df(spark, QUERY_POINTS), shapes, cell_capacity=cell_capacity
    ).collect()
    assert len(actual) == len(QUERY_POINTS)
    for row in actual:
        in_box = in_bounding_box(QUERY_POINTS[row.id], VERTICES, 30)
        assert (row.n_points, row.n_shapes) == (
            in_box.sum(),
            len(set(VERTEX_SHAPE_IDS[in_box])),
        )


def test_range_join_returns_each_pair_once(spark, shapes):
    pairs = coast_search.find_points_in_range(
        create_properties_df(spark, QUERY_POINTS), parse_coastline_vertices(shapes)
    )
    expected = {
        i: count
        for i, point in enumerate(QUERY_POINTS)
        if (count := in_bounding_box(point, VERTICES, 30).sum())
    }
    assert dict(pairs.groupBy("id").count().collect()) == expected


def test_vertex_in_bounding_box_corner_matches_beyond_radius(spark):
    corner_df = create_dataframe(
        spark, [(0.26, 0.26)], "latitude double, longitude double"
    )
    actual = coast_search.find_nearest_coast(
        create_properties_df(spark, np.zeros((1, 2))), corner_df
    ).first()
    assert (actual.if_near_coast, actual.distance_from_coast) == (
        1,
        pytest.approx(40.886, abs=1e-3),
    )


def assert_close_to_true_distance(
    point: np.ndarray, vertices: np.ndarray, is_located: bool, distance_km: float | None
):
    assert is_located == has_valid_coordinates(point)
    if is_located:
        assert distance_km == pytest.approx(
            haversine_km(point, vertices[has_valid_coordinates(vertices)]).min(),
            rel=0.02,
            abs=1,
        )
    else:
        assert distance_km is None


def test_estimated_distances_are_within_tolerance_worldwide(spark, shapes):
    random_points = np.random.default_rng(4).uniform((-90, -180), (90, 180), (400, 2))
    points = np.vstack(
        [
            QUERY_POINTS,
            random_points,
            [(90, 0), (-90, 180), (-16, -180), (-54.1, -169.1)],
        ]
    )
    actual = coast_search.estimate_coast_distance(
        create_properties_df(spark, points), parse_coastline_vertices(shapes)
    ).collect()
    assert len(actual) == len(points)
    for row in actual:
        assert_close_to_true_distance(
            points[row.id], VERTICES, row.is_located, row.distance_km
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_estimated_property_distances_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vertices = (
        run_sql(data_dir, geography_sql.COASTLINE_VERTICES)
        .to_pandas()[["latitude", "longitude"]]
        .to_numpy()
    )
    points = run_sql(
        data_dir, "SELECT accommodation_code, latitude, longitude FROM accommodations"
    ).to_pandas()
    points = points.set_index("accommodation_code")
    actual = geography.approx_coast_distance(spark, data_dir).collect()
    assert len(actual) == len(points)
    for code, is_located, distance_km in actual:
        assert_close_to_true_distance(
            points.loc[code].to_numpy(), vertices, is_located, distance_km
        )


def test_estimated_distance_is_null_for_empty_coastline(spark, shapes):
    actual = coast_search.estimate_coast_distance(
        create_properties_df(spark, CENTRES), parse_coastline_vertices(shapes.limit(0))
    )
    assert [row[3:] for row in actual.collect()] == [(True, None)] * len(CENTRES)
