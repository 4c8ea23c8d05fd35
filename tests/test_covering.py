"""Test the tiled point-in-polygon join against brute-force ray casting over all edges."""

import numpy as np
import pytest

from carereach.functions.geometry import GEOMETRY_TYPE
from carereach.operators import zonal
from carereach.operators.covering import PolygonIndex
from carereach.operators.zonal import aggregate_by_zone
from carereach.runtime import TASK_ROWS_KEY
from tests.brute_force import classify_points, covered
from tests.country import box

# A grid spacing of 1/8 puts many points exactly on vertices, edges and cell boundaries.
POINTS = np.array([(x / 8, y / 8) for x in range(-26, 27) for y in range(-26, 27)])


def generate_self_intersecting_shapes() -> list:
    """Generate shapes whose rings intersect themselves and each other, plus a few edge cases."""
    rng = np.random.default_rng(0)

    def random_ring() -> list[tuple]:
        vertices = list(
            map(tuple, (rng.integers(-12, 13, (rng.integers(3, 9), 2)) / 4).tolist())
        )
        return [*vertices, vertices[0]]

    edge_cases = [
        [[box(0.0, 0.0, 0.125, 0.125)]],
        [[box(-1e9, -1e9, 1.0, 1e9)]],
        [[[(1.0, 1.0)] * 4]],
    ]
    return (
        edge_cases
        + [[[random_ring(), random_ring()], [random_ring()]] for _ in range(8)]
        + [[[random_ring()]] for _ in range(8)]
    )


SHAPES = generate_self_intersecting_shapes()


@pytest.fixture
def points(spark):
    rows = [
        (point_id, *coordinates) for point_id, coordinates in enumerate(POINTS.tolist())
    ]
    return spark.createDataFrame(rows, "point bigint, longitud double, latitud double")


def layer(spark):
    return spark.createDataFrame(
        enumerate([*SHAPES, None]), f"shape int, geometry {GEOMETRY_TYPE}"
    )


def build_polygon_index(spark, min_cell_size: float) -> PolygonIndex:
    return PolygonIndex(layer(spark), min_cell_size)


def expected_pairs() -> list[tuple[int, int]]:
    return sorted(
        (point, shape_id)
        for shape_id, shape in enumerate(SHAPES)
        for point in np.flatnonzero(covered(shape, POINTS))
    )


@pytest.mark.parametrize("finest", [2.0**-9, 0.25, 1.0, 16.0])
def test_result_is_independent_of_cell_size(spark, points, finest):
    assert (
        sorted(
            build_polygon_index(spark, finest)
            .covered(points)
            .select("point", "shape")
            .collect()
        )
        == expected_pairs()
    )


def test_unmatched_points_are_kept_exactly_once(spark, points, both_strategies):
    located_rows = (
        build_polygon_index(spark, 0.25)
        .locate(points)
        .select("point", "shape")
        .fillna(-1)
        .collect()
    )
    unmatched = set(range(len(POINTS))) - {point for point, _ in expected_pairs()}
    assert unmatched and sorted(located_rows) == sorted(
        expected_pairs() + [(point, -1) for point in unmatched]
    )


def test_boundary_points_can_be_excluded(spark, points):
    interior_pairs = []
    for shape_id, shape in enumerate(SHAPES):
        on_boundary, odd_crossings = classify_points(shape, POINTS)
        interior_pairs += [
            (point, shape_id) for point in np.flatnonzero(odd_crossings & ~on_boundary)
        ]
    joined_df = build_polygon_index(spark, 0.5).covered(points, border=False)
    assert sorted(joined_df.select("point", "shape").collect()) == sorted(
        interior_pairs
    )


@pytest.mark.parametrize("n_points", [len(POINTS), 1, 0])
def test_zone_totals_match_brute_force(spark, points, both_strategies, n_points):
    duplicated_df = (
        points.unionByName(points)
        .filter(f"point < {n_points}")
        .selectExpr("*", "1L AS n")
    )
    totals = aggregate_by_zone(
        layer(spark), "shape", duplicated_df, sums=["n"], first=["point"]
    ).collect()
    points_by_shape = enumerate(
        np.flatnonzero(covered(shape, POINTS[:n_points])) for shape in SHAPES
    )
    assert sorted(totals) == [
        (shape_id, 2 * len(point_ids), (point_ids[0],))
        for shape_id, point_ids in points_by_shape
        if len(point_ids)
    ]


def test_large_overlapping_zones_are_partitioned_by_vertex_count(
    spark, configure, monkeypatch
):
    original_block_totals = zonal._block_totals

    def memory_limited_block_totals(geometries, *points):
        if len(geometries.flatten().flatten().flatten()) > 60_000:
            raise MemoryError
        return original_block_totals(geometries, *points)

    configure(TASK_ROWS_KEY, 30_000)
    monkeypatch.setattr(zonal, "_block_totals", memory_limited_block_totals)
    angle_sql = "i % 400 * pi() / 200"
    ring_sql = f"transform(sequence(0, 400), i -> struct(cos({angle_sql}) AS lon, sin({angle_sql}) AS lat))"
    zones_df = spark.range(1000).selectExpr(
        "id", f"array(array({ring_sql})) AS geometry"
    )
    points_df = spark.range(2).selectExpr(
        "id AS point", "id / 10 AS longitud", "0D AS latitud", "1L AS n"
    )
    assert (
        aggregate_by_zone(zones_df, "id", points_df, sums=["n"], first=["point"])
        .filter("n = 2")
        .count()
        == 1000
    )
