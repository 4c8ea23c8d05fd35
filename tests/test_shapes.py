"""Tests for the dissolve, simplify and overlay geometry operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carereach.functions.geometry import GEOMETRY_TYPE
from carereach.operators.dissolve import assemble_polygons, dissolve
from carereach.operators.overlay import compute_area_shares
from carereach.operators.simplify import simplify
from carereach.plans.boundaries import dissolve_provinces, simplify_boundaries
from carereach.plans.zones import zone_district_overlay
from tests.brute_force import covered, distance_to_segment, extract_edges
from tests.comparing import run_reference_sql
from tests.country import box

BOW_TIE = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]


def layer(spark, key_ddl: str, shapes):
    rows = [
        (key, [[np.array(ring, float).tolist() for ring in rings] for rings in shape])
        for key, shape in shapes
    ]
    return spark.createDataFrame(rows, f"{key_ddl}, geometry {GEOMETRY_TYPE}")


def collect_geometries(table: pa.Table, key: str) -> dict:
    """Map each key to its geometry, with vertices as (lon, lat) tuples."""
    return {
        row[key]: [
            [[(vertex["lon"], vertex["lat"]) for vertex in ring] for ring in rings]
            for rings in row["geometry"]
        ]
        for row in table.select([key, "geometry"]).drop_null().to_pylist()
    }


def ring_area(ring) -> float:
    x1, y1, x2, y2 = extract_edges([[ring]]).T
    return abs((y2 - y1) @ (x1 + x2)) / 2


def generate_random_geometry(rng: np.random.Generator, grid_size: int) -> list:
    vertices = list(
        map(
            tuple,
            (rng.integers(0, grid_size + 1, (6, 2)) / grid_size - (75, 9)).tolist(),
        )
    )
    return [[[*vertices, vertices[0]]]]


def assert_is_union(merged: list, parts: list[list], n_samples: int) -> None:
    vertices = np.vstack([extract_edges(part)[:, :2] for part in parts])
    rng = np.random.default_rng(0)
    uniform_points = rng.uniform(
        vertices.min(axis=0), vertices.max(axis=0), (n_samples, 2)
    )
    sample_points = np.vstack(
        [
            uniform_points,
            rng.choice(vertices, n_samples) + rng.normal(0, 1e-4, (n_samples, 2)),
        ]
    )
    coverage_counts = sum(
        (covered([rings], sample_points) for rings in merged),
        np.zeros(len(sample_points)),
    )
    assert np.array_equal(
        coverage_counts,
        np.any([covered(part, sample_points) for part in parts], axis=0),
    )
    undirected_edges = [
        frozenset([tuple(edge[:2]), tuple(edge[2:])])
        for edge in extract_edges(merged).tolist()
    ]
    assert len(set(undirected_edges)) == len(undirected_edges)
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
        for rings in merged
        for ring in rings
    )


def test_dissolve_known_shapes(spark):
    cases = {
        "neighbours": ([[[box(0, 0, 1, 1)]], [[box(1, 0, 2, 1)[::-1]]]], 2, [1]),
        "along part of an edge": ([[[box(0, 0, 1, 3)]], [[box(1, 1, 2, 2)]]], 4, [1]),
        "overlap": (
            [[[box(0, 0, 2, 2)]], [[box(1, 1, 3, 3)]], [[box(0, 0, 2, 2)]]],
            7,
            [1],
        ),
        "corner": ([[[box(0, 0, 1, 1)]], [[box(1, 1, 2, 2)]]], 2, [1, 1]),
        "enclave": (
            [[[box(0, 0, 3, 3), box(1, 1, 2, 2)]], [[box(1, 1, 2, 2)]]],
            9,
            [1],
        ),
        "island with pond": (
            [
                [[box(0, 0, 7, 7), box(1, 1, 6, 6)]],
                [[box(2, 2, 5, 5), box(3, 3, 4, 4)]],
            ],
            32,
            [2, 2],
        ),
        "hole at the border": (
            [[[box(0, 0, 4, 4), [(0, 2), (1, 1), (1, 3), (0, 2)]]]],
            15,
            [2],
        ),
        "bow tie": ([[[BOW_TIE]]], 2, [1, 1]),
    }
    shapes_df = layer(
        spark,
        "name string",
        [(name, part) for name, (parts, *_) in cases.items() for part in parts],
    )
    merged = {row.name: row for row in dissolve(shapes_df, "name", 1.0).collect()}
    for name, (parts, area, n_rings) in cases.items():
        assert (merged[name].area_deg2, list(map(len, merged[name].geometry))) == (
            area,
            n_rings,
        ), name
        assert_is_union(merged[name].geometry, parts, 500)


def test_unclosed_rings_and_orphan_holes_are_reported():
    open_ring = [(0, 0), (1, 0), (1, 1), (0, 1)]
    orphan_hole = [(5, 5), (5, 6), (6, 6), (5, 5)]
    edges = [
        (*a, *b) for path in (open_ring, orphan_hole) for a, b in zip(path, path[1:])
    ]
    assert assemble_polygons(
        pa.array(
            edges, pa.struct(dict.fromkeys(["x1", "y1", "x2", "y2"], pa.float64()))
        )
    ) == {
        "geometry": [[[*open_ring, (0, 0)]]],
        "bridged_gaps": [[(0, 1), (0, 0)]],
        "stray_holes": [orphan_hole],
    }


def test_dissolve_self_intersecting_shapes(spark):
    rng = np.random.default_rng(3)
    groups = [
        [generate_random_geometry(rng, grid_size) for _ in range(3)]
        for grid_size in (4, 10, 10**6)
        for _ in range(30)
    ]
    shapes_df = layer(
        spark, "n int", [(n, part) for n, parts in enumerate(groups) for part in parts]
    )
    merged = dissolve(shapes_df, "n", 0.25).collect()
    assert len(merged) == len(groups)
    for row in merged:
        assert_is_union(row.geometry, groups[row.n], 500)


def test_provinces_are_the_union_of_their_districts(spark, any_data):
    districts = (
        run_reference_sql(any_data, "district_shapes")
        .select(["fid", "ubigeo", "geometry"])
        .drop_null()
    )
    parts = {}
    for ubigeo, geometry in zip(
        districts["ubigeo"].to_pylist(), collect_geometries(districts, "fid").values()
    ):
        parts.setdefault(ubigeo[:4], []).append(geometry)
    provinces = dissolve_provinces(spark, any_data).toArrow()
    merged = collect_geometries(provinces, "province")
    assert merged.keys() == parts.keys()
    for row in provinces.drop_columns("geometry").to_pandas().itertuples():
        assert_is_union(merged[row.province], parts[row.province], 100)
        areas = (
            ring_area(exterior) - sum(map(ring_area, holes))
            for exterior, *holes in merged[row.province]
        )
        assert (row.n_districts, row.area_deg2) == (
            len(parts[row.province]),
            pytest.approx(sum(areas)),
        )


def count_douglas_peucker_vertices(path: list, tolerance: float) -> int:
    distances = [distance_to_segment(point, path[0], path[-1]) for point in path[1:-1]]
    if max(distances, default=0) <= tolerance:
        return 2
    split = int(np.argmax(distances)) + 1
    return (
        count_douglas_peucker_vertices(path[: split + 1], tolerance)
        + count_douglas_peucker_vertices(path[split:], tolerance)
        - 1
    )


def assert_simplified(
    before: dict[int, list], after: dict[int, list], tolerance: float
) -> None:
    assert before.keys() == after.keys()
    counts_before, counts_after = Counter(), Counter()
    for key, geometry in before.items():
        assert list(map(len, after[key])) == list(map(len, geometry))
        for ring, simplified in zip(sum(geometry, []), sum(after[key], [])):
            assert len(simplified) >= 4 and simplified[0] == simplified[-1]
            start = ring.index(simplified[0])
            segment_idx = 0
            for vertex in ring[start + 1 :] + ring[1 : start + 1]:
                if (
                    segment_idx + 1 < len(simplified)
                    and vertex == simplified[segment_idx + 1]
                ):
                    segment_idx += 1
                else:
                    assert (
                        distance_to_segment(
                            vertex, *simplified[segment_idx : segment_idx + 2]
                        )
                        <= tolerance
                    )
            assert segment_idx == len(simplified) - 1
            counts_before.update(set(ring))
            counts_after.update(set(simplified))
    assert all(counts_before[vertex] == n for vertex, n in counts_after.items())


def test_simplify_preserves_shared_district_borders(spark, small_data):
    before = collect_geometries(run_reference_sql(small_data, "district_shapes"), "fid")
    result = simplify_boundaries(spark, small_data).toArrow()
    after = collect_geometries(result, "fid")
    assert_simplified(before, after, 0.005)
    counts_df = result.drop_columns("geometry").to_pandas()
    for fid, *vertex_counts in counts_df.itertuples(index=False):
        assert vertex_counts == [
            sum(map(len, sum(geometries[fid], []))) for geometries in (before, after)
        ]
    rings = (ring for geometry in before.values() for ring in sum(geometry, []))
    assert counts_df.n_after.sum() <= 1.5 * sum(
        max(4, count_douglas_peucker_vertices(ring, 0.005)) for ring in rings
    )


def test_rings_smaller_than_the_tolerance_do_not_collapse(spark):
    small_ring = [
        (5 + np.cos(angle) / 9, 5 + np.sin(angle) / 9)
        for angle in [*np.arange(0, 6, 0.5), 0]
    ]
    sliver = [(9, 4), (9, 4.5), (9, 5), (9.01, 4.7), (9.01, 4.3), (9, 4)]
    spike = [(5, 9), (5, 12), (5, 9)]
    exterior = [
        (0, 0),
        (4, 0),
        (4, 0),
        (9, 0),
        *sliver[:3],
        (9, 9),
        *spike,
        (0, 9),
        (0, 0),
    ]
    reversed_ring = (small_ring[5:] + small_ring[1:6])[::-1]
    shapes_df = layer(
        spark,
        "n int",
        enumerate(
            [
                [[exterior, small_ring]],
                [[reversed_ring]],
                [[sliver]],
                [[[(20, 20)] * 4]],
            ]
        ),
    )
    assert_simplified(
        dict(shapes_df.collect()),
        dict(simplify(shapes_df, "n", 1.0).select("n", "geometry").collect()),
        1.0,
    )


def test_area_shares_of_known_shapes(spark, both_strategies):
    zones = [
        [[box(0, 0, 2, 2)]],
        [[BOW_TIE]],
        [[box(0, 0, 4, 4), box(1, 1, 3, 3)]],
        [[box(-1e6, 0, 1e6, 1)]],
    ]
    regions = [[[box(0.5, 0, 3, 3)]], [[BOW_TIE]], [[box(4, 0, 5, 1)]]]
    zones, regions = layer(spark, "zone int", enumerate(zones)), layer(
        spark, "region int", enumerate(regions)
    )
    shares = {
        row[:2]: row.area_share
        for row in compute_area_shares(zones, "zone", regions, "region").collect()
    }
    expected = {
        (0, 0): 3 / 4,
        (0, 1): 1 / 2,
        (1, 0): 5 / 8,
        (1, 1): 1,
        (2, 0): 3.5 / 12,
        (2, 1): 1.5 / 12,
        (2, 2): 0,
    }
    assert shares == pytest.approx(
        expected | {(3, 0): 2.5 / 2e6, (3, 1): 1 / 2e6, (3, 2): 1 / 2e6}, rel=1e-9
    )


def estimate_overlap_fraction(
    zone: list, region: list, n_scanlines: int = 1500
) -> float:
    """Estimate the fraction of the zone's area inside the region from the lengths covered on vertical scanlines."""
    edges = np.vstack([extract_edges(zone), extract_edges(region)])
    is_zone_edge = np.arange(len(edges)) < len(extract_edges(zone))
    x = np.linspace(
        edges[is_zone_edge, 0].min(), edges[is_zone_edge, 0].max(), 2 * n_scanlines + 1
    )[1::2, None]
    x1, y1, x2, y2 = edges.T
    y = np.where(
        (x1 > x) != (x2 > x),
        y1 + (x - x1) * (y2 - y1) / np.where(x1 == x2, 1, x2 - x1),
        np.nan,
    )
    order = y.argsort(axis=1)
    lengths = np.nan_to_num(np.diff(np.take_along_axis(y, order, axis=1)))
    in_zone, in_region = (
        mask[order].cumsum(axis=1)[:, :-1] % 2 for mask in (is_zone_edge, ~is_zone_edge)
    )
    area = (lengths * in_zone).sum()
    return (lengths * in_zone * in_region).sum() / area if area > 1e-9 else 0


@pytest.mark.parametrize("data", ["country", "small_data"])
def test_crosswalk_matches_scanline_estimate(spark, request, data):
    data_dir = request.getfixturevalue(data)
    shares = {
        row[:2]: row.area_share
        for row in zone_district_overlay(spark, data_dir).collect()
    }
    districts = collect_geometries(
        run_reference_sql(data_dir, "district_shapes"), "fid"
    ).items()
    district_vertices = {
        fid: extract_edges(geometry)[:, :2] for fid, geometry in districts
    }
    assert min(shares.values()) >= 0.001
    for zone in run_reference_sql(data_dir, "zone_shapes").to_pylist():
        zone_vertices = extract_edges(zone["polygons"])[:, :2]
        for fid, geometry in districts:
            bbox_disjoint = (
                district_vertices[fid].min(axis=0) > zone_vertices.max(axis=0)
            ) | (district_vertices[fid].max(axis=0) < zone_vertices.min(axis=0))
            expected = (
                0
                if bbox_disjoint.any()
                else estimate_overlap_fraction(zone["polygons"], geometry)
            )
            assert abs(shares.get((zone["feature_id"], fid), 0) - expected) < 0.0015
