"""The nearest-neighbour join matches a brute-force search under both the broadcast and block strategies."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carereach.operators.nearest import SiteIndex
from carereach.operators.site_search import SiteGroups
from tests.brute_force import distance_matrix

SCHEMA = "id bigint, layer int, easting_m double, northing_m double"
LATTICE_POINTS = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=150
)


def generate_skewed_positions(seed: int) -> np.ndarray:
    """Generate skewed positions: a third identical, plus a dense cluster, a lattice with many ties and a few outliers."""
    rng = np.random.default_rng(seed)
    parts = [
        np.zeros((100, 2)),
        rng.normal(50, 1, (80, 2)),
        rng.integers(-8, 9, (110, 2)) * 10,
    ]
    return rng.permutation(np.vstack([*parts, rng.normal(0, 1e5, (10, 2))]))


SITES = generate_skewed_positions(1)
POINTS = generate_skewed_positions(2)
DISTANCE_MATRIX = distance_matrix(POINTS, SITES)


def create_positions_df(spark, positions: np.ndarray, n_layers: int = 1):
    return spark.createDataFrame(
        [(n, n % n_layers, *coords) for n, coords in enumerate(positions.tolist())],
        SCHEMA,
    )


def found(index: SiteIndex, points_df) -> list[list[int]]:
    return [
        [site.id for site in row.neighbours or []]
        for row in sorted(index.with_neighbours(points_df).collect())
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(sites=LATTICE_POINTS, points=LATTICE_POINTS, k=st.integers(1, 4))
def test_in_memory_search_finds_k_nearest(sites, points, k):
    sites = np.array(sites, dtype=float)
    points = np.array(points) * 1.5
    _, site_indices, _ = SiteGroups.of(sites.T, 4 * k).nearest(
        points.T.copy(), k, 0.0, np.inf
    )
    assert (
        site_indices.tolist()
        == distance_matrix(points, sites).argsort(kind="stable")[:, :k].ravel().tolist()
    )


@pytest.mark.parametrize("k", [1, 3])
def test_ties_are_broken_by_lowest_id(spark, both_strategies, k):
    index = SiteIndex(create_positions_df(spark, SITES), ["id"], k=k)
    assert (
        found(index, create_positions_df(spark, POINTS))
        == DISTANCE_MATRIX.argsort(kind="stable")[:, :k].tolist()
    )


def test_slack_includes_all_sites_within_tolerance_of_nearest(spark, both_strategies):
    index = SiteIndex(create_positions_df(spark, SITES), ["id"], slack=12.0)
    expected = [
        [n for n in row.argsort(kind="stable") if row[n] <= np.hypot(row.min(), 12)]
        for row in DISTANCE_MATRIX
    ]
    assert found(index, create_positions_df(spark, POINTS)) == expected


def test_matches_are_restricted_by_layer_and_distance_limit(spark, both_strategies):
    index = SiteIndex(
        create_positions_df(spark, SITES, n_layers=3), ["id"], limit=20, layer="layer"
    )
    expected = [
        [
            n
            for n in row.argsort(kind="stable")
            if n % 3 == point_id % 4 and row[n] <= 20
        ][:1]
        for point_id, row in enumerate(DISTANCE_MATRIX)
    ]
    assert found(index, create_positions_df(spark, POINTS, n_layers=4)) == expected


def test_keeps_points_with_null_coordinates_or_no_sites(spark, both_strategies):
    points_df = spark.createDataFrame([(0, 0, None, 1.0), (1, 0, 3.0, 4.0)], SCHEMA)
    assert (
        found(SiteIndex(create_positions_df(spark, SITES[:2]), ["id"], k=3), points_df)[
            0
        ]
        == []
    )
    assert found(
        SiteIndex(create_positions_df(spark, SITES[:0]), ["id"]), points_df
    ) == [[], []]
