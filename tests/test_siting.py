"""New sites match a naive greedy search, and median sites are within their error bound of the optimum."""

import numpy as np
import pytest

from carereach.operators.greedy_cover import greedy_cover
from carereach.operators.median_site import compute_median_sites
from carereach.plans.planning import district_median_site, new_facility_sites
from tests.brute_force import distance_matrix
from tests.comparing import run_reference_sql

SCHEMA = "name string, people bigint, easting_m double, northing_m double"


def select_sites_naive_greedy(
    positions: np.ndarray, population: np.ndarray
) -> list[tuple]:
    candidates = np.unique(positions // 5000 * 5000 + 2500, axis=0)
    coverage = distance_matrix(candidates, positions) <= 20_000
    selected = []
    while len(selected) < 10 and coverage.any():
        best = (coverage @ population).argmax()
        selected.append(
            (
                len(selected) + 1,
                *candidates[best],
                coverage[best].sum(),
                population[coverage[best]].sum(),
            )
        )
        coverage = coverage & ~coverage[best]
    return selected


def find_min_mean_distance(positions: np.ndarray, population: np.ndarray) -> float:
    """Find the minimum population-weighted mean distance with a coarse-to-fine grid search."""
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=2).reshape(-1, 2)
    best = positions[(distance_matrix(positions, positions) @ population).argmin()]
    radius = np.ptp(positions, axis=0).max()
    while radius > 0.01:
        candidates = best + radius * offsets
        best = candidates[
            (distance_matrix(candidates, positions) @ population).argmin()
        ]
        radius = radius * 0.7
    return np.average(distance_matrix(best[None], positions)[0], weights=population)


def assert_near_geometric_median(
    site: tuple[float, float],
    mean_m: float,
    positions: np.ndarray,
    population: np.ndarray,
) -> None:
    assert mean_m == pytest.approx(
        np.average(distance_matrix(np.array([site]), positions)[0], weights=population),
        abs=1e-6,
    )
    assert mean_m <= 1.001 * find_min_mean_distance(positions, population) + 1


def test_new_sites_match_naive_greedy(spark, any_data):
    unserved = (
        run_reference_sql(any_data, "nearest_facility")
        .to_pandas()
        .query("dist_km > 20 and people > 0")
    )
    unserved = unserved.merge(run_reference_sql(any_data, "project_utm").to_pandas())
    expected = select_sites_naive_greedy(
        unserved[["easting_m", "northing_m"]].to_numpy(), unserved.people.to_numpy()
    )
    assert sorted(new_facility_sites(spark, any_data).collect()) == expected


@pytest.mark.parametrize("n_points", [0, 3, 600])
def test_greedy_cover_breaks_ties_and_stops_at_full_coverage(spark, n_points):
    positions = np.random.default_rng(0).integers(-25, 25, (n_points, 2)) * 2500.0
    points_df = spark.createDataFrame(
        [("", 1, *coords) for coords in positions.tolist()], SCHEMA
    )
    assert greedy_cover(
        points_df, 10, 20_000, 5000
    ).collect() == select_sites_naive_greedy(positions, np.ones(n_points))


def test_median_site_edge_cases(spark):
    rng = np.random.default_rng(0)
    two_clusters = np.vstack(
        [rng.normal(0, 900, (150, 2)), rng.normal(6e4, 900, (150, 2))]
    )
    groups = {
        "alone": ([[5e5, 9e6]], [3]),
        "one spot": ([[1, 1]] * 50, [2] * 50),
        "pair": ([[0, 0], [1e5, 0]], [7, 7]),
        "barely heavier": ([[0, 0], [1e5, 1e5]], [1000, 1003]),
        "line": ([[n * n, 2 * n * n] for n in range(99)], [1] * 99),
        "city and hamlets": (rng.normal(0, 3e4, (40, 2)), [2**31 - 1] + [5] * 39),
        "twin towns": (two_clusters, [1] * 300),
    }
    rows = [
        (name, population, float(x), float(y))
        for name, group in groups.items()
        for (x, y), population in zip(*group)
    ]
    sites = compute_median_sites(spark.createDataFrame(rows, SCHEMA), "name").collect()
    assert sorted(site.name for site in sites) == sorted(groups)
    for site in sites:
        assert_near_geometric_median(
            (site.easting_m, site.northing_m),
            site.mean_m,
            *map(np.array, groups[site.name]),
        )


def test_district_median_sites(spark, any_data):
    settlement_districts = (
        run_reference_sql(any_data, "settlement_districts")
        .to_pandas()[["objectid", "ubigeo"]]
        .drop_duplicates()
    )
    inhabited = (
        run_reference_sql(any_data, "usable_settlements")
        .to_pandas()
        .query("people > 0")
    )
    districts = settlement_districts.merge(inhabited).groupby("ubigeo")
    sites = district_median_site(spark, any_data).collect()
    assert len(sites) == len(districts)
    for site in sites:
        settlements = districts.get_group(site.ubigeo)
        assert (site.n_settlements, site.people) == (
            len(settlements),
            settlements.people.sum(),
        )
        positions = settlements[["easting_m", "northing_m"]].to_numpy()
        assert_near_geometric_median(
            (site.easting_m, site.northing_m),
            site.mean_km * 1000,
            positions,
            settlements.people.to_numpy(),
        )
