"""Connected components by code, name, distance or shared border match a brute-force reference."""

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from carereach.operators.components import with_component_aggregates
from carereach.operators.proximity import build_proximity_graph
from carereach.plans.boundaries import underserved_regions
from carereach.plans.planning import remote_settlement_clusters
from carereach.plans.register import duplicate_facility_groups
from tests.brute_force import distance_matrix, reference_components
from tests.comparing import run_reference_sql


def expected_components(ids, adjacency: np.ndarray) -> dict[int, int]:
    return reference_components(ids, np.asarray(ids)[np.argwhere(adjacency)].tolist())


def pairwise_distances_m(df) -> np.ndarray:
    positions = df[["easting_m", "northing_m"]].to_numpy()
    return distance_matrix(positions, positions)


def test_long_paths_and_large_star_graphs_are_connected(spark, both_strategies):
    path = np.random.default_rng(0).permutation(120).tolist()
    edges = [
        *zip(path, path[1:]),
        *((299, n) for n in range(200, 290)),
        (150, 150),
        (160, 161),
        (161, 160),
    ]
    components_df = with_component_aggregates(
        spark.range(300),
        "id",
        spark.createDataFrame(edges, "a bigint, b bigint"),
        F.min("id"),
    )
    assert dict(components_df.collect()) == reference_components(range(300), edges)


def test_proximity_threshold_is_inclusive(spark, both_strategies):
    boundary_cases = [
        (900, 900),
        (903, 904),
        (908, 904),
        (913.000001, 904),
        (-3.51, 696.49),
        (0.01, 700.01),
    ]
    positions = np.vstack(
        [
            boundary_cases,
            np.zeros((100, 2)),
            np.random.default_rng(1).uniform(-40, 40, (200, 2)),
        ]
    )
    rows = [(n, *coords) for n, coords in enumerate(positions.tolist())]
    schema = "id bigint, easting_m double, northing_m double"
    points_df, edges_df = build_proximity_graph(
        spark.createDataFrame(rows, schema), "id", 5
    )
    edges = [*points_df.select("id", "node").collect(), *edges_df.collect()]
    assert reference_components(range(len(rows)), edges) == expected_components(
        range(len(rows)), distance_matrix(positions, positions) <= 5
    )


def test_remote_clusters(spark, any_data):
    distances = (
        run_reference_sql(any_data, "nearest_facility")
        .to_pandas()
        .query("dist_km > 20")
    )
    remote = distances.merge(run_reference_sql(any_data, "project_utm").to_pandas())
    remote["cluster"] = remote.objectid.map(
        expected_components(remote.objectid, pairwise_distances_m(remote) <= 5000)
    )
    population = remote.groupby("cluster").people
    expected = zip(
        remote.objectid,
        remote.cluster,
        population.transform("size"),
        population.transform("sum"),
    )
    assert population.size().max() > 2
    assert sorted(remote_settlement_clusters(spark, any_data).collect()) == sorted(
        expected
    )


def test_duplicate_facilities(spark, any_data):
    def normalise_name(name: str | None) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", name or "")
            if not unicodedata.combining(c)
        )
        return " ".join("".join(base_chars).upper().split())

    sites = run_reference_sql(any_data, "facility_sites").to_pandas()
    codes = sites.codigo_unico.to_numpy()
    names = sites.nombre.map(normalise_name).to_numpy()
    adjacency = (codes[:, None] == codes) | (
        (names[:, None] == names) & (names != "") & (pairwise_distances_m(sites) <= 200)
    )
    group_ids = sites.row_no.map(expected_components(sites.row_no, adjacency))
    expected = zip(sites.row_no, group_ids, group_ids.map(group_ids.value_counts()))
    assert sorted(duplicate_facility_groups(spark, any_data).collect()) == sorted(
        expected
    )


def test_underserved_regions(spark, small_data):
    underserved = (
        run_reference_sql(small_data, "ranked_districts")
        .to_pandas()
        .query("class_baseline == 1")
        .sort_values("fid")
    )
    borders = run_reference_sql(small_data, "district_adjacency").to_pandas()
    edges = borders[
        borders.fid_a.isin(underserved.fid) & borders.fid_b.isin(underserved.fid)
    ]
    group_ids = underserved.fid.map(
        reference_components(underserved.fid, zip(edges.fid_a, edges.fid_b))
    )
    result = underserved_regions(spark, small_data).toPandas().sort_values("fid")
    assert result.group_fid.tolist() == group_ids.tolist()
    assert (
        result.n_districts.tolist() == group_ids.map(group_ids.value_counts()).tolist()
    )
    assert result.mean_eas.tolist() == pytest.approx(
        underserved.eas_baseline.groupby(group_ids).transform("mean").tolist()
    )
