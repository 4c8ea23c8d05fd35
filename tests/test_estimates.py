"""Approximate jobs stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from carereach.plans.activity import approx_reporting_facilities
from carereach.plans.coverage import approx_distance_quantiles
from carereach.plans.distances import approx_nearest_facility
from tests.comparing import run_reference_sql


def expand_area_levels(df: pd.DataFrame, **prefix_lengths: int) -> pd.DataFrame:
    level_dfs = [
        df.assign(level=level, area=df.ubigeo.str[:length])
        for level, length in prefix_lengths.items()
    ]
    return pd.concat([*level_dfs, df.assign(level="country", area="all")])


def test_approx_nearest_facility_is_within_tolerance(spark, any_data):
    result = approx_nearest_facility(spark, any_data).toPandas().set_index("objectid")
    points = (
        run_reference_sql(any_data, "project_utm")
        .to_pandas()
        .set_index("objectid")
        .loc[result.index]
    )
    sites = (
        run_reference_sql(any_data, "facility_sites").to_pandas().set_index("row_no")
    )
    sites = sites.loc[result.facility_row_no, points.columns]
    assert result.dist_km.tolist() == pytest.approx(
        np.hypot(*(points.to_numpy() - sites.to_numpy()).T) / 1000
    )
    error_km = (
        result.dist_km
        - run_reference_sql(any_data, "nearest_facility")
        .to_pandas()
        .set_index("objectid")
        .dist_km
    )
    assert error_km.between(-1e-9, 0.1).all()


def test_distance_quantile_rank_error_is_at_most_one_percent(spark, any_data):
    located_df = expand_area_levels(
        run_reference_sql(any_data, "geo_layers").to_pandas().dropna(),
        district=6,
        region=2,
    )
    area_distances = {
        key: group.to_numpy()
        for key, group in located_df.groupby(["level", "area"]).dist_nearest_km
    }
    estimates = approx_distance_quantiles(spark, any_data).collect()
    assert len(estimates) == 3 * len(area_distances)
    for level, area, percentile, n_rows, dist_km in estimates:
        assert n_rows == len(area_distances[level, area])
        assert (
            100 * (area_distances[level, area] < dist_km - 1e-9).sum()
            <= (percentile + 1) * n_rows
        )
        assert (
            100 * (area_distances[level, area] <= dist_km + 1e-9).sum()
            >= (percentile - 1) * n_rows
        )


def test_reporting_facility_sketches_are_accurate_and_compact(
    spark, any_data, tmp_path
):
    reports = (
        run_reference_sql(any_data, "clean_activity")
        .to_pandas()
        .dropna(subset=["codigo_unico", "ubigeo"])
    )
    reports = expand_area_levels(
        reports[reports.ubigeo.str.fullmatch("[0-9]{6}")], province=4, region=2
    )
    grouped = pd.concat([reports, reports.assign(file_year="all years")]).groupby(
        ["level", "area", "file_year"]
    )
    estimates = (
        approx_reporting_facilities(spark, any_data, str(tmp_path))
        .fillna("all years")
        .collect()
    )
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        grouped.codigo_unico.nunique().to_dict(), rel=0.05
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reporting_sketches")
        .where("length(sketch) > 17000")
        .isEmpty()
    )
