"""Models match NumPy where there is a unique solution, and otherwise beat a naive baseline on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from carereach.operators.bootstrap import bootstrap_means
from carereach.operators.kmeans import with_clusters
from carereach.operators.register import CARE_LEVELS
from carereach.plans.predictions import (
    activity_forecast,
    expected_activity_model,
    settlement_population_model,
)
from carereach.plans.score_models import (
    district_typology,
    principal_component_score,
    rank_confidence_intervals,
)
from carereach.runtime import TASK_ROWS_KEY
from tests import strip
from tests.brute_force import distance_matrix
from tests.comparing import run_reference_sql
from tests.country import TABLES, write_tables


@pytest.fixture(scope="module")
def metrics(sample_data) -> pd.DataFrame:
    return (
        run_reference_sql(sample_data, "ranked_districts")
        .to_pandas()
        .set_index("fid")
        .sort_index()
    )


@pytest.fixture(scope="module")
def standardised(metrics) -> pd.DataFrame:
    scores = metrics[["fs", "as_", "acs"]]
    return (scores - scores.mean()) / scores.std()


def to_pandas_by_fid(df) -> pd.DataFrame:
    return df.toPandas().set_index("fid").sort_index()


def test_typology_converges_with_lower_inertia_than_quintiles(
    spark, sample_data, metrics, standardised
):
    typology = to_pandas_by_fid(district_typology(spark, sample_data))
    assert typology[["z_fs", "z_as", "z_acs"]].to_numpy() == pytest.approx(
        standardised.to_numpy()
    )
    mean_scores = metrics.eas_baseline.groupby(typology.cluster).mean()
    assert (
        mean_scores.index.tolist() == [1, 2, 3, 4, 5]
        and mean_scores.is_monotonic_increasing
    )
    centroid_distances = distance_matrix(
        standardised.to_numpy(),
        standardised.groupby(typology.cluster).mean().to_numpy(),
    )
    assert typology.centre_distance.tolist() == pytest.approx(
        centroid_distances[np.arange(len(typology)), typology.cluster - 1]
    )
    assert (centroid_distances.argmin(axis=1) + 1 == typology.cluster).all()
    quintile_residuals = standardised - standardised.groupby(
        metrics.class_baseline
    ).transform("mean")
    assert (typology.centre_distance**2).sum() < (quintile_residuals**2).sum().sum()


@pytest.mark.parametrize(
    "values",
    [[0.1] * 9, [0.1] * 20 + [1.0, 2.0], [0.1] * 40 + [1.0, 2.0, 3.0, 4.0, 9.0], []],
)
def test_cluster_count_is_capped_by_distinct_points(spark, values):
    df = spark.createDataFrame(enumerate(values), "id int, x double")
    clustered = with_clusters(df, ["x"], 5, f"id * 5 DIV {len(values) + 1}").toPandas()
    assert clustered.cluster.nunique() == min(5, len(set(values)))
    assert (clustered.groupby("x").cluster.nunique() == 1).all()


def test_principal_component(spark, sample_data, standardised):
    result = to_pandas_by_fid(principal_component_score(spark, sample_data))
    _, singular_values, components = np.linalg.svd(standardised, full_matrices=False)
    weights = components[0] * np.sign(components[0].sum())
    assert result.iloc[0, 2:].tolist() == pytest.approx(
        [*weights, singular_values[0] ** 2 / (singular_values**2).sum()]
    )
    assert result.pc_score.tolist() == pytest.approx((standardised @ weights).tolist())


def test_principal_component_is_null_without_variance(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TABLES | {"districts": TABLES["districts"][:1]})
    assert principal_component_score(spark, data_dir).collect() == [
        (1, "010101", *[None] * 5)
    ]


def test_std_of_bootstrap_means_matches_standard_error(spark):
    rng = np.random.default_rng(0)
    units = pd.concat(
        pd.DataFrame({"n": n, "id": range(n), "x": rng.exponential(3, n)})
        for n in (40, 20_000)
    )
    df = spark.createDataFrame(units).toDF("size", "id", "x")
    for row in bootstrap_means(
        df, "size", ["id"], "x", n_resamples=800, seed=0
    ).collect():
        values = units.x[units.n == row.size]
        assert (row.n_units, row.means[0]) == (row.size, pytest.approx(values.mean()))
        assert np.std(row.means[1:]) == pytest.approx(values.sem(), rel=0.15)


def test_bootstrap_draws_individual_units_and_preserves_group_size(spark, configure):
    configure(TASK_ROWS_KEY, 1)
    units_df = spark.range(5000).selectExpr("1 AS group", "id", "int(id = 0) AS x")
    draw_counts = 5000 * np.array(
        bootstrap_means(units_df, "group", ["id"], "x", n_resamples=1000, seed=0)
        .first()
        .means[1:]
    )
    assert draw_counts == pytest.approx(draw_counts.round())
    assert [np.mean(draw_counts.round() == n) for n in range(3)] == pytest.approx(
        [0.368, 0.368, 0.184], abs=0.05
    )


def test_confidence_intervals_cover_observed_scores(spark, sample_data, metrics):
    result = to_pandas_by_fid(rank_confidence_intervals(spark, sample_data))
    assert result.eas_baseline.tolist() == pytest.approx(metrics.eas_baseline.tolist())
    assert result.score_rank.tolist() == metrics.rank_baseline.tolist()
    assert (
        result.eas_baseline.between(result.score_low, result.score_high).mean() > 0.97
    )
    assert result.score_rank.between(result.rank_low, result.rank_high).mean() > 0.9
    assert result.p_bottom_quintile.sum() == pytest.approx(
        (metrics.class_baseline == 1).sum()
    )
    assert (
        result.p_bottom_quintile.groupby(metrics.class_baseline)
        .mean()
        .is_monotonic_decreasing
    )


def test_expected_activity_matches_least_squares_fit(spark, any_data):
    monthly_df = (
        run_reference_sql(any_data, "facility_monthly_activity")
        .to_pandas()
        .query("visits >= 0")
    )
    train_df = monthly_df.merge(
        run_reference_sql(any_data, "first_row_per_facility")
        .to_pandas()
        .query("beds >= 0"),
        on="codigo_unico",
    )
    care_level = train_df.categoria.str.strip(" ").str.upper()
    factors = [
        care_level.where(care_level.isin(CARE_LEVELS), "none"),
        pd.to_datetime(train_df.month_start).dt.month,
    ]
    design_matrix = np.column_stack(
        [np.log1p(train_df.beds), *map(pd.get_dummies, factors)]
    )
    fitted = (
        pd.Series(
            design_matrix @ np.linalg.lstsq(design_matrix, np.log1p(train_df.visits))[0]
        )
        .groupby(train_df.codigo_unico)
        .mean()
    )
    observed = np.log1p(train_df.visits).groupby(train_df.codigo_unico).mean()
    result = (
        expected_activity_model(spark, any_data).toPandas().sort_values("codigo_unico")
    )
    assert result.expected_log.tolist() == pytest.approx(fitted.tolist(), rel=1e-9)
    assert result.under_reporting.tolist() == (observed < fitted - np.log(2)).tolist()


def test_forecast_beats_yearly_mean_baseline(spark, sample_data):
    monthly_df = run_reference_sql(sample_data, "facility_monthly_activity").to_pandas()
    last_year_visits = (
        monthly_df[pd.to_datetime(monthly_df.month_start).dt.year == 2024]
        .groupby("codigo_unico")
        .visits
    )
    result = (
        activity_forecast(spark, sample_data)
        .toPandas()
        .merge(monthly_df, "left", ["codigo_unico", "month_start"])
    )
    assert (
        len(result) == 6 * (last_year_visits.count() >= 6).sum()
        and (result.forecast >= 0).all()
    )
    assert result.baseline.tolist() == pytest.approx(
        result.codigo_unico.map(last_year_visits.mean()).tolist()
    )
    assert result.actual.equals(result.visits)
    assert (result.forecast - result.actual).abs().sum() <= 0.9 * (
        result.baseline - result.actual
    ).abs().sum()


def test_forecast_level_uses_full_history(spark, tmp_path):
    def run_forecast(old_visits: int) -> float:
        recent_reports = [
            strip.report(n, 10 * month, month if n == 1 else 7 - month)
            for n in (1, 2)
            for month in range(1, 7)
        ]
        old_reports = [
            strip.report(1, old_visits, month, year=2021) for month in range(7, 12)
        ]
        data_dir = write_tables(
            tmp_path / str(old_visits), emergency_activity=recent_reports + old_reports
        )
        return min(activity_forecast(spark, data_dir).collect()).forecast

    assert run_forecast(1) < run_forecast(1000)


def test_population_model_beats_geometric_mean_baseline(spark, sample_data):
    result = settlement_population_model(spark, sample_data).toPandas()
    assert np.isfinite(np.log(result.predicted)).all()
    train, test = (
        np.log(result[result.role == role][["poblacion", "predicted"]])
        for role in ("train", "test")
    )
    baseline_error = np.linalg.norm(train.poblacion.mean() - test.poblacion)
    assert np.linalg.norm(test.predicted - test.poblacion) <= 0.7 * baseline_error


def test_held_out_rows_do_not_leak_into_predictions(spark, country, tmp_path):
    overrides = {"nro_total_atenciones": "9999", "ubigeo": "990101"}
    modified_dir = write_tables(
        tmp_path,
        emergency_activity=[
            row | overrides if row["file_year"] == "2025" else row
            for row in TABLES["emergency_activity"]
        ],
        settlements=[
            row if row["objectid"] % 5 else row | {"pob_censo": "9999"}
            for row in TABLES["settlements"]
        ],
    )
    for model, held_out_columns in (
        (activity_forecast, ["actual"]),
        (settlement_population_model, ["poblacion", "role"]),
    ):
        original, modified = (
            sorted(model(spark, data_dir).drop(*held_out_columns).collect())
            for data_dir in (country, modified_dir)
        )
        assert original and original == modified
