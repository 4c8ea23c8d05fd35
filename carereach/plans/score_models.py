"""Statistical analysis of the scores: district clustering, PCA weights and bootstrap confidence intervals for ranks."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from carereach.jobs import job
from carereach.operators import scoring
from carereach.operators.bootstrap import bootstrap_means
from carereach.operators.kmeans import with_clusters
from carereach.operators.scoring import SCORED_YEAR, SUB_SCORE_COLUMNS, over, score_rank
from carereach.plans import inputs
from carereach.plans.scores import load_layers, load_metrics, with_canonical_names
from carereach.runtime import checkpoint, checkpoint_with_stats

_Z_SCORE_COLUMNS = ("z_fs", "z_as", "z_acs")
_LOADING_COLUMNS = ("w_fs", "w_as", "w_acs")


def _with_z_scores(metrics: DataFrame) -> DataFrame:
    """Standardize the sub-scores to z-scores, using 0 for a sub-score with zero variance."""
    z_score_exprs = []
    for column, z_column in zip(SUB_SCORE_COLUMNS, _Z_SCORE_COLUMNS):
        mean, stddev, minimum, maximum = (
            f"{agg}({column}) {over()}" for agg in ("avg", "stddev", "min", "max")
        )
        z_score_exprs.append(
            f"IF({minimum} < {maximum}, ({column} - {mean}) / {stddev}, 0) AS {z_column}"
        )
    return metrics.selectExpr(
        "fid", "ubigeo", "eas_baseline", "quintile_baseline", *z_score_exprs
    )


@job
def district_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into five clusters by supply, activity and access, numbered from worst to best served.

    k-means is initialized from the baseline quintiles, so the clusters fit at least as well as the quintiles do.
    """
    # The metrics are already a single partition; coalesce(1) tells the planner, avoiding a shuffle per iteration.
    districts = checkpoint(_with_z_scores(load_metrics(spark, data_dir))).coalesce(1)
    quintile_sql = "int(substr(quintile_baseline, 2, 1))"
    clustered = with_clusters(districts, _Z_SCORE_COLUMNS, 5, quintile_sql)
    squared_distance_sql = " + ".join(
        f"pow({name} - avg({name}) {over(['cluster'])}, 2)" for name in _Z_SCORE_COLUMNS
    )
    with_cluster_stats = clustered.selectExpr(
        "*",
        f"avg(eas_baseline) {over(['cluster'])} AS mean_eas",
        f"sqrt({squared_distance_sql}) AS centre_distance",
    )
    cluster_rank_sql = f"dense_rank() {over(order='mean_eas, cluster')} AS cluster"
    return with_cluster_stats.selectExpr(
        "fid", "ubigeo", *_Z_SCORE_COLUMNS, cluster_rank_sql, "centre_distance"
    )


def _first_principal_component(covariance: np.ndarray) -> list[float | None]:
    """Return the loadings, signed so that their sum is positive, followed by the explained variance ratio."""
    if not covariance.trace() > 0:
        return [None] * (len(covariance) + 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    loadings = eigenvectors[:, -1]
    sign = next(
        np.sign(value) for value in (loadings.sum(), *loadings) if abs(value) > 1e-12
    )
    return [*(sign * loadings).tolist(), float(eigenvalues[-1] / covariance.trace())]


@job
def principal_component_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the sub-scores by their first principal component, as a check on the two manually chosen weightings."""
    covariance_sql = ", ".join(
        f"covar_pop({a}, {b})" for a in _Z_SCORE_COLUMNS for b in _Z_SCORE_COLUMNS
    )
    districts = checkpoint_with_stats(
        _with_z_scores(load_metrics(spark, data_dir)),
        covariance=expr(f"array({covariance_sql})"),
    )
    pca_values = _first_principal_component(
        np.array(districts.figures["covariance"], dtype=float).reshape(3, 3)
    )
    pca_columns = (*_LOADING_COLUMNS, "explained_share")
    with_loadings = districts.rows.withColumns(
        {
            name: lit(value).cast("double")
            for name, value in zip(pca_columns, pca_values)
        }
    )
    score_sql = " + ".join(
        f"{loading} * {z_score}"
        for loading, z_score in zip(_LOADING_COLUMNS, _Z_SCORE_COLUMNS)
    )
    return with_loadings.selectExpr(
        "fid", "ubigeo", f"{score_sql} AS pc_score", *pca_columns
    )


@job
def rank_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    year: str = SCORED_YEAR,
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap confidence intervals for each district's score and rank, and its bottom-quintile probability.

    Settlements and monthly facility reports are resampled with replacement within each district. Each resample
    is then imputed, scaled and ranked across all districts in the same way as the observed data, so the
    intervals include the uncertainty of the districts that determine the scale. Rank 1 is the worst served.
    """
    districts, settlements, facilities = load_layers(spark, data_dir)
    reports = scoring.visit_totals(
        inputs.activity(spark, data_dir, year), "ubigeo", "codigo_unico", "mes"
    )
    visit_means = bootstrap_means(
        reports, "ubigeo", ["codigo_unico", "mes"], "total_emergency", n_resamples, seed
    )
    distance_means = bootstrap_means(
        settlements, "ubigeo", ["objectid"], "dist_nearest_km", n_resamples, seed + 1
    )
    district_stats = scoring.join_area_stats(
        with_canonical_names(districts.select("fid", "ubigeo", "district_name")),
        scoring.facility_counts(facilities),
        visit_means.toDF("ubigeo", "n_reports", "mean_visits"),
        distance_means.toDF("ubigeo", "n_pop_centers", "mean_distances"),
    )
    resamples = district_stats.selectExpr(
        "*", f"explode(sequence(0, {n_resamples})) AS resample"
    ).selectExpr(
        "*",
        "coalesce(n_reports * mean_visits[resample], 0) AS total_emergency",
        "mean_distances[resample] AS mean_dist_km",
    )
    group_keys = ["resample"]
    scaled = scoring.with_sub_scores(
        scoring.impute_median(resamples, "mean_dist_km", group_keys), by=group_keys
    )
    scored = scoring.with_baseline_score(scaled, by=group_keys).selectExpr(
        "*", f"{score_rank('eas_baseline', by=group_keys)} AS rank"
    )
    distributions = scored.groupBy("fid", "ubigeo", "district_name").agg(
        expr("max(eas_baseline) FILTER (WHERE resample = 0) AS eas_baseline"),
        expr("max(rank) FILTER (WHERE resample = 0) AS score_rank"),
        expr(
            "sort_array(collect_list(eas_baseline) FILTER (WHERE resample > 0)) AS score"
        ),
        expr("sort_array(collect_list(rank) FILTER (WHERE resample > 0)) AS rank"),
        expr(
            f"count_if(resample > 0 AND quintile = 1) / {n_resamples} AS p_bottom_quintile"
        ),
    )
    tail_index = max(1, round((n_resamples + 1) * (1 - confidence) / 2))
    bound_exprs = [
        f"element_at({metric}, {index}) AS {metric}_{bound}"
        for metric in ("score", "rank")
        for index, bound in ((tail_index, "low"), (-tail_index, "high"))
    ]
    return distributions.selectExpr("*", *bound_exprs).drop("score", "rank")
