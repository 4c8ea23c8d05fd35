"""Boundary layer jobs: validation, dissolve, simplification and district adjacency analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from carereach.functions.text import PROVINCE_WIDTH
from carereach.jobs import job
from carereach.operators import topology
from carereach.operators.components import with_component_aggregates
from carereach.operators.dissolve import dissolve
from carereach.operators.ranking import QUINTILE_LABELS
from carereach.operators.scoring import over
from carereach.operators.simplify import simplify
from carereach.plans import inputs
from carereach.plans.scores import load_metrics
from carereach.runtime import checkpoint, run_concurrently, checkpoint_with_stats
from carereach.sources.outputs import Outputs


def _load_district_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.districts(spark, data_dir).select("fid", "ubigeo", "geometry")


@job
def boundary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each district for duplicate codes, self-intersections and overlaps, and compute its area and perimeter."""
    districts = checkpoint(_load_district_shapes(spark, data_dir))
    check_results = run_concurrently(
        spark,
        lambda: topology.self_crossing(districts, "fid").selectExpr(
            "fid", "true AS crossing"
        ),
        lambda: topology.count_overlapping_shapes(
            districts, "fid", inputs.district_index(districts)
        ),
        lambda: topology.compute_area_and_perimeter(districts, "fid"),
    )
    validated = districts.selectExpr(
        "fid",
        "ubigeo",
        f"count(ubigeo) {over(['ubigeo'])} > 1 AS repeated_code",
        "geometry IS NOT NULL AS drawn",
    )
    for check_result in check_results:
        validated = validated.join(check_result, "fid", "left")
    return validated.selectExpr(
        "fid",
        "ubigeo",
        "repeated_code",
        "IF(drawn, coalesce(crossing, false), NULL) AS self_crossing",
        "IF(drawn, coalesce(n_intruders, 0), NULL) AS n_intruders",
        "area_km2",
        "perimeter_km",
    )


@job
def district_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent district pairs and their shared boundary length, including pairs that touch at one vertex."""
    return topology.neighbours(_load_district_shapes(spark, data_dir), "fid")


@job
def dissolve_provinces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve districts into provinces, removing internal boundaries, merging overlaps and keeping islands and holes.

    Provinces with bridged gaps or holes that have no exterior ring are counted in a report and quarantined.
    """
    districts = checkpoint(_load_district_shapes(spark, data_dir)).dropna()
    districts = districts.selectExpr(
        "fid", f"left(ubigeo, {PROVINCE_WIDTH}) AS province", "geometry"
    )
    has_defects = expr("size(bridged_gaps) + size(stray_holes) > 0")
    outputs = Outputs(spark, output_dir)
    dissolved = dissolve(districts, "province", inputs.DISTRICT_CELL_DEGREES)
    outlines, row_count, stats = checkpoint_with_stats(
        dissolved, flawed=count_if(has_defects)
    )
    outputs.report("province_outlines", {"provinces": row_count, **stats})
    outputs.quarantine(
        outlines.filter(has_defects).select("province", "bridged_gaps", "stray_holes"),
        "province_outlines",
    )
    provinces = (
        districts.groupBy("province")
        .agg(expr("count(*) AS n_districts"))
        .join(outlines, "province", "left")
    )
    return provinces.selectExpr(
        "province",
        "n_districts",
        "coalesce(area_deg2, 0) AS area_deg2",
        "coalesce(geometry, array()) AS geometry",
    )


@job
def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance_degrees: float = 0.005
) -> DataFrame:
    """Simplify district boundaries for web maps within `tolerance_degrees`, without creating gaps between them."""
    return simplify(inputs.districts(spark, data_dir), "fid", tolerance_degrees)


def _load_metrics_and_adjacency(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: checkpoint(load_metrics(spark, data_dir)),
        lambda: checkpoint(
            district_adjacency(spark, data_dir).selectExpr("fid_a AS a", "fid_b AS b")
        ),
    )


@job
def score_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hot spots, cold spots and spatial outliers in the district access scores using local Moran's I."""
    metrics, edges = _load_metrics_and_adjacency(spark, data_dir)
    mean, stddev, min_score, max_score = (
        f"{func}(eas_baseline) {over()}" for func in ("avg", "stddev_pop", "min", "max")
    )
    z_scores = metrics.selectExpr(
        "fid",
        "ubigeo",
        f"IF({min_score} < {max_score}, (eas_baseline - {mean}) / {stddev}, NULL) AS z_score",
    )
    spatial_lag = (
        edges.selectExpr("stack(2, a, b, b, a) AS (fid, neighbour)")
        .join(z_scores.selectExpr("fid AS neighbour", "z_score"), "neighbour")
        .groupBy("fid")
        .agg(expr("count(*) AS n_neighbours"), expr("avg(z_score) AS neighbour_z"))
    )
    label_exprs = (
        f"CASE WHEN {z} > 0 THEN 'high' WHEN {z} <= 0 THEN 'low' END"
        for z in ("z_score", "neighbour_z")
    )
    return z_scores.join(spatial_lag, "fid", "left").selectExpr(
        "fid",
        "ubigeo",
        "coalesce(n_neighbours, 0) AS n_neighbours",
        "z_score",
        "neighbour_z",
        "z_score * neighbour_z AS local_moran",
        " || '-' || ".join(label_exprs) + " AS pattern",
    )


@job
def underserved_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent bottom-quintile districts into contiguous regions for investment planning."""
    metrics, edges = _load_metrics_and_adjacency(spark, data_dir)
    bottom_quintile = metrics.filter(
        col("quintile_baseline") == QUINTILE_LABELS[0]
    ).select("fid", "ubigeo", "eas_baseline")
    for endpoint in ("a", "b"):
        edges = edges.join(
            bottom_quintile.selectExpr(f"fid AS {endpoint}"), endpoint, "left_semi"
        )
    agg_exprs = (
        "min(fid) AS group_fid",
        "count(*) AS n_districts",
        "avg(eas_baseline) AS mean_eas",
    )
    return with_component_aggregates(
        bottom_quintile, "fid", edges, *map(expr, agg_exprs)
    ).drop("eas_baseline")
