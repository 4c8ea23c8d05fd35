"""Join the metrics back to the cleaned boundary layer for static and interactive maps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.operators.scoring import over
from carereach.reports.weightings import unpivot_weightings, get_weighting_names

TOOLTIP_COLUMNS = ("n_facilities", "total_emergency", "mean_dist_km")
N_COLOURS = 6


def _null_if_no_code_sql(column: str) -> str:
    """Build SQL that nulls `column` for districts without a code, which match no data and should show none."""
    return f"IF(ubigeo IS NULL, NULL, {column}) AS {column}"


def choropleth(districts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the score, `shade` (0 to 1) and equal-width `colour_class` per weighting and district with a geometry."""
    mappable = metrics.join(
        districts.filter("geometry IS NOT NULL"), "fid", "left_semi"
    )
    scores = unpivot_weightings(mappable).selectExpr(
        "spec", "fid", "ubigeo", _null_if_no_code_sql("score")
    )
    min_sql = f"min(score) {over(['spec'])}"
    max_sql = f"max(score) {over(['spec'])}"
    normalized = scores.selectExpr(
        "*",
        f"(score - {min_sql}) / IF({min_sql} < {max_sql}, {max_sql} - {min_sql}, 1) AS shade",
    )
    colour_class_sql = f"int(IF(shade = 1, {N_COLOURS}, 1 + floor({N_COLOURS} * shade))) AS colour_class"
    return normalized.selectExpr("*", colour_class_sql, "score IS NULL AS no_data")


def features(districts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the score and tooltip values per weighting and district, as columns and as a GeoJSON `feature`."""
    coordinates_sql = "transform(geometry, rings -> transform(rings, ring -> transform(ring, v -> array(v.lon, v.lat))))"
    geometry_sql = f"IF(geometry IS NULL, 'null', to_json(struct('MultiPolygon' AS type, {coordinates_sql} AS coordinates)))"
    joined = districts.selectExpr("fid", f"{geometry_sql} AS shape").join(
        metrics, "fid", "left"
    )
    unpivoted = unpivot_weightings(joined).selectExpr(
        "spec",
        "fid",
        "ubigeo",
        *map(_null_if_no_code_sql, ("score", *TOOLTIP_COLUMNS)),
        "shape",
    )
    properties_sql = " ".join(
        f"""WHEN '{spec}' THEN to_json(
            struct(ubigeo, score AS eas_{spec}, {", ".join(TOOLTIP_COLUMNS)}), map('ignoreNullFields', 'false'))"""
        for spec in get_weighting_names(metrics)
    )
    feature_sql = f"""'{{"type":"Feature","properties":' || CASE spec {properties_sql} END || ',"geometry":' || shape || '}}'"""
    return unpivoted.withColumn("feature", expr(feature_sql)).drop("shape")
