"""Spatial joins of the input zones, a large layer of overlapping polygons, with settlements and districts."""

from pyspark.sql import DataFrame, SparkSession

from carereach.functions.geometry import explode_edges
from carereach.jobs import job
from carereach.operators.overlay import compute_area_shares
from carereach.operators.zonal import aggregate_by_zone
from carereach.plans import inputs
from carereach.runtime import checkpoint
from carereach.sources.geojson import parse_polygon_features
from carereach.sources.layers import read_features


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_polygon_features(read_features(spark, data_dir, "polygon_features"))
    return checkpoint(parsed.select("feature_id", "geometry")).filter(
        "geometry IS NOT NULL"
    )


@job
def polygon_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten zones and districts into one row per edge, for tools and SQL engines without a geometry type."""
    zones = _load_zones(spark, data_dir).selectExpr(
        "'zone' AS kind", "feature_id AS shape_id", "geometry"
    )
    districts = inputs.districts(spark, data_dir).selectExpr(
        "'district' AS kind", "fid AS shape_id", "geometry"
    )
    return explode_edges(zones.unionByName(districts))


@job
def settlements_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's settlement count, population and largest settlement.

    A settlement counts towards every zone that contains it.
    """
    zones = _load_zones(spark, data_dir)
    settlements = inputs.settlements(spark, data_dir).filter(inputs.HAS_POSITION)
    points = settlements.selectExpr(
        "*", "1L AS n_settlements", "-bigint(poblacion) AS smallness"
    )
    totals = aggregate_by_zone(
        zones,
        "feature_id",
        points,
        sums=["n_settlements", "people"],
        first=["smallness", "objectid"],
    )
    zone_stats = zones.join(totals, "feature_id", "left").fillna(0)
    return zone_stats.selectExpr(
        "feature_id", "n_settlements", "people", "first.objectid AS largest_objectid"
    )


@job
def zone_district_overlay(
    spark: SparkSession, data_dir: str, least_share: float = 0.001
) -> DataFrame:
    """Build an area crosswalk from zones to districts, for reallocating district statistics to other boundaries.

    Slivers (overlaps covering less than `least_share` of a zone) are dropped.
    """
    districts = (
        inputs.districts(spark, data_dir)
        .select("fid", "ubigeo", "geometry")
        .filter("geometry IS NOT NULL")
    )
    shares = compute_area_shares(
        _load_zones(spark, data_dir), "feature_id", districts, "fid"
    )
    return shares.filter(shares.area_share >= least_share)
