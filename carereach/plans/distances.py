"""Nearest-facility searches for settlements, using straight-line distances and ignoring district boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carereach.functions.projection import (
    UTM_COLUMNS,
    UNIT_VECTOR_COLUMNS,
    great_circle_km,
    to_unit_sphere,
    to_utm,
)
from carereach.jobs import job
from carereach.operators.lookup import lookup_join
from carereach.operators.nearest import SiteIndex
from carereach.operators.register import CARE_LEVELS, care_level_sql
from carereach.operators.scoring import SCORED_YEAR
from carereach.plans import inputs
from carereach.runtime import run_concurrently

_NEAREST_FACILITY_EXPRS = (
    "nearest.row_no AS facility_row_no",
    "nearest.distance / 1000 AS dist_km",
)
# Keeps the cell diagonal, which bounds the approximation error, under 100 metres.
_THINNING_CELL_SIZE_M = 70


def _load_settlement_points(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return inputs.usable_settlements(spark, data_dir).select(
        "objectid", *UTM_COLUMNS, *columns
    )


def load_settlement_distances(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load projected settlements with `people`, any extra `columns`, `facility_row_no` and `dist_km`."""
    index = inputs.facility_index(inputs.facilities(spark, data_dir), "row_no")
    return (
        index.with_nearest(_load_settlement_points(spark, data_dir, "people", *columns))
        .selectExpr("*", *_NEAREST_FACILITY_EXPRS)
        .drop("nearest")
    )


@job
def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each settlement's nearest facility, with no distance limit. Ties are broken by register order."""
    return load_settlement_distances(spark, data_dir).drop(*UTM_COLUMNS)


@job
def nearest_three_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each settlement's three nearest facilities to show its fallback options."""
    index = inputs.facility_index(inputs.facilities(spark, data_dir), "row_no", k=3)
    neighbours = index.with_neighbours(
        _load_settlement_points(spark, data_dir)
    ).selectExpr("objectid", "posexplode(neighbours) AS (place, nearest)")
    return neighbours.selectExpr(
        "objectid", "place + 1 AS choice", *_NEAREST_FACILITY_EXPRS
    )


@job
def nearest_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each settlement's nearest facility at each care level, or null if the level has no facilities."""
    facilities = to_utm(inputs.facilities(spark, data_dir)).selectExpr(
        "row_no", *UTM_COLUMNS, f"{care_level_sql()} AS level"
    )
    index = SiteIndex(facilities.filter("level > 0"), ["row_no"], layer="level")
    settlement_levels = _load_settlement_points(spark, data_dir).selectExpr(
        "*", f"explode(sequence(1, {len(CARE_LEVELS)})) AS level"
    )
    category_expr = f"elt(level, {', '.join(map(repr, CARE_LEVELS))}) AS categoria"
    return index.with_nearest(settlement_levels).selectExpr(
        "objectid", category_expr, *_NEAREST_FACILITY_EXPRS
    )


@job
def nearest_reporting_facility(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Find the nearest facility with emergency visits in `year`, and how much farther it is than the nearest overall."""
    facilities = inputs.facilities(spark, data_dir)
    visits = (
        inputs.activity(spark, data_dir, year)
        .groupBy("codigo_unico")
        .agg(expr("sum(visits) AS visits"))
    )
    active_codes = visits.filter("visits > 0").select("codigo_unico")
    reporting_index, registered_index = run_concurrently(
        spark,
        lambda: inputs.facility_index(
            lookup_join(facilities, active_codes, ["codigo_unico"], "left_semi"),
            "row_no",
        ),
        lambda: inputs.facility_index(facilities),
    )
    distances = reporting_index.with_nearest(
        registered_index.with_nearest(
            _load_settlement_points(spark, data_dir), "any_facility"
        )
    )
    return distances.selectExpr(
        "objectid",
        *_NEAREST_FACILITY_EXPRS,
        "(nearest.distance - any_facility.distance) / 1000 AS extra_km",
    )


@job
def nearest_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance (no projection distortion) and the planar distance to the nearest facility."""
    facilities = inputs.facilities(spark, data_dir)
    planar_index, spherical_index = run_concurrently(
        spark,
        lambda: inputs.facility_index(facilities),
        lambda: SiteIndex(
            to_unit_sphere(facilities).select(*UNIT_VECTOR_COLUMNS),
            coordinates=UNIT_VECTOR_COLUMNS,
        ),
    )
    valid_settlements = inputs.settlements(spark, data_dir).filter(
        "abs(longitud) <= 180 AND abs(latitud) <= 90"
    )
    points = to_unit_sphere(to_utm(valid_settlements)).select(
        "objectid", *UTM_COLUMNS, *UNIT_VECTOR_COLUMNS
    )
    distances = spherical_index.with_nearest(
        planar_index.with_nearest(points, "planar"), "chord"
    )
    return distances.select(
        "objectid",
        great_circle_km("chord.distance").alias("sphere_km"),
        expr("planar.distance / 1000 AS planar_km"),
    )


@job
def approx_nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each settlement's approximate nearest facility, at most 100 metres farther than the exact one.

    Only one facility is indexed per 70 m grid cell. The index size therefore scales with the built-up area
    rather than the facility count, so it can be broadcast for much larger registers.
    """
    cell_exprs = [
        expr(f"floor({axis} / {_THINNING_CELL_SIZE_M}) AS square_{axis}")
        for axis in UTM_COLUMNS
    ]
    first_row_exprs = [
        expr(f"min_by({name}, row_no) AS {name}") for name in ("row_no", *UTM_COLUMNS)
    ]
    thinned = (
        to_utm(inputs.facilities(spark, data_dir))
        .groupBy(*cell_exprs)
        .agg(*first_row_exprs)
    )
    return (
        SiteIndex(thinned, ["row_no"])
        .with_nearest(_load_settlement_points(spark, data_dir))
        .selectExpr("objectid", *_NEAREST_FACILITY_EXPRS)
    )
