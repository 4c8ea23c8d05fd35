"""Loaders for the cleaned input tables, and builders for the two spatial indexes used by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from carereach.functions.projection import is_projectable, to_utm
from carereach.operators.cleaning import (
    clean_activity,
    tidy_districts,
    tidy_facilities,
    tidy_settlements,
)
from carereach.operators.covering import PolygonIndex
from carereach.operators.nearest import SiteIndex
from carereach.sources.tables import read_table

DISTRICT_CELL_DEGREES = 2.0**-4
HAS_POSITION = "longitud IS NOT NULL AND latitud IS NOT NULL"
# A settlement is remote if its nearest facility is farther away than this.
REMOTE_THRESHOLD_KM = 20


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned district boundary layer."""
    return tidy_districts(read_table(spark, data_dir, "districts"))


def settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned settlements and add `people`, the population clamped to a minimum of 0."""
    cleaned = tidy_settlements(read_table(spark, data_dir, "settlements"))
    return cleaned.selectExpr("*", "bigint(greatest(poblacion, 0)) AS people")


def load_settlement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the settlement columns needed for spatial joins, including `ubigeo` if the layer has it."""
    cleaned = settlements(spark, data_dir)
    return cleaned.select(
        "objectid",
        "people",
        "longitud",
        "latitud",
        *({"ubigeo"} & set(cleaned.columns))
    )


def usable_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned settlements that can be projected, with UTM coordinates in metres."""
    return to_utm(settlements(spark, data_dir).filter(is_projectable()))


def facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned facility register."""
    return tidy_facilities(read_table(spark, data_dir, "facilities"))


def activity(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    """Load the cleaned activity reports, optionally filtered to one year."""
    reports = read_table(spark, data_dir, "emergency_activity")
    return clean_activity(
        reports if year is None else reports.filter(reports.file_year == str(year))
    )


def district_index(cleaned_districts: DataFrame) -> PolygonIndex:
    """Build a point-in-polygon index that returns the `fid` and `polygon_ubigeo` of each covering district."""
    shapes = cleaned_districts.selectExpr("fid", "ubigeo AS polygon_ubigeo", "geometry")
    return PolygonIndex(shapes, DISTRICT_CELL_DEGREES)


def facility_index(
    cleaned_facilities: DataFrame, *columns: str, k: int = 1
) -> SiteIndex:
    """Build a k-nearest-neighbour index for projected points that returns facility `columns` and distance in metres."""
    return SiteIndex(
        to_utm(cleaned_facilities.select("row_no", "ubigeo", "longitud", "latitud")),
        columns,
        k,
    )
