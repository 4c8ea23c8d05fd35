"""Spatially join settlements and facilities to districts, and compute each settlement's nearest-facility distance."""

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from carereach.functions.projection import UTM_COLUMNS, is_projectable, to_utm
from carereach.jobs import job
from carereach.operators.topology import BorderIndex
from carereach.plans import inputs
from carereach.runtime import run_concurrently, checkpoint_with_stats
from carereach.sources.outputs import Outputs


class Locator:
    """Spatial indexes over the cleaned districts and facilities, built once and reused across point lookups."""

    def __init__(
        self, districts: DataFrame, facilities: DataFrame, *facility_columns: str
    ):
        self.district_index, self.facility_index = run_concurrently(
            districts.sparkSession,
            lambda: inputs.district_index(districts),
            lambda: inputs.facility_index(facilities, *facility_columns),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, *facility_columns: str
    ) -> "Locator":
        """Build a locator from the districts and facilities in `data_dir`."""
        return cls(
            inputs.districts(spark, data_dir),
            inputs.facilities(spark, data_dir),
            *facility_columns,
        )

    def with_facilities(self, facilities: DataFrame) -> "Locator":
        """Return a copy that indexes the given facilities and reuses the existing district index."""
        locator = copy.copy(self)
        locator.facility_index = inputs.facility_index(facilities)
        return locator

    def settlements(self, settlements: DataFrame) -> DataFrame:
        """Return one row per settlement and covering district, with `fid`, `ubigeo` and `dist_nearest_km`.

        Settlements without coordinates are dropped. A settlement on a boundary matches the districts on both
        sides, and an unmatched one appears once with a null `fid`. If the settlement layer has its own `ubigeo`
        column, it takes precedence over the polygon's.
        """
        with_distance = self.facility_index.with_nearest(
            to_utm(settlements.filter(inputs.HAS_POSITION))
        )
        with_distance = with_distance.selectExpr(
            "*", "nearest.distance / 1000 AS dist_nearest_km"
        ).drop("nearest", *UTM_COLUMNS)
        located = self.district_index.locate(with_distance)
        return (
            located
            if "ubigeo" in settlements.columns
            else located.withColumnRenamed("polygon_ubigeo", "ubigeo")
        )

    def facilities(self) -> DataFrame:
        """Return one row per indexed facility and covering district, or one row with a null `fid` if unmatched."""
        return self.district_index.locate(self.facility_index.sites)


def load_located_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the settlements in `data_dir` with `people`, their covering districts and `dist_nearest_km`."""
    return Locator.load(spark, data_dir).settlements(
        inputs.load_settlement_points(spark, data_dir)
    )


def write_layers(
    districts: DataFrame,
    settlements: DataFrame,
    facilities: DataFrame,
    outputs: Outputs,
) -> list[DataFrame]:
    """Join the cleaned settlements and facilities to districts, write both as CSV, and return them in that order."""

    def write_layer(located: DataFrame, name: str) -> DataFrame:
        checkpointed = checkpoint_with_stats(
            located.drop("geometry"),
            joined=count("fid"),
            unmatched=expr("count_if(fid IS NULL)"),
        )
        outputs.write_csv(checkpointed.rows, f"processed/{name}")
        outputs.report(name, checkpointed.figures)
        return checkpointed.rows

    locator = Locator(districts, facilities)
    return run_concurrently(
        outputs.spark,
        lambda: write_layer(locator.settlements(settlements), "settlements_located"),
        lambda: write_layer(
            locator.district_index.locate(facilities), "facilities_located"
        ),
    )


@job
def geo_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign settlements and facilities to districts, compute nearest-facility distances, and write both layers."""
    cleaned_layers = (
        load(spark, data_dir)
        for load in (inputs.districts, inputs.settlements, inputs.facilities)
    )
    settlements, _ = write_layers(*cleaned_layers, Outputs(spark, output_dir))
    return settlements.select("objectid", "fid", "ubigeo", "dist_nearest_km")


@job
def project_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project settlements to UTM zone 18S, the coordinate system used for planar distances."""
    return inputs.usable_settlements(spark, data_dir).select("objectid", *UTM_COLUMNS)


@job
def facility_district_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each facility to its covering districts, returning both its own `ubigeo` and the polygon's."""
    facilities = inputs.facilities(spark, data_dir).select(
        "row_no", "ubigeo", "longitud", "latitud"
    )
    located = inputs.district_index(inputs.districts(spark, data_dir)).locate(
        facilities
    )
    return located.select("row_no", "fid", "ubigeo", "polygon_ubigeo")


@job
def snap_unmatched_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap settlements outside all districts (e.g. offshore or in a lake) to the nearest district with a `ubigeo`."""
    districts = inputs.districts(spark, data_dir).select("fid", "ubigeo", "geometry")
    district_index, border_index = run_concurrently(
        spark,
        lambda: inputs.district_index(districts),
        lambda: BorderIndex(districts.filter("ubigeo IS NOT NULL")),
    )
    settlements = (
        inputs.settlements(spark, data_dir)
        .filter(is_projectable())
        .select("objectid", "longitud", "latitud")
    )
    return border_index.with_nearest(
        to_utm(district_index.uncovered(settlements))
    ).select("objectid", "fid", "ubigeo", "border_km")
