"""A materialized table of each settlement's nearest facility, refreshed incrementally from the register."""

from pyspark.sql import DataFrame, SparkSession

from carereach.functions.projection import UTM_COLUMNS, to_utm
from carereach.operators.lookup import lookup_join
from carereach.operators.nearest import SiteIndex
from carereach.operators.register import RegisterTable
from carereach.runtime import checkpoint, run_concurrently
from carereach.sources.versioned import AppendTable, KeyedTable

_SITE_COLUMNS = ("codigo_unico", "longitud", "latitud")
_SCHEMA = """
    objectid bigint, easting_m double, northing_m double,
    distance double, codigo_unico bigint, longitud double, latitud double"""
_AFFECTED_SCHEMA = (
    "objectid bigint, old_code bigint, old_km double, new_code bigint, new_km double"
)


class NearestFacilityTable:
    """Stores the `distance` in metres, code and coordinates of each settlement's nearest facility.

    Version n of this table corresponds to version n of the register, so a refresh can identify unprocessed versions.
    """

    def __init__(self, spark: SparkSession, path: str, register: RegisterTable):
        self.table = KeyedTable(spark, path, _SCHEMA, ["objectid"])
        self._affected = AppendTable(spark, f"{path}/affected", _AFFECTED_SCHEMA)
        self._spark = spark
        self._register = register

    def start(self, settlements: DataFrame) -> None:
        """Initialize the table from the projected settlements and register version 0. No-op if already initialized."""
        if self.table.next_version() == 0:
            nearest_df = SiteIndex(to_utm(self._sites(1)), _SITE_COLUMNS).with_nearest(
                settlements.select("objectid", *UTM_COLUMNS)
            )
            self.table.replace(nearest_df.select("*", "nearest.*"), 0)

    def refresh(self) -> DataFrame:
        """Upsert the rows affected by register changes, and return their old and new facilities.

        The change log is written before the upsert. Repeated calls return it until the register changes again.
        """
        version = self._register.table.next_version() - 1
        if self.table.next_version() <= version:
            changed_df = checkpoint(self._changes(version))
            affected_df = changed_df.selectExpr(
                "objectid",
                "codigo_unico AS old_code",
                "distance / 1000 AS old_km",
                "nearest.codigo_unico AS new_code",
                "nearest.distance / 1000 AS new_km",
            )
            self._affected.append(affected_df, version)
            self.table.upsert(
                changed_df.select("objectid", *UTM_COLUMNS, "nearest.*"), version
            )
        return self._affected.read(since=version)

    def _changes(self, version: int) -> DataFrame:
        """Return the stored rows whose `nearest` facility differs in the given register version.

        Only settlements whose facility has closed or moved need a search of the full register. The rest
        are compared against just the few new or moved facilities.
        """
        previous_df = self._sites(self.table.next_version())
        current_df = self._sites(version + 1)
        removed_df = previous_df.subtract(current_df).selectExpr(
            "codigo_unico", "true AS gone"
        )
        stored_df, full_index, added_index = run_concurrently(
            self._spark,
            lambda: lookup_join(self.table.read(), removed_df, ["codigo_unico"]),
            lambda: SiteIndex(to_utm(current_df), _SITE_COLUMNS),
            lambda: SiteIndex(to_utm(current_df.subtract(previous_df)), _SITE_COLUMNS),
        )
        is_closer = f"nearest IS NOT NULL AND (distance IS NULL OR nearest < struct(distance, {', '.join(_SITE_COLUMNS)}))"
        closer_df = added_index.with_nearest(stored_df.filter("gone IS NULL")).filter(
            is_closer
        )
        return full_index.with_nearest(stored_df.filter("gone")).unionByName(closer_df)

    def _sites(self, before_version: int) -> DataFrame:
        return self._register.facilities(before_version).select(*_SITE_COLUMNS).dropna()
