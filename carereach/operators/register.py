"""The facility register as a keyed table: one row per facility code, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carereach.functions.text import count_value
from carereach.operators.cleaning import in_country_bbox, parse_facilities
from carereach.operators.dedupe import top_n_per_key
from carereach.runtime import checkpoint_with_stats
from carereach.sources.versioned import KeyedTable

# Care levels, from lowest to highest.
CARE_LEVELS = ("POSTA", "CENTRO", "POLICLÍNICO", "HOSPITAL", "INSTITUTO")

FACILITY_COLUMNS = ("nombre", "categoria", "ubigeo", "longitud", "latitud", "beds")
IS_VALID_UPDATE = "codigo_unico IS NOT NULL AND changed_at IS NOT NULL"

_STORED_SCHEMA = """
    codigo_unico bigint, nombre string, categoria string, ubigeo string, longitud double, latitud double,
    beds double, update_id bigint, changed_at timestamp, closed boolean"""


def care_level_sql() -> str:
    """Return SQL for the 1-based index of a facility's `categoria` in `CARE_LEVELS`; 0 if it is not listed."""
    return f"coalesce(array_position(array({', '.join(map(repr, CARE_LEVELS))}), upper(trim(categoria))), 0)"


def with_facility_columns(df: DataFrame) -> DataFrame:
    """Add the `FACILITY_COLUMNS`. Coordinates outside the country's bounding box are set to null."""
    validated_coords = {
        name: expr(f"IF({in_country_bbox()}, {name}, NULL)")
        for name in ("longitud", "latitud")
    }
    return parse_facilities(df).withColumns(
        {**validated_coords, "beds": count_value("camas")}
    )


def deduplicate_register(register: DataFrame) -> DataFrame:
    """Keep the first raw row for each facility code, with all fields from that row and the code's count in `n_rows`."""
    grouped = register.filter("codigo_unico IS NOT NULL").groupBy("codigo_unico")
    first_rows_df = grouped.agg(
        expr(
            "min_by(struct(row_no, nombre, categoria, ubigeo, norte, este, camas), row_no) AS first"
        ),
        expr("count(*) AS n_rows"),
    )
    return with_facility_columns(
        first_rows_df.select("codigo_unico", "first.*", "n_rows")
    ).select("codigo_unico", "row_no", *FACILITY_COLUMNS, "n_rows")


class RegisterTable:
    """The persisted facility register.

    A closed facility is kept as a tombstone with its closing timestamp. Merges are therefore idempotent and
    independent of batching and order, and a stale update never reopens a facility.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ["codigo_unico"])

    def start(self, register: DataFrame) -> None:
        """Write the deduplicated raw register as version 0. No-op if already initialized."""
        default_exprs = [
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS changed_at",
            "false AS closed",
        ]
        self.table.replace(
            deduplicate_register(register).selectExpr("*", *default_exprs), 0
        )

    def changes(self, updates: DataFrame, version: int) -> DataFrame:
        """Return the rows to upsert into the snapshot before `version`, with `was_open` and `old_ubigeo`."""
        latest_df = top_n_per_key(
            updates.filter(IS_VALID_UPDATE),
            ["codigo_unico"],
            ["changed_at DESC", "update_id DESC"],
        )
        stored_df = self.table.read(version).selectExpr(
            "codigo_unico",
            "struct(changed_at, update_id) AS stamp",
            "NOT closed AS was_open",
            "ubigeo AS old_ubigeo",
        )
        joined_df = with_facility_columns(latest_df).join(
            stored_df, "codigo_unico", "left"
        )
        return joined_df.filter(
            "stamp IS NULL OR struct(changed_at, update_id) > stamp"
        ).fillna({"was_open": False})

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates as one new version. No version is written if nothing changes."""
        version = self.table.next_version()
        changes = checkpoint_with_stats(self.changes(updates, version))
        if changes.size:
            self.table.upsert(changes.rows, version)

    def facilities(self, before: int | None = None) -> DataFrame:
        """Return the open facilities, each with the `update_id` that last changed it."""
        return (
            self.table.read(before)
            .filter("NOT closed")
            .select("codigo_unico", *FACILITY_COLUMNS, "update_id")
        )
