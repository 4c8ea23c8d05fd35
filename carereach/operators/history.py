"""Facility history as an incrementally updated SCD Type 2 table: every version with its validity period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from carereach.operators.dedupe import top_n_per_key
from carereach.operators.lookup import lookup_join
from carereach.operators.register import (
    FACILITY_COLUMNS,
    IS_VALID_UPDATE,
    with_facility_columns,
    deduplicate_register,
)
from carereach.runtime import checkpoint
from carereach.sources.versioned import KeyedTable

_KEY_COLUMNS = ("codigo_unico", "valid_from")
_EVENT_COLUMNS = (*_KEY_COLUMNS, "update_id", "closed", *FACILITY_COLUMNS)
_SCHEMA = """
    codigo_unico bigint, version_no int, valid_from timestamp, valid_to timestamp, update_id bigint, nombre string,
    categoria string, ubigeo string, longitud double, latitud double, beds double, closed boolean"""


def _with_validity_periods(events: DataFrame) -> DataFrame:
    """Add `version_no` and `valid_to`. Events are windowed per day to limit skew from frequently updated facilities."""
    events_with_day = checkpoint(
        events.selectExpr(
            "*", "coalesce(unix_seconds(valid_from) DIV 86400, -1L << 40) AS day"
        )
    )
    daily_stats = events_with_day.groupBy("codigo_unico", "day").agg(
        expr("count_if(NOT closed) AS n_versions"),
        expr("min(valid_from) AS first_event"),
    )
    facility_window = "OVER (PARTITION BY codigo_unico ORDER BY day)"
    daily_offsets = daily_stats.selectExpr(
        "*",
        f"sum(n_versions) {facility_window} - n_versions AS earlier",
        f"lead(first_event) {facility_window} AS next",
    )
    day_window = "OVER (PARTITION BY codigo_unico, day ORDER BY valid_from)"
    return events_with_day.join(daily_offsets, ["codigo_unico", "day"]).selectExpr(
        *_EVENT_COLUMNS,
        f"int(earlier + count_if(NOT closed) {day_window}) AS version_no",
        f"coalesce(lead(valid_from) {day_window}, next) AS valid_to",
    )


class RegisterHistory:
    """The persisted history. Closures are stored as tombstones, so late-arriving updates merge correctly in any batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEY_COLUMNS)

    def start(self, register: DataFrame) -> None:
        """Load the deduplicated raw register as initial versions with a null `valid_from`, unless already loaded."""
        null_columns = [
            "timestamp(NULL) AS valid_from",
            "timestamp(NULL) AS valid_to",
            "bigint(NULL) AS update_id",
        ]
        self._table.replace(
            deduplicate_register(register).selectExpr(
                "*", *null_columns, "1 AS version_no", "false AS closed"
            ),
            0,
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates, rewriting only the affected facilities. The highest `update_id` wins timestamp ties."""
        valid_updates = with_facility_columns(
            updates.filter(IS_VALID_UPDATE)
        ).withColumnRenamed("changed_at", "valid_from")
        existing = lookup_join(
            self._table.read(),
            valid_updates.select("codigo_unico").distinct(),
            ["codigo_unico"],
            "left_semi",
        )
        events = top_n_per_key(
            existing.select(*_EVENT_COLUMNS).union(
                valid_updates.select(*_EVENT_COLUMNS)
            ),
            _KEY_COLUMNS,
            ["update_id DESC"],
        )
        self._table.upsert(_with_validity_periods(events), self._table.next_version())

    def versions(self) -> DataFrame:
        """Return one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive). Null is unbounded."""
        return self._table.read().filter("NOT closed").drop("closed")

    def as_of(self, timestamp: datetime | str) -> DataFrame:
        """Return a point-in-time snapshot: the version in effect for each facility open at `timestamp`."""
        as_of_ts = lit(timestamp).cast("timestamp")
        has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
        return self.versions().filter(
            has_started & (isnull("valid_to") | (col("valid_to") > as_of_ts))
        )
