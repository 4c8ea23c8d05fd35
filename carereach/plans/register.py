"""Facility register jobs: audits, duplicate detection, and incremental updates of the register and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carereach.functions.projection import UTM_COLUMNS, to_utm
from carereach.functions.text import folded_name
from carereach.jobs import job
from carereach.operators.cleaning import deduplicate_facilities, in_country_bbox
from carereach.operators.components import with_component_aggregates
from carereach.operators.history import RegisterHistory
from carereach.operators.lookup import lookup_join
from carereach.operators.nearest_table import NearestFacilityTable
from carereach.operators.proximity import build_proximity_graph
from carereach.operators.register import (
    IS_VALID_UPDATE,
    RegisterTable,
    deduplicate_register,
)
from carereach.operators.scoring import SCORED_YEAR, visit_totals
from carereach.plans import inputs
from carereach.runtime import checkpoint, run_concurrently
from carereach.sources.outputs import Outputs
from carereach.sources.tables import read_table

# Common coordinate entry errors, in the order they are tried, mapped to the corrected (longitude, latitude) SQL.
_COORDINATE_FIXES = {
    "swapped": ("latitud", "longitud"),
    "unsigned": ("0 - abs(longitud)", "0 - abs(latitud)"),
}


@job
def first_row_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register by facility code, keeping the first row, as a lookup table for other jobs."""
    return deduplicate_register(read_table(spark, data_dir, "facilities"))


def _repair_coordinates(register: DataFrame) -> DataFrame:
    """Classify coordinate errors in a `fault` column, fix the recoverable ones and set the rest to null."""
    fault_cases = " ".join(
        f"WHEN {in_country_bbox(*fix)} THEN '{fault}'"
        for fault, fix in _COORDINATE_FIXES.items()
    )
    fault_sql = f"""
        CASE WHEN NOT ({inputs.HAS_POSITION}) THEN 'missing' WHEN {in_country_bbox()} THEN NULL
             {fault_cases} ELSE 'outside' END AS fault"""
    coordinate_exprs = []
    for axis, column in enumerate(("longitud", "latitud")):
        fix_cases = " ".join(
            f"WHEN fault = '{fault}' THEN {fix[axis]}"
            for fault, fix in _COORDINATE_FIXES.items()
        )
        coordinate_exprs.append(
            f"CASE WHEN fault IS NULL THEN {column} {fix_cases} END AS {column}"
        )
    return register.selectExpr("*", fault_sql).selectExpr(
        "row_no", "ubigeo", "fault", *coordinate_exprs
    )


@job
def facility_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each facility's coordinates against its declared district, repairing swapped and unsigned ones.

    `suggested_ubigeo` is the declared code if a district with that code covers the facility, and otherwise
    the lowest code among the districts that cover it.
    """
    repaired = _repair_coordinates(
        deduplicate_facilities(read_table(spark, data_dir, "facilities"))
    )
    located = inputs.district_index(inputs.districts(spark, data_dir)).locate(repaired)
    match_stats = located.groupBy(*repaired.columns).agg(
        expr("count(fid) AS n_districts"),
        expr("any(polygon_ubigeo = ubigeo) AS agrees"),
        expr("min(polygon_ubigeo) AS lowest_code"),
    )
    status_sql = """
        CASE WHEN fault IS NOT NULL THEN fault WHEN n_districts = 0 THEN 'no_polygon'
             WHEN ubigeo IS NULL THEN 'no_code' WHEN agrees THEN 'agrees' ELSE 'conflicts' END AS status"""
    suggested_code_sql = "IF(agrees, ubigeo, lowest_code) AS suggested_ubigeo"
    return match_stats.selectExpr(
        "row_no", "ubigeo", status_sql, "longitud", "latitud", suggested_code_sql
    )


@job
def activity_register_reconcile(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Reconcile a year's reports with the register, flagging unregistered, non-reporting and district-mismatched facilities."""
    register = first_row_per_facility(spark, data_dir).selectExpr(
        "codigo_unico", "ubigeo AS register_ubigeo", "row_no"
    )
    reports = inputs.activity(spark, data_dir, year).filter("codigo_unico IS NOT NULL")
    joined = visit_totals(reports, "codigo_unico", "ubigeo").join(
        register, "codigo_unico", "full"
    )
    totals = joined.groupBy("codigo_unico", "register_ubigeo", "row_no").agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        expr("coalesce(sum(total_emergency), 0) AS visits"),
        expr("sum(IF(ubigeo != register_ubigeo, n_rows, 0)) AS n_other_district"),
    )
    status_sql = """
        CASE WHEN row_no IS NULL THEN 'unregistered' WHEN n_rows = 0 THEN 'silent'
             WHEN n_other_district > 0 THEN 'district_differs' ELSE 'consistent' END AS status"""
    return totals.selectExpr("*", status_sql).drop("row_no")


@job
def duplicate_facility_groups(
    spark: SparkSession, data_dir: str, within_m: float = 200
) -> DataFrame:
    """Group duplicate register rows, which describe the same facility and inflate a district's supply.

    Two rows match if they share a code, or if they share a name (ignoring case and accents) and lie within
    `within_m` of each other. Matching is transitive: each group is a connected component.
    """
    register = to_utm(inputs.facilities(spark, data_dir))
    register = checkpoint(
        register.select(
            "row_no", "codigo_unico", folded_name("nombre").alias("name"), *UTM_COLUMNS
        )
    )

    def build_name_edges() -> DataFrame:
        row_nodes, edges = build_proximity_graph(
            register.filter("name != ''"), "row_no", within_m, by=["name"]
        )
        return edges.unionByName(row_nodes.selectExpr("row_no AS a", "node AS b"))

    def build_code_edges() -> DataFrame:
        code_groups = register.groupBy("codigo_unico").agg(
            expr("min(row_no) AS b"), expr("count(*) AS n")
        )
        return lookup_join(
            register, code_groups.filter("n > 1"), ["codigo_unico"], "inner"
        ).selectExpr("row_no AS a", "b")

    name_edges, code_edges = run_concurrently(spark, build_name_edges, build_code_edges)
    agg_exprs = expr("min(row_no) AS group_row_no"), expr("count(*) AS group_size")
    return with_component_aggregates(
        register.select("row_no"),
        "row_no",
        name_edges.unionByName(code_edges),
        *agg_exprs,
    )


def _apply_register_updates(
    target: RegisterTable | RegisterHistory, data_dir: str, outputs: Outputs
) -> None:
    updates = read_table(outputs.spark, data_dir, "facility_updates")
    run_concurrently(
        outputs.spark,
        lambda: target.start(read_table(outputs.spark, data_dir, "facilities")),
        lambda: outputs.quarantine(
            updates.filter(f"NOT ({IS_VALID_UPDATE})").distinct(), "facility_updates"
        ),
    )
    target.merge(updates)


def _build_merged_register(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> RegisterTable:
    register = RegisterTable(spark, outputs.path("register"))
    _apply_register_updates(register, data_dir, outputs)
    return register


@job
def register_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, as_of: str = ""
) -> DataFrame:
    """Maintain an SCD Type 2 history of the register, so that supply can be reproduced for any date.

    Returns all versions, or a point-in-time snapshot if `as_of` is given. Each update expires the current version
    and, unless it is a closure, inserts a new one. Updates without a code or a timestamp are quarantined.
    """
    outputs = Outputs(spark, output_dir)
    history = RegisterHistory(spark, outputs.path("register_history"))
    _apply_register_updates(history, data_dir, outputs)
    return history.as_of(as_of) if as_of else history.versions()


@job
def register_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge openings, changes and closures into the stored register, and return its open facilities.

    The latest update per facility code takes precedence. Updates without a code or a timestamp are quarantined.
    """
    return _build_merged_register(
        spark, data_dir, Outputs(spark, output_dir)
    ).facilities()


@job
def nearest_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the register updates, refresh the stored nearest-facility table, and return the changes."""
    outputs = Outputs(spark, output_dir)
    register = _build_merged_register(spark, data_dir, outputs)
    table = NearestFacilityTable(spark, outputs.path("nearest_facility"), register)
    table.start(inputs.usable_settlements(spark, data_dir))
    return table.refresh()
