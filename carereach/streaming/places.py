"""Streaming jobs that update district metrics from new settlements and facility register changes."""

from pyspark.sql import DataFrame, SparkSession

from carereach.jobs import job
from carereach.operators.cleaning import parse_settlements
from carereach.operators.register import RegisterTable
from carereach.plans.layers import Locator
from carereach.runtime import checkpoint, run_concurrently
from carereach.sources.outputs import Outputs
from carereach.sources.tables import read_table
from carereach.sources.versioned import AppendTable, KeyedTable
from carereach.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    read_table_stream,
)

_LOCATED_SCHEMA = """
    objectid bigint, nom_poblad string, poblacion int, longitud double, latitud double,
    fid bigint, ubigeo string, dist_nearest_km double"""


@job
def stream_geo_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Locate each new settlement once and update the settlement count and distance metrics per district."""
    outputs = Outputs(spark, output_dir)
    located_table = AppendTable(
        spark, outputs.path("settlements_located"), _LOCATED_SCHEMA
    )
    schema = "ubigeo string, n_pop_centers bigint, n_measured bigint, total_km double, max_dist_km double"
    metrics_table = KeyedTable(
        spark, outputs.path("district_distances"), schema, ["ubigeo"]
    )
    locator = Locator.load(spark, data_dir)

    def locate_settlements(batch_df: DataFrame, batch_id: int) -> None:
        located_df = checkpoint(locator.settlements(batch_df))
        metrics_df = located_df.filter("ubigeo IS NOT NULL").selectExpr(
            "ubigeo",
            "1L AS n_pop_centers",
            "bigint(dist_nearest_km IS NOT NULL) AS n_measured",
            "dist_nearest_km AS total_km",
            "dist_nearest_km AS max_dist_km",
        )
        run_concurrently(
            spark,
            lambda: located_table.append(located_df, batch_id),
            lambda: metrics_table.accumulate(metrics_df, batch_id, max_dist_km="max"),
        )

    settlements_df = parse_settlements(
        read_table_stream(spark, data_dir, "settlements", files_per_batch)
    )
    settlements_df = settlements_df.select(
        "objectid", "nom_poblad", "poblacion", "longitud", "latitud"
    )
    run_stream(
        deduplicate_stream(settlements_df, ["objectid"]),
        locate_settlements,
        outputs,
        "settlements",
    )
    return metrics_table.read().selectExpr(
        "ubigeo",
        "n_pop_centers",
        "try_divide(total_km, n_measured) AS mean_dist_km",
        "max_dist_km",
    )


@job
def stream_facility_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the facility count per district code from a stream of openings, relocations and closures.

    Gains and losses compare the current register with the initial snapshot; intermediate states are ignored.
    """
    outputs = Outputs(spark, output_dir)
    register = RegisterTable(spark, outputs.path("streamed_register"))
    schema = "ubigeo string, n_before bigint, n_after bigint, n_stayed bigint"
    counts_table = KeyedTable(
        spark, outputs.path("facility_counts"), schema, ["ubigeo"]
    )
    register.start(read_table(spark, data_dir, "facilities"))
    initial_df = register.facilities(before=1)
    counts_table.accumulate(
        initial_df.selectExpr(
            "ubigeo", "1L AS n_before", "1L AS n_after", "1L AS n_stayed"
        ),
        0,
    )
    initial_districts_df = initial_df.selectExpr(
        "codigo_unico", "true AS from_start", "ubigeo AS first_ubigeo"
    )

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes_df = checkpoint(
            register.changes(batch_df, version).join(
                initial_districts_df, "codigo_unico", "left"
            )
        )
        unpivot_expr = "stack(2, old_ubigeo, -bigint(was_open), ubigeo, bigint(NOT closed)) AS (code, step)"
        deltas_df = changes_df.selectExpr("*", unpivot_expr).selectExpr(
            "code AS ubigeo",
            "0L AS n_before",
            "step AS n_after",
            "IF(from_start AND code <=> first_ubigeo, step, 0) AS n_stayed",
        )
        run_concurrently(
            spark,
            lambda: register.table.upsert(changes_df, version),
            lambda: counts_table.accumulate(deltas_df, version),
        )

    run_stream(
        read_table_stream(spark, data_dir, "facility_updates", files_per_batch),
        apply_updates,
        outputs,
        "facility_counts",
    )
    nonzero_counts_df = counts_table.read().filter("n_before > 0 OR n_after > 0")
    return nonzero_counts_df.selectExpr(
        "ubigeo",
        "n_before",
        "n_after",
        "n_after - n_stayed AS n_gained",
        "n_before - n_stayed AS n_lost",
    )
