"""End-to-end pipeline, from the raw source files to the datasets for all charts and maps."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carereach.jobs import job
from carereach.operators import profile, scoring
from carereach.plans import cleaning, reporting, scores
from carereach.plans.ingest import as_activity, as_register, chosen_volume, report_files
from carereach.plans.layers import write_layers
from carereach.runtime import run_concurrently
from carereach.sources.delimited import (
    read_activity,
    read_register,
    list_unrecognised_files,
)
from carereach.sources.outputs import Outputs
from carereach.sources.tables import read_table


def _write_geography(
    raw: dict[str, DataFrame], outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Clean, spatially join and write the three layers. Return the cleaned districts and their geographic metrics."""
    cleaned_layers = run_concurrently(
        outputs.spark,
        partial(cleaning.store_districts, raw["districts"], outputs),
        partial(cleaning.store_settlements, raw["settlements"], outputs),
        partial(cleaning.store_facilities, raw["facilities"], outputs),
    )
    return cleaned_layers[0], scores.build_district_geography(
        cleaned_layers[0], *write_layers(*cleaned_layers, outputs)
    )


@job
def access_score_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: str = scoring.SCORED_YEAR,
    volume: str = "",
    weightings: Mapping[str, scoring.Weights] = scoring.WEIGHTINGS,
) -> DataFrame:
    """Run ingestion, cleaning, spatial joins, scoring and publishing, and return the district metrics.

    `data_dir` contains the activity and register files, optionally archived, and the settlement and district
    layers. `volume` names the visit count column and defaults to the first column whose name suggests one.
    Every output has a fixed path and is fully overwritten, so an interrupted run can safely be rerun.
    """
    outputs = Outputs(spark, output_dir)
    reports, register = run_concurrently(
        spark,
        partial(read_activity, spark, data_dir),
        partial(read_register, spark, data_dir),
    )
    volume = chosen_volume(reports, volume)
    # Profile the raw inputs during cleaning to avoid an extra scan of each.
    observed_inputs = {
        "districts": profile.observe_profile(read_table(spark, data_dir, "districts")),
        "settlements": profile.observe_profile(
            read_table(spark, data_dir, "settlements")
        ),
        "facilities": profile.observe_profile(as_register(register)),
        "activity": profile.observe_profile(as_activity(reports)),
    }
    raw = {name: df for name, (df, _) in observed_inputs.items()}
    (districts, geography), activity, *_ = run_concurrently(
        spark,
        partial(_write_geography, raw, outputs),
        partial(cleaning.store_activity, raw["activity"], outputs, volume),
        partial(report_files, reports, outputs, "activity_files"),
        partial(outputs.quarantine, register.rejected, "register_records"),
    )
    outputs.report(
        "register_files",
        {
            "loaded": register.n_loaded,
            "not_read": list_unrecognised_files(spark, data_dir),
        },
    )
    for name, (_, get_profile) in observed_inputs.items():
        outputs.report(f"{name}_raw", get_profile())
    visit_totals = scoring.visit_totals(
        activity.filter(col("file_year") == str(year)), "ubigeo"
    )
    metrics = scores.write_metrics(
        scoring.score_districts(
            scores.with_visits(geography, visit_totals), weightings
        ),
        outputs,
    )
    run_concurrently(
        spark,
        partial(reporting.publish_charts, districts, metrics, outputs),
        partial(reporting.publish_features, districts, metrics, outputs),
        partial(reporting.publish_tables, outputs),
    )
    return metrics
