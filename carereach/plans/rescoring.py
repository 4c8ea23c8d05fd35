"""Rescore districts after correcting a known bias in the inputs, and report quintile changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carereach.jobs import job
from carereach.operators import scoring
from carereach.operators.monthly import (
    REPORT_KEY_COLUMNS,
    HAS_FACILITY_MONTH,
    with_month_start,
)
from carereach.operators.scoring import SCORED_YEAR
from carereach.plans import inputs
from carereach.plans.layers import Locator
from carereach.plans.register import duplicate_facility_groups
from carereach.plans.scores import build_district_geography, load_layers, with_visits
from carereach.runtime import checkpoint, run_concurrently


def _compare_scores(
    before: DataFrame,
    after: DataFrame,
    *metric_columns: str,
    notes: tuple[str, ...] = (),
) -> DataFrame:
    """Score two versions of the district inputs, scaled independently, and compare their `metric_columns` and scores."""
    old_scores, new_scores = (
        scoring.with_baseline_score(scoring.with_sub_scores(df))
        for df in (before, after)
    )
    renames = {name: f"{name}_before" for name in metric_columns} | {
        "eas_baseline": "eas_before",
        "quintile": "quintile_before",
    }
    joined = new_scores.join(
        old_scores.select("fid", *renames).withColumnsRenamed(renames), "fid"
    )
    comparison_columns = [
        column
        for name, before_name in renames.items()
        for column in (before_name, name)
    ]
    change_sql = "quintile - quintile_before AS quintile_change"
    return joined.selectExpr(
        "fid", "ubigeo", "district_name", *notes, *comparison_columns, change_sql
    )


def _aggregate_corrected_totals(reports: DataFrame) -> DataFrame:
    """Return per district code the raw visit total (`added`), the corrected total and the superseded report count."""
    key_stats = with_month_start(reports).groupBy(*REPORT_KEY_COLUMNS, "ubigeo")
    key_stats = checkpoint(
        key_stats.agg(
            expr("count(*) AS n_rows"),
            expr("sum(visits) AS added"),
            expr("max(struct(reported_at, visits, ubigeo)) AS latest"),
        )
    )
    latest_reports = (
        key_stats.filter(HAS_FACILITY_MONTH)
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(F.max("latest").alias("latest"))
    )
    # Count every row of a report key as superseded, then add an offsetting row for the key's latest report.
    contributions = key_stats.selectExpr(
        "ubigeo",
        "added",
        f"IF({HAS_FACILITY_MONTH}, 0, added) AS holds",
        f"IF({HAS_FACILITY_MONTH}, n_rows, 0) AS n",
    ).union(latest_reports.selectExpr("latest.ubigeo", "0", "latest.visits", "-1"))
    return contributions.groupBy("ubigeo").agg(
        F.sum("added").alias("added"),
        F.sum("holds").alias("total_emergency"),
        F.sum("n").alias("n_superseded"),
    )


@job
def scores_with_corrections(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Rescore districts using only the latest report per report key, and report quintile changes.

    The key is facility, month, sex and age group. The latest report is attributed to its own district code.
    Reports without a facility or a valid month can't be identified as corrections, so all of them are kept.
    """
    totals, geography = run_concurrently(
        spark,
        lambda: checkpoint(
            _aggregate_corrected_totals(inputs.activity(spark, data_dir, year))
        ),
        lambda: checkpoint(build_district_geography(*load_layers(spark, data_dir))),
    )
    before = with_visits(
        geography, totals.selectExpr("ubigeo", "added AS total_emergency")
    )
    after = scoring.join_area_stats(
        with_visits(geography, totals), totals.select("ubigeo", "n_superseded")
    )
    return _compare_scores(
        before,
        after.fillna({"n_superseded": 0}),
        "total_emergency",
        notes=("n_superseded",),
    )


@job
def scores_without_duplicates(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Rescore districts after deduplicating the facility register, and report quintile changes.

    Facility counts and distances use the first row of each duplicate group. Visit totals are unchanged.
    """
    duplicate_groups, locator, totals, settlements = run_concurrently(
        spark,
        lambda: duplicate_facility_groups(spark, data_dir),
        lambda: Locator.load(spark, data_dir),
        lambda: checkpoint(
            scoring.visit_totals(inputs.activity(spark, data_dir, year), "ubigeo")
        ),
        lambda: checkpoint(inputs.load_settlement_points(spark, data_dir)),
    )
    deduplicated = inputs.facilities(spark, data_dir).join(
        duplicate_groups.filter("row_no = group_row_no"), "row_no", "left_semi"
    )
    districts = inputs.districts(spark, data_dir)
    before, after = (
        with_visits(
            build_district_geography(
                districts, variant.settlements(settlements), variant.facilities()
            ),
            totals,
        )
        for variant in (locator, locator.with_facilities(deduplicated))
    )
    return _compare_scores(before, after, "n_facilities", "mean_dist_km")
