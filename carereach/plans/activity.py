"""Time series jobs over the activity reports: monthly series, gaps, outliers, trends and rollups by area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    isnull,
    lit,
    sequence,
    when,
)

from carereach.functions.text import (
    CODE_WIDTH,
    PROVINCE_WIDTH,
    REGION_WIDTH,
    explode_area_levels,
    district_code,
    is_digits,
)
from carereach.jobs import job
from carereach.operators.cleaning import clean_activity
from carereach.operators.lookup import lookup_join
from carereach.operators.monthly import (
    REPORT_KEY_COLUMNS,
    HAS_FACILITY_MONTH,
    aggregate_facility_months,
    aggregate_monthly_visits,
    with_month_start,
    with_series_median,
)
from carereach.operators.scoring import SCORED_YEAR, over, visit_totals
from carereach.plans import inputs
from carereach.runtime import checkpoint_with_stats
from carereach.sources import filesystem
from carereach.sources.outputs import Outputs
from carereach.sources.tables import read_table

# Sketches of 2^14 registers take at most 16 KiB and have a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14
_INITIAL_LOAD_MARKER = "activity_by_year/_FIRST_LOAD"

# SQL predicates for breaking down visits by patient group, keyed by output column.
_PATIENT_GROUP_FILTERS = {
    "visits_female": "trim(sexo) IN ('F', 'f')",
    "visits_male": "trim(sexo) IN ('M', 'm')",
    "visits_child": "trim(edad) = '00-11'",
    "visits_older": "trim(edad) = '60'",
}


@job
def facility_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and patients by facility and month. Late reports count towards the month they cover."""
    return aggregate_facility_months(inputs.activity(spark, data_dir))


@job
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each facility's monthly series and estimate the missing visits from the adjacent months."""
    facility_window = "OVER (PARTITION BY codigo_unico ORDER BY month_start)"
    intervals = aggregate_monthly_visits(inputs.activity(spark, data_dir)).selectExpr(
        "codigo_unico",
        f"add_months(lag(month_start) {facility_window}, 1) AS gap_start",
        "add_months(month_start, -1) AS gap_end",
        f"int(months_between(month_start, lag(month_start) {facility_window})) - 1 AS n_months",
        f"(visits + lag(visits) {facility_window}) / 2 AS usual",
    )
    return (
        intervals.filter("n_months > 0")
        .selectExpr("*", "n_months * usual AS estimated_visits")
        .drop("usual")
    )


@job
def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly reporting delay per region and overall ('all'), to help decide when a month can be scored.

    Delays are whole weeks from the end of the month in UTC. Each row has the cumulative facilities and visits
    reported within that delay, and their shares of the month's totals to date.
    """
    reports = (
        with_month_start(inputs.activity(spark, data_dir))
        .filter(HAS_FACILITY_MONTH)
        .dropna(subset="reported_at")
    )
    delay_seconds = (
        "unix_seconds(reported_at) - 86400L * unix_date(add_months(month_start, 1))"
    )
    region = when(
        is_digits("ubigeo", CODE_WIDTH), expr(f"left(ubigeo, {REGION_WIDTH})")
    )
    delays = reports.select(
        "codigo_unico",
        "month_start",
        "visits",
        expr(f"int(greatest({delay_seconds}, 0) DIV (7 * 86400)) AS delay_weeks"),
        region.alias("region"),
    )
    by_delay = delays.groupBy("codigo_unico", "month_start", "region", "delay_weeks")
    visits_by_delay = by_delay.agg(F.sum("visits").alias("visits"))
    # A facility may report under several regions; the earliest counts for 'all'. Both windows share one sort.
    base_window = "PARTITION BY codigo_unico, month_start ORDER BY region RANGE"
    region_window = f"{base_window} CURRENT ROW"
    overall_window = (
        f"{base_window} BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    flagged = visits_by_delay.selectExpr(
        "*",
        f"delay_weeks = min(delay_weeks) OVER ({region_window}) AS is_new",
        f"region <=> min_by(region, delay_weeks) OVER ({overall_window}) AS in_earliest_region",
    )
    areas = flagged.selectExpr(
        "*",
        "stack(2, region, is_new, 'all', is_new AND in_earliest_region) AS (area, is_first)",
    )
    by_week = areas.filter("area IS NOT NULL").groupBy(
        "area", "month_start", "delay_weeks"
    )
    month_window = over(["area", "month_start"])
    cumulative_window = over(["area", "month_start"], "delay_weeks")
    return by_week.agg(
        expr("count_if(is_first) AS n_new"), expr("coalesce(sum(visits), 0) AS visits")
    ).selectExpr(
        "area",
        "month_start",
        "delay_weeks",
        f"sum(n_new) {cumulative_window} AS facilities_so_far",
        f"sum(visits) {cumulative_window} AS visits_so_far",
        f"sum(n_new) {cumulative_window} / sum(n_new) {month_window} AS facility_share",
        f"try_divide(sum(visits) {cumulative_window}, sum(visits) {month_window}) AS visit_share",
    )


@job
def activity_outliers(
    spark: SparkSession, data_dir: str, n_deviations: float = 5, least_months: int = 12
) -> DataFrame:
    """Flag monthly totals more than `n_deviations` median absolute deviations from the facility's median.

    A single outlier can compress the min-max scaled activity score of every other district.
    """
    monthly_visits = aggregate_monthly_visits(inputs.activity(spark, data_dir)).filter(
        "visits IS NOT NULL"
    )
    series = monthly_visits.groupBy("codigo_unico").agg(
        expr("collect_list(struct(month_start, visits)) AS months")
    )
    series_stats = with_series_median(
        series.filter(f"size(months) >= {least_months}"),
        "months.visits",
        "median_visits",
    )
    series_stats = with_series_median(
        series_stats,
        "transform(months.visits, visits -> abs(visits - median_visits))",
        "mad",
    )
    exploded = series_stats.selectExpr(
        "codigo_unico", "inline(months)", "median_visits", "mad"
    )
    outliers = exploded.filter(
        f"abs(visits - median_visits) > {n_deviations} * nullif(mad, 0)"
    )
    return outliers.selectExpr("*", "(visits - median_visits) / mad AS deviation")


@job
def correction_overcount(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Count the visits per district that the score double-counts by summing corrections with the original reports.

    A cell is a facility, month, sex and age group under one district code. Its latest report supersedes the others.
    """
    reports = with_month_start(inputs.activity(spark, data_dir, year)).filter(
        HAS_FACILITY_MONTH
    )
    cells = reports.groupBy(*REPORT_KEY_COLUMNS, "ubigeo").agg(
        expr("count(*) AS n_figures"),
        expr("coalesce(sum(visits), 0) AS added"),
        expr("coalesce(max(struct(reported_at, visits)).visits, 0) AS latest"),
    )
    by_district = cells.filter("ubigeo IS NOT NULL").groupBy("ubigeo")
    return by_district.agg(
        expr("count(*) AS n_cells"),
        expr("count_if(n_figures > 1) AS n_corrected"),
        expr("sum(latest) AS corrected_visits"),
        expr("sum(added - latest) AS overcount"),
    )


@job
def district_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled monthly visit series per district, with a rolling 12-month total and year-over-year ratio."""
    by_district = facility_monthly_activity(spark, data_dir).groupBy(
        "ubigeo", "month_start"
    )
    totals = checkpoint_with_stats(
        by_district.agg(expr("count(*) AS n_reporting"), expr("sum(visits) AS visits")),
        first=expr("string(min(month_start))"),
        last=expr("string(max(month_start))"),
    )
    date_bounds = (
        lit(totals.figures[bound]).cast("date") for bound in ("first", "last")
    )
    district_codes = (
        inputs.districts(spark, data_dir).select("ubigeo").dropna().distinct()
    )
    date_spine = district_codes.withColumn(
        "month_start", explode(sequence(*date_bounds, expr("INTERVAL 1 MONTH")))
    )
    district_window = "PARTITION BY ubigeo ORDER BY month_start"
    rolling_sum = f"sum(visits) OVER ({district_window} ROWS 11 PRECEDING)"
    filled = date_spine.join(totals.rows, ["ubigeo", "month_start"], "left").fillna(0)
    return filled.selectExpr(
        "*",
        f"IF(row_number() OVER ({district_window}) >= 12, {rolling_sum}, NULL) AS visits_12m",
        f"try_divide(visits, lag(visits, 12) OVER ({district_window})) AS year_ratio",
    )


@job
def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly visits to district, province, region and country level, broken down by sex and age."""
    group_sums = [
        expr(f"sum(IF({condition}, visits, NULL)) AS {name}")
        for name, condition in _PATIENT_GROUP_FILTERS.items()
    ]
    reports = inputs.activity(spark, data_dir).filter(is_digits("ubigeo", CODE_WIDTH))
    facility_totals = reports.groupBy("file_year", "ubigeo", "codigo_unico").agg(
        expr("sum(visits) AS visits"), *group_sums
    )
    by_area = facility_totals.select(
        "*", explode_area_levels("district", "province", "region")
    ).groupBy("file_year", "level", "area")
    area_sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("visits", *_PATIENT_GROUP_FILTERS)
    )
    return by_area.agg(expr("count(DISTINCT codigo_unico) AS n_facilities"), *area_sums)


@job
def approx_reporting_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of reporting facilities per area and year from stored HyperLogLog sketches.

    One sketch is stored per province and year, and these are merged for larger areas and for all-years totals
    (null `file_year`). Duplicates do not affect a sketch, so only three columns are read.
    """
    raw = read_table(spark, data_dir, "emergency_activity").select(
        "file_year", "ubigeo", "codigo_unico"
    )
    facilities = raw.dropna().distinct().withColumn("ubigeo", district_code("ubigeo"))
    by_province = facilities.filter(is_digits("ubigeo", CODE_WIDTH)).groupBy(
        expr(f"left(ubigeo, {PROVINCE_WIDTH}) AS province"), "file_year"
    )
    sketches = by_province.agg(
        hll_sketch_agg("codigo_unico", _HLL_PRECISION_BITS).alias("sketch")
    )
    stored = Outputs(spark, output_dir).write_parquet(sketches, "reporting_sketches")
    periods = stored.selectExpr(
        "province AS ubigeo", "explode(array(file_year, NULL)) AS file_year", "sketch"
    )
    by_area = periods.select("*", explode_area_levels("province", "region")).groupBy(
        "level", "area", "file_year"
    )
    return by_area.agg(
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_facilities")
    )


def replace_years(clean_reports: DataFrame, path: str, load_no: int) -> None:
    """Write cleaned reports partitioned by year, overwriting only the partitions present in the input."""
    output = clean_reports.selectExpr(
        "*", f"{load_no} AS load_no", "url_encode(file_year) AS year"
    )
    writer = output.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("year").parquet(path)


@job
def activity_year_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Load the reports filed before `cutoff`, then fully reload each year partition that has late-arriving reports.

    Returns the stored row and visit counts per year and district, with the load that wrote them. The initial load is
    skipped once its marker exists, since rerunning it would overwrite complete partitions with partial data.
    """
    outputs = Outputs(spark, output_dir)
    table_path = outputs.path("activity_by_year")
    is_late = col("reported_at") >= lit(cutoff).cast("timestamp")
    reports = read_table(spark, data_dir, "emergency_activity")
    if not outputs.has(_INITIAL_LOAD_MARKER):
        replace_years(
            clean_activity(reports.filter(isnull("reported_at") | ~is_late)),
            table_path,
            1,
        )
        filesystem.write_text(spark, outputs.path(_INITIAL_LOAD_MARKER), f"{cutoff}\n")
    late_years = reports.filter(is_late).select("file_year").distinct()
    replace_years(
        clean_activity(lookup_join(reports, late_years, ["file_year"], "left_semi")),
        table_path,
        2,
    )
    stored = spark.read.schema(
        "file_year string, ubigeo string, load_no int, visits double"
    ).parquet(table_path)
    return visit_totals(stored, "file_year", "ubigeo", "load_no").drop("n_unreadable")
