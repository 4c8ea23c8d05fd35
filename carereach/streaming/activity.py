"""Streaming jobs that update totals, corrections, reporting spells and scores from activity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from carereach.jobs import job
from carereach.operators import scoring
from carereach.operators.cleaning import parse_activity
from carereach.operators.dedupe import FINGERPRINT_COLUMNS, fingerprint, top_n_per_key
from carereach.operators.monthly import (
    REPORT_KEY_COLUMNS,
    HAS_FACILITY_MONTH,
    with_month_start,
)
from carereach.plans import scores
from carereach.runtime import checkpoint, run_concurrently
from carereach.sources.outputs import Outputs
from carereach.sources.tables import SCHEMAS
from carereach.sources.versioned import AppendTable, KeyedTable
from carereach.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    read_table_stream,
)

INACTIVITY_DAYS = 90
_DAY_MICROS = 24 * 60 * 60 * 1_000_000
_INACTIVITY_MICROS = INACTIVITY_DAYS * _DAY_MICROS
_LATEST_FIRST = ("reported_at DESC NULLS LAST", "visits DESC NULLS LAST")


def _parse_distinct_reports(reports_df: DataFrame, *select_exprs: str) -> DataFrame:
    """Parse reports, select `select_exprs` and deduplicate on the fingerprint of the raw row."""
    parsed_df = parse_activity(reports_df.select("*", *fingerprint(reports_df.columns)))
    return deduplicate_stream(
        parsed_df.selectExpr(*FINGERPRINT_COLUMNS, *select_exprs), FINGERPRINT_COLUMNS
    )


@job
def stream_district_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count deduplicated reports and sum their visits per district and week. Weeks start on Monday 00:00 UTC."""
    outputs = Outputs(spark, output_dir)
    key_columns = ["week_start", "ubigeo"]
    schema = "week_start date, ubigeo string, n_rows bigint, visits double"
    weekly_table = KeyedTable(
        spark, outputs.path("weekly_activity"), schema, key_columns
    )
    reports_df = read_table_stream(
        spark, data_dir, "emergency_activity", files_per_batch
    ).filter("reported_at IS NOT NULL")
    # Compute the offset from the Unix epoch (a Thursday) so it is independent of the session time zone.
    week_offset = (
        f"pmod(unix_micros(reported_at) + {3 * _DAY_MICROS}, {7 * _DAY_MICROS})"
    )
    week_start = f"date_from_unix_date(int((unix_micros(reported_at) - {week_offset}) DIV {_DAY_MICROS})) AS week_start"
    grouped = _parse_distinct_reports(
        reports_df, week_start, "ubigeo", "visits"
    ).groupBy(*key_columns)
    totals_df = grouped.agg(
        expr("count(*) AS n_rows"), expr("coalesce(sum(visits), 0) AS visits")
    )
    run_stream(totals_df, weekly_table.upsert, outputs, "weekly_activity")
    return weekly_table.read()


@job
def stream_score_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    year: str = scoring.SCORED_YEAR,
) -> DataFrame:
    """Recompute and publish all district scores after each micro-batch, since one district's visits rescale the rest."""
    outputs = Outputs(spark, output_dir)
    totals_table = KeyedTable(
        spark,
        outputs.path("visit_totals"),
        "ubigeo string, total_emergency double",
        ["ubigeo"],
    )
    scores_table = KeyedTable(
        spark, outputs.path("published_scores"), scoring.metrics_schema(), ["fid"]
    )
    geography_df = checkpoint(
        scores.build_district_geography(*scores.load_layers(spark, data_dir))
    )

    def compute_scores(before: int | None = None) -> DataFrame:
        return scoring.score_districts(
            scores.with_visits(geography_df, totals_table.read(before))
        )

    def refresh_scores(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.accumulate(batch_df, batch_id)
        scores_table.replace(compute_scores(batch_id + 1), batch_id)

    reports_df = read_table_stream(
        spark, data_dir, "emergency_activity", files_per_batch
    )
    visits_df = _parse_distinct_reports(
        reports_df.filter(col("file_year") == str(year)),
        "ubigeo",
        "visits AS total_emergency",
    )
    run_stream(visits_df, refresh_scores, outputs, "scores")
    latest_df = scores_table.read() if scores_table.next_version() else compute_scores()
    score_columns = [
        f"{metric}_{weighting}"
        for metric in ("eas", "quintile")
        for weighting in scoring.WEIGHTINGS
    ]
    return latest_df.select("fid", "ubigeo", "total_emergency", "as_", *score_columns)


@job
def stream_report_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest report per facility, month, sex and age group, so corrections are not double-counted.

    Reports without a facility or a valid month are quarantined.
    """
    outputs = Outputs(spark, output_dir)
    schema = "codigo_unico bigint, month_start date, sexo string, edad string, reported_at timestamp, visits double"
    reports_table = KeyedTable(
        spark,
        outputs.path("reported_cells"),
        schema,
        REPORT_KEY_COLUMNS,
        prefer=_LATEST_FIRST,
    )
    quarantine_table = AppendTable(
        spark, outputs.path("quarantine/reports"), SCHEMAS["emergency_activity"]
    )

    def upsert_reports(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_month_start(
            parse_activity(batch_df.selectExpr("*", "struct(*) AS raw"))
        )
        valid_df = parsed_df.filter(HAS_FACILITY_MONTH).select(
            *REPORT_KEY_COLUMNS, "reported_at", "visits"
        )
        run_concurrently(
            spark,
            lambda: reports_table.upsert(
                top_n_per_key(valid_df, REPORT_KEY_COLUMNS, _LATEST_FIRST), batch_id
            ),
            lambda: quarantine_table.append(
                parsed_df.filter(f"NOT ({HAS_FACILITY_MONTH})").select("raw.*"),
                batch_id,
            ),
        )

    run_stream(
        read_table_stream(spark, data_dir, "emergency_activity", files_per_batch),
        upsert_reports,
        outputs,
        "reported_cells",
    )
    return reports_table.read()


def _merge_activity_intervals(intervals_df: DataFrame) -> DataFrame:
    """Sessionize each facility's reporting intervals, which may overlap, into a sorted `spells` array."""
    window_spec = "PARTITION BY codigo_unico ORDER BY first_at, last_at"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = intervals_df.selectExpr(
        "*", f"first_at - {previous_end} > {_INACTIVITY_MICROS} AS after_silence"
    )
    numbered_df = flagged_df.selectExpr(
        "*", f"count_if(after_silence) OVER ({window_spec}) AS spell_no"
    )
    spell_expr = """
        struct(timestamp_micros(min(first_at)) AS spell_start, timestamp_micros(max(last_at)) AS spell_end,
               sum(n_filings) AS n_filings) AS spell"""
    spells_df = numbered_df.groupBy("codigo_unico", "spell_no").agg(expr(spell_expr))
    return spells_df.groupBy("codigo_unico").agg(
        expr("sort_array(collect_list(spell)) AS spells")
    )


@job
def stream_silent_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each facility's filings into spells split by gaps of over 90 days, and flag those that have ended.

    A late filing can merge two spells. Filings in the same 90-day tumbling window always share a spell, so they
    are pre-aggregated, which limits each facility to a few rows per year regardless of how often it files.
    """
    outputs = Outputs(spark, output_dir)
    schema = "codigo_unico bigint, spells array<struct<spell_start:timestamp,spell_end:timestamp,n_filings:bigint>>"
    spells_table = KeyedTable(
        spark, outputs.path("reporting_spells"), schema, ["codigo_unico"]
    )

    def upsert_spells(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            "codigo_unico",
            expr(f"filed_at - pmod(filed_at, {_INACTIVITY_MICROS}) AS period"),
        )
        agg_exprs = (
            "min(filed_at) AS first_at",
            "max(filed_at) AS last_at",
            "count(*) AS n_filings",
        )
        new_intervals_df = checkpoint(grouped.agg(*map(expr, agg_exprs)).drop("period"))
        affected_df = (
            spells_table.read(batch_id)
            .join(new_intervals_df, "codigo_unico", "left_semi")
            .selectExpr("*", "inline(spells)")
        )
        existing_intervals_df = affected_df.selectExpr(
            "codigo_unico",
            "unix_micros(spell_start) AS first_at",
            "unix_micros(spell_end) AS last_at",
            "n_filings",
        )
        spells_table.upsert(
            _merge_activity_intervals(
                existing_intervals_df.unionByName(new_intervals_df)
            ),
            batch_id,
        )

    reports_df = read_table_stream(
        spark, data_dir, "emergency_activity", files_per_batch
    )
    filings_df = reports_df.selectExpr(
        "codigo_unico", "unix_micros(reported_at) AS filed_at"
    ).dropna()
    run_stream(
        deduplicate_stream(filings_df, filings_df.columns),
        upsert_spells,
        outputs,
        "reporting_spells",
    )
    spells_df = spells_table.read().selectExpr("codigo_unico", "inline(spells)")
    max_event_time = spells_df.selectExpr("max(unix_micros(spell_end))").scalar()
    return spells_df.withColumn(
        "fell_silent", max_event_time - unix_micros("spell_end") > _INACTIVITY_MICROS
    )
