"""Test results against hand-calculated expected values."""

from collections import Counter
from datetime import date

import pytest
from pytest import approx

from carereach.operators import scoring
from carereach.operators.ranking import QUINTILE_LABELS, quintile_class_sql
from carereach.operators.zone_scoring import score_zones
from carereach.plans import activity, rescoring
from carereach.reports import distributions, inequality, tables
from carereach.runtime import checkpoint
from carereach.streaming.activity import stream_silent_facilities
from tests import strip
from tests.comparing import assert_same_rows
from tests.country import write_tables


def collect_column(df, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*order_by or ["fid"]).collect()]


@pytest.fixture(scope="module")
def inputs(spark):
    """Facilities, visits, settlements and mean distance per district. The null distance is imputed as the median, 2."""
    district_values = [
        (0, 0.0, 1, 3.0),
        (1, 10.0, 2, 1.0),
        (2, 40.0, 2, 0.0),
        (1, 10.0, 4, 3.0),
        (6, 40.0, 8, None),
    ]
    rows = [
        (n, strip.code(n), f"D{n}", *values)
        for n, values in enumerate(district_values, 1)
    ]
    return checkpoint(spark.createDataFrame(rows, scoring.INPUT_COLUMNS).coalesce(2))


@pytest.fixture(scope="module")
def metrics(inputs):
    return checkpoint(
        scoring.score_districts(scoring.impute_median(inputs, "mean_dist_km"))
    )


def test_rates_sub_scores_scores_and_quintiles(metrics):
    assert collect_column(metrics, "fac_per_10k") == [0, 5000, 10_000, 2500, 7500]
    assert collect_column(metrics, "inv_dist") == approx(
        [1 / 4, 1 / 2, 1, 1 / 4, 1 / 3]
    )
    assert collect_column(metrics, "as_") == [0, 0.25, 1, 0.125, 0.25]
    assert collect_column(metrics, "acs") == approx([0, 1 / 3, 1, 0, 1 / 9])
    assert collect_column(metrics, "eas_baseline") == approx(
        [0, 0.3608333, 1, 0.12375, 0.3677778]
    )
    assert collect_column(metrics, "eas_alternative") == approx(
        [0, 0.3333333, 1, 0.1, 0.2944444]
    )
    assert collect_column(metrics, "quintile_baseline") == [
        QUINTILE_LABELS[n - 1] for n in (1, 3, 5, 2, 4)
    ]


def test_scoring_without_window_functions_matches_windowed_scoring(inputs, metrics):
    assert_same_rows(score_zones(inputs).toArrow(), metrics.toArrow())


@pytest.mark.parametrize(
    ("n", "sizes"), [(1, [1]), (7, [2, 1, 1, 1, 2]), (1873, [375, 374, 375, 374, 375])]
)
def test_quintiles_split_rank_range_into_expected_sizes(spark, n, sizes):
    quintiles = (
        spark.range(1, n + 1).selectExpr(quintile_class_sql("id", str(n))).collect()
    )
    assert list(Counter(quintiles).values()) == sizes


def test_histogram_has_four_bins_with_maximum_in_last_bin(metrics):
    bins = (
        distributions.histogram(metrics)
        .where("spec = 'baseline'")
        .select("bin_low", "n_districts")
    )
    assert sorted(bins.collect()) == [(0, 2), (0.25, 2), (0.5, 0), (0.75, 1)]


def test_inequality_and_agreement_metrics(metrics):
    supply = (
        inequality.concentration_indices(metrics)
        .where("area = 'all' AND measure = 'n_facilities'")
        .first()
    )
    assert (supply.gini, supply.top_tenth_share) == approx((0.52, 0.6))
    assert inequality.weighting_agreement(metrics).select(
        "spearman", "n_same_quintile"
    ).first() == approx((0.9, 3))
    gap = (
        inequality.quintile_gaps(metrics)
        .where("spec = 'baseline' AND measure = 'mean_dist_km'")
        .first()
    )
    assert gap[2:] == (3, 0, 0, None)


def test_ranking_tables_and_headline_summary(metrics):
    assert collect_column(tables.district_ranking(metrics), "fid", "position") == [
        3,
        5,
        2,
        4,
        1,
    ]
    assert collect_column(tables.weighting_deltas(metrics), "rank_shift") == [
        0,
        1,
        0,
        0,
        -1,
    ]
    assert collect_column(
        tables.top_and_bottom_districts(metrics, 3), "fid", "side", "score_rank"
    ) == [1, 4, 2, 2, 5, 3]
    assert collect_column(tables.low_on_all_sub_scores(metrics), "fid") == [1]
    assert tables.headline(metrics).first() == approx(
        (5, 0.3704722, 0.3855085, 0.3608333, 5), abs=1e-4
    )


def test_corrections_move_districts_between_quintiles(spark, strip_data):
    result = (
        rescoring.scores_with_corrections(spark, strip_data)
        .toPandas()
        .sort_values("fid")
        .to_dict("list")
    )
    assert (result["eas_before"], result["quintile_before"]) == (
        approx(strip.EXPECTED_SCORES),
        strip.EXPECTED_QUINTILES,
    )
    assert (result["n_superseded"], result["total_emergency"]) == (
        [1, 0, 0, 0, 0],
        [100, 0, 200, 320, 160],
    )
    assert result["eas_baseline"] == approx(
        [0.33 * total for total in (0.3125, 1, 0.875, 1.5, 1)]
    )
    assert result["quintile_change"] == [-2, -1, 1, 0, 2]


def test_correction_uses_its_own_district_code_and_reports_with_invalid_key_are_kept(
    spark, tmp_path
):
    correction = strip.report(1, 0, filed=(3, 1)) | {
        "ubigeo": strip.code(2),
        "nro_total_atenciones": "S/D",
    }
    reports = [
        strip.report(1, 300),
        correction,
        strip.report(3, 5, month=13),
        strip.report(3, 6, month=13),
    ]
    data_dir = write_tables(tmp_path, **strip.TABLES | {"emergency_activity": reports})
    rows = sorted(rescoring.scores_with_corrections(spark, data_dir).collect())
    assert [row[3:6] for row in rows[:3]] == [(1, 300, 0), (0, 0, 0), (0, 11, 11)]


def test_deduplication_moves_districts_between_quintiles(spark, strip_data):
    result = (
        rescoring.scores_without_duplicates(spark, strip_data)
        .toPandas()
        .sort_values("fid")
        .to_dict("list")
    )
    assert (result["n_facilities_before"], result["n_facilities"]) == (
        [1, 5, 2, 3, 3],
        [1, 1, 2, 3, 3],
    )
    assert result["eas_baseline"] == approx(
        [0.33 * total for total in (1, 0, 1, 1.8, 1.4)]
    )
    assert result["quintile_change"] == [-1, -3, 2, 0, 2]


@pytest.fixture(scope="module")
def series(tmp_path_factory) -> str:
    """Facility 1 reports every month and ends with a spike. Facility 2 misses February and March and reports late."""
    complete_reports = [
        strip.report(1, visits, month)
        for month, visits in enumerate([10, 11, 12] * 3 + [10, 11, 100], 1)
    ]
    reports_with_gap = [
        strip.report(2, 30, 1, filed=(2, 15)),
        strip.report(2, 50, 4, filed=(6, 1)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("series"),
        emergency_activity=complete_reports + reports_with_gap,
    )


def test_detects_outlier_and_reporting_gap(spark, series):
    assert activity.activity_outliers(spark, series).collect() == [
        (1, date(2024, 12, 1), 100, 11, 1, 89)
    ]
    assert activity.reporting_gaps(spark, series).collect() == [
        (2, date(2024, 2, 1), date(2024, 3, 1), 2, 80)
    ]


def test_timeliness_counts_whole_weeks_in_utc(spark, series, configure):
    configure("spark.sql.session.timeZone", "America/Lima")
    january_df = activity.reporting_timeliness(spark, series).where(
        "area = '01' AND month(month_start) = 1"
    )
    assert sorted(row[2:] for row in january_df.collect()) == [
        (0, 1, 10, 0.5, 0.25),
        (2, 2, 40, 1, 1),
    ]


def test_timeliness_counts_facility_once_per_region_and_once_overall(spark, tmp_path):
    first = strip.report(1, 10)
    later = strip.report(1, 30, filed=(2, 15)) | {"ubigeo": "020101"}
    no_region = strip.report(2, 0, filed=(2, 8)) | {
        "ubigeo": None,
        "nro_total_atenciones": None,
    }
    invalid_reports = [
        first | {column: None} for column in ("codigo_unico", "mes", "reported_at")
    ]
    same_week = [
        no_region | {"ubigeo": "030101"},
        first | {"ubigeo": "", "nro_total_atenciones": "S/D"},
    ]
    data_dir = write_tables(
        tmp_path / "odd",
        emergency_activity=[
            first,
            first,
            later,
            no_region,
            *same_week,
            *invalid_reports,
        ],
    )
    assert sorted(
        activity.reporting_timeliness(spark, data_dir).drop("month_start").collect()
    ) == [
        ("01", 0, 1, 10, 1, 1),
        ("02", 2, 1, 30, 1, 1),
        ("03", 1, 1, 0, 1, None),
        ("all", 0, 1, 10, 0.5, 0.25),
        ("all", 1, 2, 10, 1, 0.25),
        ("all", 2, 2, 40, 1, 1),
    ]
    assert (
        activity.reporting_timeliness(
            spark, write_tables(tmp_path / "none", emergency_activity=[])
        ).collect()
        == []
    )


def test_sessions_close_after_ninety_day_gap_with_rocksdb_state_store(
    spark, series, configure
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    configure("spark.sql.streaming.stateStore.providerClass", provider)
    sessions = sorted(stream_silent_facilities(spark, series).collect())
    assert [(row.codigo_unico, row.n_filings, row.fell_silent) for row in sessions] == [
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 0),
    ]
