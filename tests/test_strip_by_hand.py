"""Tests of reports and streams against hand-calculated values, using a row of adjacent districts."""

from datetime import date

from carereach.operators.ranking import QUINTILE_LABELS
from carereach.plans import activity, boundaries, reporting, scores
from carereach.streaming import activity as streams
from tests import strip
from tests.comparing import assert_rows
from tests.country import write_tables
from tests.valley import make_facility_record


def test_choropleth_bins_scores_into_six_classes(spark, strip_data):
    choropleth_df = reporting.choropleth_table(spark, strip_data).filter(
        "spec = 'baseline'"
    )
    expected = (1, 5 / 11, 3), (2, 5 / 11, 3), (3, 0, 1), (4, 1, 6), (5, 3 / 11, 2)
    assert_rows(choropleth_df, "fid shade colour_class", *expected)


def test_tied_districts_are_ordered_by_fid(spark, strip_data):
    matrix_df = reporting.underserved_matrix(spark, strip_data)
    expected = (
        (1, 3, 0.25, 0.5),
        (2, 5, 0.5, 0.4),
        (3, 1, 0, 1),
        (4, 2, 1, 0),
        (5, 4, 0.5, 0.8),
    )
    assert_rows(matrix_df, "score_rank fid facility_score activity_score", *expected)


def test_density_at_lowest_score(spark, strip_data):
    # The scores are 0, 1.028, 1.714, 1.714 and 3.771 bandwidths above the minimum.
    density_df = reporting.score_density(spark, strip_data).filter(
        "spec = 'baseline' AND grid_no = 0"
    )
    assert_rows(density_df, "x bandwidth density", (0.2475, 0.048134, 3.39901))


def test_hot_spots(spark, strip_data):
    # fs + as_ has a mean of 0.99 and a standard deviation of 0.18. The fractions below use hundredths.
    assert_rows(
        boundaries.score_hot_spots(spark, strip_data),
        "fid n_neighbours z_score neighbour_z pattern",
        (1, 1, 1 / 18, 1 / 18, "high-high"),
        (2, 2, 1 / 18, -11.5 / 18, "high-low"),
        (3, 2, -24 / 18, 16 / 18, "low-high"),
        (4, 2, 31 / 18, -16.5 / 18, "high-low"),
        (5, 1, -9 / 18, 31 / 18, "low-high"),
    )


def test_scores_are_normalized_and_ranked_per_year(spark, strip_data):
    yearly_scores_df = scores.scores_by_year(spark, strip_data)
    expected_2023 = [
        (fid, 0.33 * total, None) for fid, total in enumerate([0, 2, 0.25, 0.5, 0.5], 1)
    ]
    assert_rows(
        yearly_scores_df.filter("file_year = '2023'"),
        "fid eas_baseline quintile_change",
        *expected_2023
    )
    assert_rows(
        yearly_scores_df.filter("file_year = '2024'"),
        "fid quintile_change",
        *enumerate([2, -1, -1, 2, -2], 1)
    )


def test_quintiles_of_ten_districts_with_zero_to_nine_facilities(spark, tmp_path):
    districts = [
        {"fid": n, "iddist": strip.code(n), "geometry": [[strip.district_outline(n)]]}
        for n in range(10)
    ]
    facilities = [
        make_facility_record(10 * n + k, strip.district_centre(n), strip.code(n))
        for n in range(10)
        for k in range(n)
    ]
    data_dir = write_tables(
        tmp_path,
        districts=districts,
        facilities=facilities,
        settlements=[],
        emergency_activity=[],
    )
    summary_df = reporting.quintile_summary(spark, data_dir).filter("spec = 'baseline'")
    expected = [
        (label, 2, mean, 0.33 * mean / 9)
        for label, mean in zip(QUINTILE_LABELS, (0.5, 2.5, 4.5, 6.5, 8.5))
    ]
    assert_rows(summary_df, "quintile n_districts mean_facilities mean_eas", *expected)
    variance_df = reporting.variance_share(spark, data_dir).filter(
        "spec = 'baseline' AND between_share IS NOT NULL"
    )
    assert_rows(
        variance_df,
        "measure between_share",
        ("fs", 80 / 82.5),
        ("n_facilities", 80 / 82.5),
    )


def test_correction_replaces_original_visit_count(spark, strip_data):
    corrected_df = activity.correction_overcount(spark, strip_data).filter(
        "n_corrected > 0"
    )
    assert_rows(
        corrected_df,
        "ubigeo n_cells corrected_visits overcount",
        ("010101", 1, 100, 300),
    )
    cells_df = streams.stream_report_corrections(spark, strip_data)
    assert_rows(cells_df, "codigo_unico visits", *enumerate([100, 7, 200, 320, 160], 1))


def test_streamed_reports_are_deduplicated_and_grouped_by_filing_week(
    spark, strip_data
):
    assert_rows(
        streams.stream_district_activity(spark, strip_data).filter(
            "ubigeo <= '010102'"
        ),
        "week_start ubigeo n_rows visits",
        (date(2023, 1, 30), "010102", 1, 7),
        (date(2024, 1, 29), "010101", 1, 300),
        (date(2024, 2, 26), "010101", 1, 100),
    )


def test_streamed_scores(spark, strip_data):
    expected = zip(strip.DISTRICT_IDS, (400, 0, 200, 320, 160), strip.EXPECTED_SCORES)
    assert_rows(
        streams.stream_score_refresh(spark, strip_data),
        "fid total_emergency eas_baseline",
        *expected
    )
