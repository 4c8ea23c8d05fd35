"""End-to-end job tests against hand-calculated values, using a synthetic country laid out along one road."""

from datetime import UTC, date, datetime

import pytest

from carereach.operators.ranking import QUINTILE_LABELS
from carereach.plans import (
    activity,
    boundaries,
    cleaning,
    coverage,
    distances,
    layers,
    planning,
    quality,
    register,
    scores,
    zones,
)
from carereach.streaming.places import stream_facility_counts, stream_geo_layers
from tests import valley
from tests.comparing import assert_rows
from tests.country import write_tables
from tests.valley import make_facility_record, km_to_lon_lat


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("valley"), **valley.TABLES)


def test_three_nearest_facilities(spark, data):
    nearest_df = distances.nearest_three_facilities(spark, data).filter("objectid = 3")
    assert_rows(
        nearest_df,
        "choice facility_row_no dist_km",
        (1, 2, 5.5),
        (2, 3, 21),
        (3, 1, 25),
    )


def test_nearest_by_category_is_null_for_empty_categories(spark, data):
    assert_rows(
        distances.nearest_by_category(spark, data).filter("objectid = 5"),
        "categoria facility_row_no dist_km",
        ("CENTRO", None, None),
        ("HOSPITAL", 2, 56),
        ("INSTITUTO", None, None),
        ("POLICLÍNICO", None, None),
        ("POSTA", 3, 29.5),
    )


def test_extra_distance_to_nearest_reporting_facility(spark, data):
    nearest_df = distances.nearest_reporting_facility(spark, data).filter(
        "facility_row_no = 1"
    )
    expected = (1, 0, 0), (2, 7.5, 0), (3, 25, 19.5), (4, 50.5, 46), (5, 75.5, 46)
    assert_rows(nearest_df, "objectid dist_km extra_km", *expected)


def test_great_circle_distance_exceeds_planar_distance(spark, data):
    distances_df = distances.nearest_great_circle(spark, data).filter(
        "objectid IN (1, 5)"
    )
    assert_rows(
        distances_df,
        "planar_km sphere_km",
        (0, 0),
        (29.5, 29.5 / valley.KM_PER_DEGREE * 111.195),
    )


def test_beyond_threshold_counts_border_settlement_in_both_districts(spark, data):
    assert_rows(
        coverage.beyond_threshold(spark, data),
        "ubigeo n_settlements n_beyond share_beyond people_beyond max_dist_km",
        ("010101", 3, 0, 0, 0, 7.5),
        ("010102", 2, 0, 0, 0, 5.5),
        ("020101", 1, 1, 1, 250, 29.5),
    )


def test_coverage_curve_counts_border_settlement_once(spark, data):
    curves_df = coverage.population_coverage_curve(spark, data)
    expected = (0, 100, 0.1), (5, 400, 0.5), (6, 50, 0.55), (8, 200, 0.75), (30, 250, 1)
    assert_rows(curves_df.filter("area = 'all'"), "km people share_within", *expected)
    assert_rows(
        curves_df.filter("share_within = 1"),
        "area people_within",
        ("01", 750),
        ("02", 250),
        ("all", 1000),
    )


def test_farthest_settlement_ranks_first(spark, data):
    expected = zip(range(1, 6), (5, 2, 3, 4, 1), QUINTILE_LABELS)
    assert_rows(
        coverage.settlement_distance_quintiles(spark, data),
        "remote_rank objectid quintile",
        *expected,
    )


def test_single_low_zoom_tile_contains_all_settlements(spark, data):
    tiles_df = coverage.access_map_tiles(spark, data).filter("zoom = 5")
    assert_rows(
        tiles_df,
        "tile_x tile_y n_settlements people mean_dist_km max_dist_km",
        (9, 16, 5, 1000, 9.4, 29.5),
    )


def test_catchments(spark, data):
    assert_rows(
        planning.facility_catchments(spark, data),
        "row_no n_settlements people outside_people mean_dist_km max_dist_km",
        (1, 2, 300, 0, 3.75, 7.5),
        (2, 1, 50, 0, 5.5, 5.5),
        (3, 2, 650, 250, 17, 29.5),
    )


def test_closure_reassigns_settlements_to_second_nearest_facility(spark, data):
    assert_rows(
        planning.closure_impact(spark, data),
        "row_no n_settlements added_person_km max_added_km newly_remote_people",
        (1, 2, 100 * 19.5 + 200 * 4.5, 19.5, 0),
        (2, 1, 50 * 15.5, 15.5, 50),
        (3, 2, 650 * 26.5, 26.5, 400),
    )


def test_district_activity_deduplicates_filters_by_year_and_normalizes_codes(
    spark, data
):
    expected = ("010101", 1, 0, 100), ("010102", 2, 1, 60), ("020101", 1, 0, 40)
    assert_rows(
        scores.activity_by_district(spark, data),
        "ubigeo n_rows n_unreadable total_emergency",
        *expected,
    )


def test_district_inputs_count_facilities_by_declared_code_and_impute_median_distance(
    spark, data
):
    assert_rows(
        scores.district_inputs(spark, data),
        "fid n_facilities total_emergency n_pop_centers mean_dist_km imputed",
        (1, 1, 100, 3, 13 / 3, False),
        (2, 2, 60, 2, 5, False),
        (3, 0, 40, 1, 29.5, False),
        (4, 0, 0, 1, 5, True),
    )


def test_per_capita_rates_and_population_weighted_distances(spark, data):
    assert_rows(
        scores.scores_per_population(spark, data),
        "fid population fac_per_10k emg_per_10k weighted_dist_km quintile",
        (1, 350, 1e4 / 350, 100e4 / 350, 1775 / 350, 5),
        (2, 450, 2e4 / 450, 60e4 / 450, 2075 / 450, 4),
        (3, 250, 0, 1600, 29.5, 1),
        (4, 0, None, None, 1775 / 350, 2),
    )


def test_province_scores_count_settlement_on_internal_border_once(spark, data):
    assert_rows(
        scores.province_scores(spark, data),
        "province n_facilities total_emergency n_pop_centers mean_dist_km eas_baseline quintile",
        ("0101", 3, 160, 4, 4.375, 1, 5),
        ("0201", 0, 40, 1, 29.5, 0.33, 3),
        (
            "0301",
            0,
            0,
            1,
            16.9375,
            0.34 * (1 / 17.9375 - 1 / 30.5) / (1 / 5.375 - 1 / 30.5),
            1,
        ),
    )


def test_top_district_depends_on_weights(spark, strip_data):
    # District 1 ranks first when the activity weight exceeds 2.5x the supply weight,
    # and district 2 when the supply weight exceeds 1.6x the activity weight.
    expected = enumerate([44, 63, 0, 64, 0], 1)
    assert_rows(scores.weight_sensitivity(spark, strip_data), "fid n_top", *expected)


def test_rollup_sums_visits_and_counts_distinct_facilities(spark, data):
    assert_rows(
        activity.activity_rollup(spark, data).filter(
            "file_year = '2024' AND area NOT LIKE '02%'"
        ),
        "area n_facilities visits visits_female visits_male visits_child visits_older",
        ("01", 2, 160, 100, 60, 100, 60),
        ("0101", 2, 160, 100, 60, 100, 60),
        ("010101", 1, 100, 100, 0, 100, 0),
        ("010102", 2, 60, 0, 60, 0, 60),
        ("all", 3, 200, 100, 60, 100, 60),
    )


def test_rolling_totals_start_in_twelfth_month(spark, data):
    assert_rows(
        activity.district_activity_trend(spark, data).filter(
            "ubigeo = '010101' AND month_start >= '2023-11-01'"
        ),
        "month_start n_reporting visits visits_12m year_ratio",
        (date(2023, 11, 1), 0, 0, None, None),
        (date(2023, 12, 1), 0, 0, 50, None),
        (date(2024, 1, 1), 1, 100, 100, 2),
        (date(2024, 2, 1), 0, 0, 100, None),
    )


def test_reconciles_activity_with_register(spark, data):
    assert_rows(
        register.activity_register_reconcile(spark, data),
        "codigo_unico register_ubigeo n_rows visits n_other_district status",
        (11, "010101", 2, 160, 1, "district_differs"),
        (12, "010102", 0, 0, 0, "silent"),
        (13, "010102", 1, 0, 0, "consistent"),
        (99, None, 1, 40, 0, "unregistered"),
    )


def test_area_and_perimeter_of_equatorial_district(spark, data):
    width_km = 0.5 * 111.3195 * 0.9996
    district_df = boundaries.boundary_validation(spark, data).filter("fid = 1")
    assert_rows(
        district_df,
        "self_crossing n_intruders area_km2 perimeter_km",
        (False, 0, 30 * width_km, 60 + 2 * width_km),
    )


def test_overlapping_zones_share_settlements_and_exclude_holes(spark, data):
    expected = (1, 3, 550, 4), (2, 3, 700, 4), (3, 0, 0, None)
    assert_rows(
        zones.settlements_in_zones(spark, data),
        "feature_id n_settlements people largest_objectid",
        *expected,
    )


def test_audit_classifies_location_errors_and_cleaning_keeps_in_bounds_facilities(
    spark, tmp_path
):
    cases = {
        "agrees": (km_to_lon_lat(5), "10101.0"),
        "conflicts": (km_to_lon_lat(5), "1234567"),
        "no_code": (km_to_lon_lat(5), " "),
        "no_polygon": ((-68.5, -18.5), "\xa010101"),
        "missing": (("-75d", -0.1), "010101"),
        "swapped": ((-0.1, -75), "010101"),
        "unsigned": ((75, 0.1), "010101"),
        "outside": ((0, 0), "010101"),
    }
    facilities = [
        make_facility_record(n, *case) for n, case in enumerate(cases.values(), 1)
    ]
    data_dir = write_tables(
        tmp_path,
        districts=valley.TABLES["districts"],
        facilities=[*facilities, facilities[0] | {"row_no": 9}],
    )
    assert_rows(
        register.facility_location_audit(spark, data_dir),
        "row_no status",
        *enumerate(cases, 1),
    )
    expected_cleaned = enumerate(["010101", "1234567", None, "010101"], 1)
    assert_rows(
        cleaning.clean_facilities(spark, data_dir), "row_no ubigeo", *expected_cleaned
    )


def test_population_truncates_to_integer_and_defaults_to_zero(spark, tmp_path):
    cases = {
        "12.9": 12,
        " 12e1 ": 120,
        "-3.5": -3,
        "1,204": 0,
        "12d": 0,
        "nan": 0,
        "3000000000": 0,
        None: 0,
    }
    settlements = [
        {"objectid": n, "pob_censo": raw_value} for n, raw_value in enumerate(cases)
    ]
    cleaned_df = cleaning.clean_settlements(
        spark, write_tables(tmp_path, settlements=settlements * 2)
    )
    assert_rows(cleaned_df, "objectid poblacion", *enumerate(cases.values()))


def test_removes_duplicate_districts_but_keeps_same_code_with_different_geometry(
    spark, tmp_path
):
    district = valley.TABLES["districts"][0]
    district_with_hole = district | {
        "fid": 3,
        "geometry": [[valley.stretch(0, 30), valley.stretch(10, 20, 0.1)]],
    }
    data_dir = write_tables(
        tmp_path, districts=[district, district | {"fid": 2}, district_with_hole]
    )
    assert_rows(
        cleaning.clean_districts(spark, data_dir),
        "fid n_polygons n_holes n_vertices",
        (1, 1, 0, 5),
        (3, 1, 1, 10),
    )


def test_utm_projection_along_central_meridian(spark, data):
    projected_df = layers.project_utm(spark, data).selectExpr(
        "easting_m", "1e7 - northing_m AS south_m"
    )
    assert_rows(
        projected_df,
        "south_m easting_m",
        *((1000 * km, 500_000) for km in (5, 12.5, 30, 55.5, 80.5)),
    )


def test_nearest_facility(spark, data):
    expected = (
        (1, 100, 1, 0),
        (2, 200, 1, 7.5),
        (3, 50, 2, 5.5),
        (4, 400, 3, 4.5),
        (5, 250, 3, 29.5),
    )
    assert_rows(
        distances.nearest_facility(spark, data),
        "objectid people facility_row_no dist_km",
        *expected,
    )


def test_border_settlement_matches_both_districts_in_batch_and_streaming(spark, data):
    expected_batch = (
        (1, 1, 0),
        (2, 1, 7.5),
        (3, 1, 5.5),
        (3, 2, 5.5),
        (4, 2, 4.5),
        (5, 3, 29.5),
    )
    assert_rows(
        layers.geo_layers(spark, data), "objectid fid dist_nearest_km", *expected_batch
    )
    expected_stream = (
        ("010101", 3, 13 / 3, 7.5),
        ("010102", 2, 5, 5.5),
        ("020101", 1, 29.5, 29.5),
    )
    assert_rows(
        stream_geo_layers(spark, data),
        "ubigeo n_pop_centers mean_dist_km max_dist_km",
        *expected_stream,
    )


def test_spatial_join_preserves_declared_district_code(spark, data):
    expected = (
        (1, 1, "010101", "010101"),
        (2, 1, "010102", "010101"),
        (3, 2, "010102", "010102"),
    )
    assert_rows(
        layers.facility_district_join(spark, data),
        "row_no fid ubigeo polygon_ubigeo",
        *expected,
    )


def test_unmatched_settlements_snap_to_nearest_edge_not_vertex(spark, tmp_path):
    settlements = [
        {"objectid": n, "geometry": km_to_lon_lat(km)}
        for n, km in enumerate([-10, 5, 220], 1)
    ]
    data_dir = write_tables(
        tmp_path, districts=valley.TABLES["districts"], settlements=settlements
    )
    assert_rows(
        layers.snap_unmatched_settlements(spark, data_dir),
        "objectid fid border_km",
        (1, 1, 10),
        (3, 4, 100),
    )


def test_floating_catchment_divides_each_facility_by_catchment_population(spark, data):
    two_facility_rate = 1e4 / 300 + 1e4 / 350
    expected = (
        (1, 2, two_facility_rate),
        (2, 2, two_facility_rate),
        (3, 1, 1e4 / 350),
        (4, 1, 1e4 / 400),
        (5, 0, 0),
    )
    assert_rows(
        coverage.floating_catchment_access(spark, data),
        "objectid n_in_reach fac_per_10k",
        *expected,
    )


def test_adjacent_districts_share_one_edge_and_polygon_edges_include_holes(spark, data):
    expected_adjacency = (1, 2, 2, 1), (2, 3, 2, 1), (3, 4, 2, 1)
    assert_rows(
        boundaries.district_adjacency(spark, data),
        "fid_a fid_b n_shared_vertices n_shared_edges",
        *expected_adjacency,
    )
    edge_counts_df = (
        zones.polygon_to_edges(spark, data)
        .filter("shape_id = 1")
        .groupBy("kind")
        .count()
    )
    assert_rows(edge_counts_df, "kind count", ("district", 4), ("zone", 8))


def test_month_without_parseable_count_has_null_visits(spark, data):
    assert_rows(
        activity.facility_monthly_activity(spark, data),
        "codigo_unico month_start ubigeo n_rows visits",
        (11, date(2023, 1, 1), "010101", 1, 50),
        (11, date(2024, 1, 1), "010101", 1, 100),
        (11, date(2024, 2, 1), "010102", 1, 60),
        (13, date(2024, 1, 1), "010102", 1, None),
        (99, date(2024, 1, 1), "020101", 1, 40),
    )


def test_null_profile_includes_duplicates_but_type_inference_excludes_them(spark, data):
    column_filter = "column_name IN ('edad', 'nro_total_atenciones', 'observacion')"
    expected_profile = (
        ("edad", 6, 0),
        ("nro_total_atenciones", 6, 0),
        ("observacion", 6, 1),
    )
    assert_rows(
        quality.null_profile(spark, data).filter(column_filter),
        "column_name n_rows null_share",
        *expected_profile,
    )
    inferred_df = quality.numeric_column_inference(spark, data).filter(column_filter)
    expected_inference = (
        ("edad", 0.2, False),
        ("nro_total_atenciones", 0.8, True),
        ("observacion", 0, False),
    )
    assert_rows(
        inferred_df, "column_name numeric_share is_numeric", *expected_inference
    )


def test_quality_counters_and_district_code_audit(spark, data):
    assert dict(quality.quality_counters(spark, data).filter("n > 0").collect()) == {
        "districts_raw": 4,
        "districts_clean": 4,
        "settlements_raw": 5,
        "settlements_clean": 5,
        "settlements_multiple": 1,
        "facilities_raw": 3,
        "facilities_clean": 3,
        "activity_raw": 6,
        "activity_clean": 5,
        "activity_in_year": 4,
    }
    assert_rows(
        quality.district_code_audit(spark, data),
        "table_name state n_rows n_spellings",
        ("emergency_activity", "repaired", 4, 3),
        ("emergency_activity", "sound", 2, 2),
        ("facilities", "sound", 3, 2),
    )


@pytest.fixture(scope="module")
def changing(tmp_path_factory) -> str:
    """Write a facility register and its updates, and return the data directory.

    Facility 11 has a duplicate key and changes district. 12 closes, then receives an older, late-arriving move.
    13 has a closure with a null timestamp. 14 is inserted twice with the same timestamp.
    """
    changes = [
        (11, 3, "020101"),
        (12, 3, None),
        (12, 2, "010101"),
        (14, 4, "030101"),
        (14, 4, "020101"),
        (13, 0, None),
    ]
    updates = [
        {
            "update_id": n,
            "codigo_unico": code,
            "ubigeo": ubigeo,
            "closed": ubigeo is None,
        }
        | {"changed_at": datetime(2025, month, 15, tzinfo=UTC) if month else None}
        for n, (code, month, ubigeo) in enumerate(changes, 1)
    ]
    facilities = [
        *valley.TABLES["facilities"],
        make_facility_record(4, km_to_lon_lat(95), "030101")
        | {"codigo_unico": 11, "camas": "8"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("changing"),
        facilities=facilities,
        facility_updates=updates * 2,
    )


def test_deduplication_keeps_entire_first_row_per_facility(spark, changing):
    deduplicated_df = register.first_row_per_facility(spark, changing).filter(
        "codigo_unico = 11"
    )
    assert_rows(deduplicated_df, "row_no ubigeo beds n_rows", (1, "010101", None, 2))


def test_register_and_facility_counts_reflect_latest_update(spark, changing):
    expected_register = (11, "020101", 1), (13, "010102", None), (14, "020101", 5)
    assert_rows(
        register.register_merge(spark, changing),
        "codigo_unico ubigeo update_id",
        *expected_register,
    )
    expected_counts = (
        ("010101", 1, 0, 0, 1),
        ("010102", 2, 1, 0, 1),
        ("020101", 0, 2, 2, 0),
    )
    assert_rows(
        stream_facility_counts(spark, changing),
        "ubigeo n_before n_after n_gained n_lost",
        *expected_counts,
    )


def test_late_arriving_update_splits_validity_interval(spark, changing):
    history_df = register.register_history(spark, changing)
    assert_rows(
        history_df.selectExpr(
            "*", "month(valid_from) AS begins", "month(valid_to) AS ends"
        ),
        "codigo_unico version_no begins ends ubigeo",
        (11, 1, None, 3, "010101"),
        (11, 2, 3, None, "020101"),
        (12, 1, None, 2, "010102"),
        (12, 2, 2, 3, "010101"),
        (13, 1, None, None, "010102"),
        (14, 1, 4, None, "020101"),
    )
