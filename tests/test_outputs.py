"""Tests for the files that jobs write, from individual tables to the full pipeline run."""

import json
from pathlib import Path

import pandas as pd
import pytest

from carereach.__main__ import main
from carereach.operators.scoring import Weights
from carereach.plans.cleaning import clean_activity
from carereach.plans.full_run import access_score_run
from carereach.plans.reporting import export_map_features, publish_tables
from carereach.plans.scores import district_metrics
from carereach.runtime import TASK_ROWS_KEY
from carereach.sources.outputs import Outputs
from tests.comparing import assert_same_rows, run_reference_sql
from tests.country import (
    ACTIVITY_FILES,
    REGISTER_FILES,
    TABLES,
    write_files,
    write_tables,
)


def read_csv(directory: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file, dtype=str) for part_file in directory.glob("*.csv")
    )


def test_csv_round_trip(spark, tmp_path):
    schema = "code string, name string, score double"
    rows = [
        ("010101", ' Ñandú, "alto"\r\n\\ ', 0.1 + 0.2),
        (None, "", None),
        ("#", None, 5e-324),
        ("", "\n", -1e300),
    ]
    store = Outputs(spark, str(tmp_path))
    store.write_csv(spark.createDataFrame(rows, schema), "table")
    assert set(store.read_csv("table", schema).collect()) == set(rows)


def test_clean_activity_writes_parsed_numbers_and_report(spark, country, tmp_path):
    n_rows = clean_activity(spark, country, str(tmp_path)).count()
    stored = read_csv(tmp_path / "processed/activity_clean")
    report = json.loads((tmp_path / "reports/activity_clean.json").read_text())
    assert (len(stored), list(stored.columns)) == (
        n_rows,
        report["columns"],
    ) and report["rows"] == n_rows
    assert report["nulls"]["ubigeo"] == stored.ubigeo.isna().sum()
    assert stored.nro_total_atenciones.astype(float).max() == 1204
    assert "010101" in set(stored.ubigeo) and "00-11" in set(stored.edad)


def test_clean_activity_writes_each_filing_to_a_single_file(spark, tmp_path, configure):
    configure(TASK_ROWS_KEY, 100)
    # Synthetic filings, each with two distinct rows and a duplicate. One filing has a null facility code.
    codes = [None, *range(99)]
    reports = [
        {"codigo_unico": code, "file_year": "2024", "sexo": sex}
        for code in codes
        for sex in ("F", None, None)
    ]
    clean_df = clean_activity(
        spark,
        write_tables(tmp_path / "in", emergency_activity=reports),
        str(tmp_path / "out"),
    )
    code_file_pairs = clean_df.selectExpr("codigo_unico", "input_file_name()").collect()
    assert (len(code_file_pairs), len(set(code_file_pairs))) == (200, 100)


def test_rerun_with_custom_year_and_weights_overwrites_output(spark, country, tmp_path):
    district_metrics(spark, country, str(tmp_path))
    district_metrics(
        spark, country, str(tmp_path), year="2023", weightings={"use": Weights(0, 1, 0)}
    )
    expected_visits = (
        run_reference_sql(country, "scores_by_year")
        .to_pandas()
        .query("file_year == '2023'")
        .total_emergency
    )
    for directory in ("processed", "final"):
        stored = read_csv(tmp_path / directory / "district_metrics")
        assert sorted(stored.total_emergency.astype(float)) == sorted(expected_visits)
        assert stored.eas_use.equals(stored.as_)


def test_facilities_can_be_assigned_to_districts_by_polygon(spark, country):
    expected_counts = (
        run_reference_sql(country, "facility_district_join")
        .to_pandas()
        .polygon_ubigeo.value_counts()
    )
    for row in district_metrics(
        spark, country, place_facilities_by="polygon"
    ).collect():
        assert row.n_facilities == expected_counts.get(row.ubigeo, 0)


def test_map_features_are_geojson(spark, country, tmp_path):
    rows = export_map_features(spark, country, str(tmp_path)).collect()
    shapes = {
        row["fid"]: row["geometry"]
        for row in run_reference_sql(country, "district_shapes").to_pylist()
    }
    metrics = {
        row["fid"]: row
        for row in run_reference_sql(country, "district_metrics").to_pylist()
    }
    assert len(rows) == 2 * len(shapes)
    for row in rows:
        property_names = (
            "ubigeo",
            f"eas_{row.spec}",
            "n_facilities",
            "total_emergency",
            "mean_dist_km",
        )
        properties = pytest.approx(
            {name: row.ubigeo and metrics[row.fid][name] for name in property_names}
        )
        polygons = [
            [[list(vertex.values()) for vertex in ring] for ring in rings]
            for rings in shapes[row.fid] or []
        ]
        geometry = (
            {"type": "MultiPolygon", "coordinates": polygons} if polygons else None
        )
        assert json.loads(row.feature) == {
            "type": "Feature",
            "properties": properties,
            "geometry": geometry,
        }
        assert dict(zip(property_names, row[2:])) == properties
    lines = spark.read.text(f"{tmp_path}/map_features").collect()
    assert sorted(lines) == sorted((row.feature, row.spec) for row in rows)


def test_publish_requires_stored_metrics(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table at .*district_metrics"):
        publish_tables(Outputs(spark, str(tmp_path)))


def test_full_run_from_raw_files_is_idempotent(spark, country, tmp_path):
    write_tables(
        tmp_path / "in",
        districts=TABLES["districts"],
        settlements=TABLES["settlements"],
    )
    data_dir = write_files(tmp_path / "in", ACTIVITY_FILES | REGISTER_FILES)
    output_dir = tmp_path / "out"

    def run_and_count_rows() -> dict[str, int]:
        main(["access_score_run", data_dir, str(output_dir), "--year", "2024"])
        return {
            str(part_file.parent.relative_to(output_dir)): len(
                read_csv(part_file.parent)
            )
            for part_file in output_dir.rglob("*.csv")
        }

    row_counts = run_and_count_rows()
    assert run_and_count_rows() == row_counts
    expected = run_reference_sql(country, "access_score_run")
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/results/access_score_run").toArrow(), expected
    )
    assert (
        row_counts["final/district_metrics"]
        == row_counts["final/metrics_ranked"]
        == len(expected)
    )
    assert row_counts["charts/score_scatter"] == len(expected)
    assert {
        "processed/settlements_located",
        "processed/facilities_located",
        "charts/map_alternative",
    } < row_counts.keys()
    for name in ("districts", "settlements", "facilities", "activity"):
        raw_report, clean_report = (
            json.loads((output_dir / f"reports/{name}_{stage}.json").read_text())
            for stage in ("raw", "clean")
        )
        assert raw_report["rows"] > clean_report["rows"] > 0


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs the table .*settlements.parquet"):
        main(["project_utm", str(tmp_path), str(tmp_path)])


def test_full_run_requires_volume_column(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {"emergencia_ipress_2024.csv": ["UBIGEO;MES", "010101;1"]} | REGISTER_FILES,
    )
    with pytest.raises(ValueError, match="No volume column"):
        access_score_run(spark, data_dir)
