"""Tests that reports built from stored scoring runs need no raw tables and leave the runs unmodified."""

import pandas as pd
import pytest
from pytest import approx

from carereach.__main__ import main
from carereach.operators.scoring import WEIGHTINGS, Weights
from carereach.plans.dashboard import dashboard_from_stored_runs, report_stored_run
from carereach.plans.reporting import publish_report_tables
from carereach.plans.runs import Run
from carereach.plans.scores import PROCESSED_METRICS_PATH, district_metrics
from carereach.sources.outputs import Outputs
from tests import strip
from tests.comparing import assert_same_rows, run_reference_sql
from tests.country import write_tables

METRIC_COLUMNS = {
    "top_bottom_districts": "eas_baseline",
    "triple_deficit": "eas_baseline",
    "score_delta": "delta",
    "score_density": "density",
    "choropleth_table": "shade",
    "quintile_contrast": "q5_to_q1",
    "supply_concentration": "gini",
}


def read_directory_contents(directory) -> dict:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_dashboard_matches_individual_reports_and_resolves_columns_by_name(
    spark, country, tmp_path
):
    summary_df = dashboard_from_stored_runs(spark, country, str(tmp_path))
    report_stats = {row[:2]: row[2:] for row in summary_df.collect()}
    assert (
        len(report_stats) == 28
        and report_stats["2023", "metrics_ranked"]
        != report_stats["2024", "metrics_ranked"]
    )
    for report_name, metric_column in METRIC_COLUMNS.items():
        values = run_reference_sql(country, report_name).to_pandas()[metric_column]
        expected_stats = [
            None if pd.isna(stat) else stat
            for stat in (values.min(), values.mean(), values.max())
        ]
        assert report_stats["2024", report_name] == approx(
            (len(values), *expected_stats)
        )

    store = Outputs(spark, f"{tmp_path}/runs/2024")
    metrics = store.read_csv(PROCESSED_METRICS_PATH).toArrow()
    store.write_csv(
        spark.createDataFrame(metrics.select(metrics.column_names[::-1])),
        PROCESSED_METRICS_PATH,
    )
    contents_before = read_directory_contents(tmp_path / "runs")
    rerun_df = report_stored_run(spark, store.folder, f"{tmp_path}/published/2024")
    assert_same_rows(
        rerun_df.toArrow(),
        summary_df.where("file_year = '2024'").drop("file_year").toArrow(),
    )
    assert read_directory_contents(tmp_path / "runs") == contents_before


def test_run_without_districts_produces_all_reports(spark, tmp_path):
    data_dir = write_tables(tmp_path, **strip.TABLES | {"districts": []})
    report_stats = {
        row.report: row[2:]
        for row in dashboard_from_stored_runs(spark, data_dir, years="2024").collect()
    }
    assert len(report_stats) == 14 and report_stats["quintile_summary"] == report_stats[
        "export_map_features"
    ] == (0, None, None, None)


def test_publishing_reuses_and_preserves_stored_metrics_with_custom_year_and_weights(
    spark, strip_data, tmp_path
):
    district_metrics(
        spark,
        strip_data,
        str(tmp_path),
        "2023",
        {"rural": Weights(0.1, 0.1, 0.8), **WEIGHTINGS},
    )
    contents_before = read_directory_contents(tmp_path / "processed")
    assert publish_report_tables(
        spark, "no tables", str(tmp_path)
    ).first().mean_eas == approx(0.33 * (2.25 + 1) / 5)
    main(
        [
            "underserved_matrix",
            "no tables",
            str(tmp_path),
            "--stored-run",
            str(tmp_path),
            "--n",
            "2",
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "results/underserved_matrix").fid) == [
        1,
        3,
    ]
    assert read_directory_contents(tmp_path / "processed") == contents_before


def test_missing_run_raises_instead_of_recomputing(spark, strip_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table at .*missing"):
        publish_report_tables(
            spark, strip_data, str(tmp_path), Run(stored_run=f"{tmp_path}/missing")
        )


def test_cli_accepts_weights(spark, strip_data, tmp_path):
    main(["metrics_ranked", strip_data, str(tmp_path), "--weights", "baseline=0,1,0"])
    ranked_pdf = pd.read_parquet(tmp_path / "results/metrics_ranked").sort_values(
        "position"
    )
    assert ranked_pdf.eas_baseline.tolist() == approx([1, 0.8, 0.5, 0.4, 0])
