"""Tests that writes to stored tables are atomic and idempotent."""

import pytest
from pyspark.sql.functions import raise_error

from carereach.functions.projection import UTM_COLUMNS, to_utm
from carereach.operators.history import RegisterHistory
from carereach.operators.nearest_table import NearestFacilityTable
from carereach.operators.register import RegisterTable
from carereach.plans import inputs
from carereach.plans.activity import activity_year_reload, replace_years
from carereach.plans.register import nearest_refresh
from carereach.sources.tables import read_table
from carereach.sources.versioned import AppendTable, KeyedTable
from tests.brute_force import distance_matrix
from tests.comparing import assert_same_rows, run_reference_sql

SCHEMA = "name string, amount bigint"


def test_upserts_replace_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], snapshot_every=3)
    expected_states = [{}]
    for version, updates in enumerate(
        [{"a": 1, None: 1}, {None: 2, "b": 2}, {"b": 3}, {"a": 4}, {None: None}]
    ):
        table.upsert(spark.createDataFrame(updates.items(), SCHEMA), version)
        expected_states.append(expected_states[-1] | updates)
    for version, state in enumerate(expected_states):
        assert sorted(
            map(tuple, table.read(before=version).collect()), key=repr
        ) == sorted(state.items(), key=repr)
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_uncommitted_version_is_ignored_then_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    uncommitted_writer = spark.createDataFrame([("lost", 1)], SCHEMA).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(f"{tmp_path}/{0:010d}-changes")
    assert table.read().collect() == []
    for amount in (2, 3):
        table.append(spark.createDataFrame([("kept", amount)], SCHEMA), 0)
    assert table.read().collect() == [("kept", 2)]


def test_register_merge_is_atomic_and_independent_of_order_and_batching(
    spark, country, tmp_path
):
    register = RegisterTable(spark, str(tmp_path))
    updates_df = read_table(spark, country, "facility_updates")
    register.start(read_table(spark, country, "facilities"))
    initial_facilities = register.facilities().toArrow()
    with pytest.raises(Exception, match="made-up failure"):
        register.merge(
            updates_df.withColumn(
                "nombre", raise_error("made-up failure").cast("string")
            )
        )
    assert_same_rows(register.facilities().toArrow(), initial_facilities)
    for batch_filter in ("month(changed_at) > 3", "update_id % 2 = 0", "true"):
        register.merge(updates_df.where(batch_filter))
    assert_same_rows(
        register.facilities().toArrow(), run_reference_sql(country, "register_merge")
    )


def test_history_is_independent_of_order_and_batching_and_supports_as_of_queries(
    spark, country, tmp_path
):
    history = RegisterHistory(spark, f"{tmp_path}/history")
    updates_df = read_table(spark, country, "facility_updates")
    register = RegisterTable(spark, f"{tmp_path}/register")
    as_of_time = "2025-04-01 00:00:00"
    for table in (history, register):
        table.start(read_table(spark, country, "facilities"))
    for batch_filter in (
        "update_id % 2 = 0",
        "update_id % 2 != 0 OR update_id % 3 = 0",
    ):
        history.merge(updates_df.where(batch_filter))
    assert_same_rows(
        history.versions().toArrow(), run_reference_sql(country, "register_history")
    )
    register.merge(updates_df.where(f"changed_at <= '{as_of_time}'"))
    expected_df = register.facilities()
    assert_same_rows(
        history.as_of(as_of_time).select(expected_df.columns).toArrow(),
        expected_df.toArrow(),
    )


def test_nearest_refresh_matches_full_recompute_and_is_idempotent(
    spark, country, tmp_path
):
    nearest_refresh(spark, country, str(tmp_path))
    files_before = sorted((tmp_path / "nearest_facility").rglob("*"))
    assert_same_rows(
        nearest_refresh(spark, country, str(tmp_path)).toArrow(),
        run_reference_sql(country, "nearest_refresh"),
    )
    assert sorted((tmp_path / "nearest_facility").rglob("*")) == files_before
    assert spark.read.parquet(f"{tmp_path}/quarantine/facility_updates").count() > 0
    register = RegisterTable(spark, f"{tmp_path}/register")
    stored_pdf = (
        NearestFacilityTable(spark, f"{tmp_path}/nearest_facility", register)
        .table.read()
        .toPandas()
    )
    facilities_pdf = (
        to_utm(register.facilities())
        .dropna(subset=UTM_COLUMNS)
        .orderBy("codigo_unico")
        .toPandas()
    )
    nearest_indices = distance_matrix(
        stored_pdf[list(UTM_COLUMNS)].to_numpy(),
        facilities_pdf[list(UTM_COLUMNS)].to_numpy(),
    ).argmin(axis=1)
    assert len(stored_pdf) == len(run_reference_sql(country, "project_utm"))
    assert (
        stored_pdf.codigo_unico.tolist()
        == facilities_pdf.codigo_unico[nearest_indices].tolist()
    )


def test_year_reload_leaves_other_partitions_unchanged(spark, country, tmp_path):
    activity_df = inputs.activity(spark, country)
    table_dir = tmp_path / "table"
    replace_years(activity_df, str(table_dir), 1)
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in table_dir.glob("year=2023/*")
    }
    for _ in range(2):
        replace_years(activity_df.where("file_year = '2024'"), str(table_dir), 2)
    assert mtimes_before and mtimes_before == {
        file: file.stat().st_mtime_ns for file in table_dir.glob("year=2023/*")
    }
    assert spark.read.parquet(str(table_dir)).count() == activity_df.count()


def test_rerun_failing_between_loads_leaves_all_years_complete(
    spark, country, tmp_path, monkeypatch
):
    def fail_before_second_load(activity_df, table_dir: str, load_no: int) -> None:
        if load_no == 2:
            raise RuntimeError("made-up stop")
        replace_years(activity_df, table_dir, load_no)

    activity_year_reload(spark, country, str(tmp_path))
    monkeypatch.setattr(
        "carereach.plans.activity.replace_years", fail_before_second_load
    )
    with pytest.raises(RuntimeError, match="made-up stop"):
        activity_year_reload(spark, country, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/activity_by_year").count()
        == inputs.activity(spark, country).count()
    )
