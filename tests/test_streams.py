"""Tests that streaming jobs match their batch equivalents regardless of arrival order, batching or crashes."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from carereach.jobs import get_all_jobs
from carereach.streaming.deliveries import watch_activity_files
from tests.comparing import assert_same_rows, run_reference_sql
from tests.country import ACTIVITY_FILES, TABLES, make_table, write_files, write_tables

STREAMED_TABLES = {
    "stream_district_activity": "emergency_activity",
    "stream_report_corrections": "emergency_activity",
    "stream_score_refresh": "emergency_activity",
    "stream_silent_facilities": "emergency_activity",
    "stream_facility_counts": "facility_updates",
    "stream_geo_layers": "settlements",
}


@contextmanager
def crash_after_batch(last: int):
    """Simulate a worst-case crash: micro-batch `last` is written but not yet committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == last:
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_batch_and_crash)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        yield


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_resumes_without_losing_or_duplicating_rows(
    spark, country, tmp_path, configure, name, table
):
    configure("spark.sql.session.timeZone", "America/Lima")
    data_dir = write_tables(
        tmp_path / "in",
        **{
            table_name: rows
            for table_name, rows in TABLES.items()
            if table_name != table
        },
    )
    source_dir = tmp_path / "in" / f"{table}.parquet"
    source_dir.mkdir()
    shuffled_rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))

    def write_parts_and_run(*parts: int):
        for part in parts:
            pq.write_table(
                make_table(table, shuffled_rows[part::3] + shuffled_rows[:10]),
                source_dir / f"{part}.parquet",
            )
        return get_all_jobs()[name](
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )

    with crash_after_batch(1):
        write_parts_and_run(0, 1)
    assert_same_rows(write_parts_and_run(2).toArrow(), run_reference_sql(country, name))


def test_file_stream_counts_each_row_exactly_once(spark, tmp_path):
    def write_files_and_run(*file_names: str):
        source_dir = write_files(
            tmp_path / "in", {name: ACTIVITY_FILES[name] for name in file_names}
        )
        return watch_activity_files(spark, source_dir, str(tmp_path / "out"))

    first_file = "emergencia_ipress_a_2024.csv"
    skipped_file = "emergencia_ipress_0_2024.csv"
    write_files(tmp_path / "in", {"emergencia_ipress_empty_2024.csv": []})
    assert (
        write_files_and_run().collect()
        == write_files_and_run(skipped_file).collect()
        == []
    )
    with crash_after_batch(2):
        write_files_and_run(first_file)
    totals = write_files_and_run(
        *ACTIVITY_FILES.keys() - {first_file, skipped_file}
    ).collect()
    assert sorted(totals, key=repr) == [
        ("2023", "010102", 1, 12),
        ("2024", "010101", 1, 1204),
        ("2024", "010102", 1, 12),
        ("2024", "010201", 2, 37),
        ("2024", None, 1, 0),
        ("rev", "010101", 1, 0),
    ]
    files_df = spark.read.parquet(f"{tmp_path}/out/files/*")
    assert (files_df.count(), files_df.filter("skipped IS NOT NULL").count()) == (9, 3)
