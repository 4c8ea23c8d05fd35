"""Test reading delimited input from standalone files and archive tables. The malformed lines are synthetic."""

import csv
import io
import json
import random

import pytest

from carereach.plans.full_run import access_score_run
from carereach.sources.delimited import REGISTER_FILE_FORMAT as REGISTER_FORMAT
from carereach.sources.delimited import read_activity, read_register, find_volume_column
from tests import strip
from tests.country import make_raw_records, write_files, write_tables


def collect_sorted(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_multiline_records_are_reassembled_across_input_splits(
    spark, tmp_path, configure, beyond_broadcast
):
    rng = random.Random(0)
    rows = [
        [
            str(n),
            *("".join(rng.choices('a,"\né', k=rng.randint(1, 4))) for _ in range(2)),
        ]
        for n in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["n", "first", "second"], *rows])
    configure("spark.sql.files.maxPartitionBytes", 300)
    loaded_df = read_register(
        spark, write_files(tmp_path, {"registro.csv": [buffer.getvalue()]})
    ).rows.orderBy("line_no")
    assert loaded_df.collect() == [
        ("registro.csv", line_no, *row) for line_no, row in enumerate(rows, 2)
    ]


def test_files_are_unioned_by_name_and_keep_all_columns(spark, country):
    result = read_activity(spark, country)
    main_columns = ["ubigeo", "nro_total_atenciones", "razon_soc", "mes"]
    assert result.columns == [*main_columns, "(delivered)", "año", "line_no(delivered)"]
    assert find_volume_column(result.columns) == "nro_total_atenciones"
    rows = result.rows.select(*main_columns).collect()
    assert {
        ("10101", "1,204", 'Posta "A"; anexo', "3"),
        ("010201", "30", "Ñandú", None),
    } < set(rows)


def test_encoding_is_configurable(spark, tmp_path):
    (tmp_path / "ipress.csv").write_text("Código\nÑandú\n", encoding="utf-8")
    result = read_register(
        spark, str(tmp_path), REGISTER_FORMAT._replace(encoding="UTF-8")
    )
    assert result.rows.first()["código"] == "Ñandú"


def test_raises_descriptive_error_without_usable_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no file named emergencia_ipress_"):
        read_activity(spark, write_files(tmp_path, {"readme.txt": ["nothing"]}))
    with pytest.raises(ValueError, match="None of the 1 activity files"):
        read_activity(
            spark, write_files(tmp_path, {"emergencia_ipress_2024.csv": ["a", "1;2"]})
        )


def test_byte_order_mark_is_decoded_as_latin_1_in_archived_and_standalone_files(
    spark, tmp_path
):
    files = {"emergencia_ipress_2024.csv": ["ï»¿UBIGEO;MES", "010101;3"]}
    archive_dir = write_tables(
        tmp_path / "archive", activity_lines=make_raw_records(files)
    )
    for data_dir in (archive_dir, write_files(tmp_path / "loose", files)):
        assert read_activity(spark, data_dir).columns == ["ïubigeo", "mes"]


@pytest.mark.parametrize(
    ("read", "name", "separator"),
    [(read_register, "a.csv", ","), (read_activity, "emergencia_ipress_2024.csv", ";")],
)
def test_long_multiline_quoted_field_is_parsed_as_one_value(
    spark, tmp_path, configure, read, name, separator
):
    field = "\n".join(["first", *[f"2{separator}x"] * 10_000, "last"])
    files = {
        name: [
            separator.join(row) for row in [("a", "b"), ("1", f'"{field}"'), ("3", "y")]
        ]
    }
    archive_dir = write_tables(
        tmp_path / "archive",
        activity_lines=make_raw_records(files),
        register_lines=make_raw_records(files),
    )
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    for data_dir in (archive_dir, write_files(tmp_path / "loose", files)):
        rows = read(spark, data_dir).rows.orderBy("line_no").collect()
        assert len(rows) == 2 and rows == [(name, 2, "1", field), (name, 3, "3", "y")]


def test_unclosed_quote_rejects_only_its_own_line(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"register.csv": ["a,b", '1,"stray', *["2,x"] * 10_000, "3,y"]}
    )
    result = read_register(spark, data_dir)
    assert (result.rows.count(), result.rejected.count()) == (10_001, 1)


def test_full_run_handles_register_column_name_collisions_and_empty_inputs(
    spark, tmp_path
):
    register_lines = [
        "FID,Geometry,polygon_ubigeo,cell_x,Edges,UBIGEO,NORTE,ESTE",
        "a,b,c,d,e,010101,-75,-1.5",
    ]
    overrides = {
        "register_lines": make_raw_records({"export.csv": register_lines}),
        "activity_lines": make_raw_records(
            {"emergencia_ipress_2024.csv": ["VISITS;TOTAL"]}
        ),
        "settlements": [],
    }
    metrics = access_score_run(
        spark, write_tables(tmp_path / "in", **strip.TABLES | overrides), str(tmp_path)
    )
    assert [row.n_facilities for row in sorted(metrics.collect())] == [1, 0, 0, 0, 0]
    for name, n_rows in {
        "districts": 5,
        "facilities": 1,
        "settlements": 0,
        "activity": 0,
    }.items():
        assert (
            json.loads((tmp_path / f"reports/{name}_raw.json").read_text())["rows"]
            == n_rows
        )
