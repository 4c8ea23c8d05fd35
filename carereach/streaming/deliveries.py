"""Incrementally ingest yearly activity files from a directory."""

from pyspark.sql import DataFrame, SparkSession

from carereach.functions.text import count_value, district_code, first_existing_column
from carereach.jobs import job
from carereach.operators.cleaning import VISITS_COLUMN
from carereach.operators.dedupe import FINGERPRINT_COLUMNS, fingerprint
from carereach.operators.scoring import visit_totals
from carereach.runtime import run_concurrently
from carereach.sources.delimited import (
    ACTIVITY_FILE_FORMAT,
    parse_records,
    with_file_year,
)
from carereach.sources.outputs import Outputs
from carereach.sources.records import file_metadata, read_files
from carereach.sources.versioned import AppendTable, KeyedTable
from carereach.streaming.runner import FILES_PER_BATCH, deduplicate_stream, run_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ROW_SCHEMA = ", ".join(
    [
        *(f"{column} bigint" for column in FINGERPRINT_COLUMNS),
        "file_year string, ubigeo string, visits double",
    ]
)
_REPORT_SCHEMA = (
    "file_name string, n_records bigint, skipped string, dropped_columns array<string>"
)


@job
def watch_activity_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each new activity file in `data_dir` once and update the visit totals per year and district.

    Rows are deduplicated across all files, and each file's ingestion status is recorded in `files`.
    The first stream discovers new file paths and parses the files in splits into narrow rows.
    The second deduplicates those rows using its state store, so a batch never rereads earlier batches.
    """
    outputs = Outputs(spark, output_dir)
    key_columns = ["file_year", "ubigeo"]
    schema = "file_year string, ubigeo string, n_rows bigint, total_emergency double"
    totals_table = KeyedTable(spark, outputs.path("yearly_totals"), schema, key_columns)
    parsed_table = AppendTable(spark, outputs.path("parsed_rows"), _ROW_SCHEMA)
    files_table = AppendTable(spark, outputs.path("files"), _REPORT_SCHEMA)

    def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch_df.collect()]
        if not paths:
            return
        parsed = parse_records(
            read_files(spark, paths, ACTIVITY_FILE_FORMAT),
            ACTIVITY_FILE_FORMAT,
            strict=True,
        )
        rows_df = with_file_year(parsed.rows).select(
            *fingerprint(["file_year", *parsed.columns]),
            "file_year",
            district_code(first_existing_column(parsed.columns, ["ubigeo"])).alias(
                "ubigeo"
            ),
            count_value(first_existing_column(parsed.columns, [VISITS_COLUMN])).alias(
                "visits"
            ),
        )
        run_concurrently(
            spark,
            lambda: parsed_table.append(rows_df, batch_id),
            lambda: files_table.append(parsed.file_report(), batch_id),
        )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.accumulate(visit_totals(batch_df, *key_columns), batch_id)

    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.options(
        pathGlobFilter=ACTIVITY_FILE_FORMAT.pattern, maxFilesPerTrigger=files_per_batch
    ).load(data_dir)
    run_stream(
        files_df.selectExpr(f"{file_metadata('file_path')} AS path"),
        ingest_files,
        outputs,
        "activity_files",
    )
    run_stream(
        deduplicate_stream(parsed_table.stream(FILES_PER_BATCH), FINGERPRINT_COLUMNS),
        update_totals,
        outputs,
        "activity_rows",
    )
    return totals_table.read()
