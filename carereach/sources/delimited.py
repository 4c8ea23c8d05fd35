"""Parse delimited files into one DataFrame of string columns, using each file's own header.

Spark's CSV reader aligns columns across files by position, provides no line numbers and is lenient about
malformed quotes. These inputs need alignment by name, line numbers and strict quoting, so fields are split
here using built-in functions, in a single query plan for any number of files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    expr,
    lit,
    transform,
)

from carereach.functions.text import quoted, normalize_column_names
from carereach.operators.covering import TILE_COLUMNS
from carereach.operators.lookup import WORKING_COLUMNS, lookup_join
from carereach.runtime import checkpoint_with_stats
from carereach.sources import filesystem
from carereach.sources.records import FileFormat, loose_files, named_like, read_records

ACTIVITY_FILE_FORMAT = FileFormat("emergencia_ipress_*.csv", ";")
REGISTER_FILE_FORMAT = FileFormat(
    "*.[cC][sS][vV]", ",", unless=ACTIVITY_FILE_FORMAT.pattern
)

# A column whose name contains one of these keywords is treated as a visit count.
VOLUME_KEYWORDS = ("total", "aten", "consul", "emerg", "prod")

# Source columns with these names get a suffix to avoid collisions with columns added by loading, cleaning and locating.
_RESERVED_NAMES = {
    *("", "file_name", "line_no", "file_year", "n_filled", "row_no"),
    *("visits", "patients", "longitud", "latitud"),
    *("fid", "geometry", "polygon_ubigeo", *TILE_COLUMNS, *WORKING_COLUMNS),
}


@dataclass(frozen=True)
class ParsedDelivery:
    """The result of parsing a batch of delimited files.

    Attributes:
        rows: `file_name`, `line_no` and the union of the loaded files' retained columns, as strings.
        columns: the retained column names, in order of first appearance.
        files: one row per file, with its header (`titles`, `names`), `n_records` and skip reason (`skipped`), if any.
        rejected: the malformed records from loaded files, with a `reason`.
        n_loaded, n_skipped: the number of files loaded and skipped.
    """

    rows: DataFrame
    columns: list[str]
    files: DataFrame
    rejected: DataFrame
    n_loaded: int
    n_skipped: int

    def file_report(self) -> DataFrame:
        """Return each file's record count, skip reason (if any) and the raw names of its dropped columns."""
        dropped_columns_sql = (
            "filter(titles, (title, i) -> names[i] IS NULL) AS dropped_columns"
        )
        return self.files.selectExpr(
            "file_name", "n_records", "skipped", dropped_columns_sql
        )


def _split_fields_sql(line: str, file_format: FileFormat) -> str:
    """Build SQL that splits a line into unquoted fields; null if a quote is unclosed or text follows a closing quote."""
    field = file_format.field_regex
    separator = file_format.separator_regex
    raw_fields_sql = f"regexp_extract_all({line} || chr({ord(file_format.separator)}), r'({field}){separator}', 1)"
    unquote_sql = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, r'{separator}')
             WHEN {line} RLIKE r'\A{field}(?:{separator}{field})*+\z' THEN transform({raw_fields_sql}, f -> {unquote_sql}) END"""


def parse_records(
    records: DataFrame, file_format: FileFormat, strict: bool
) -> ParsedDelivery:
    """Parse the records and union the files by normalized column name.

    Without `strict`, malformed records are rejected individually. With it, their whole file is skipped, and
    columns whose header contains a delimiter (a sign that the file is in another format) are dropped.
    """
    lines = records.filter("length(raw_line) > 0").selectExpr(
        "file_name", "line_no", f"decode(raw_line, '{file_format.encoding}') AS line"
    )
    split_lines = lines.selectExpr(
        "*", f"{_split_fields_sql('line', file_format)} AS fields"
    )
    files = checkpoint_with_stats(
        _describe_files(split_lines, file_format, strict), n_skipped=count("skipped")
    )
    loaded_files = files.rows.filter("skipped IS NULL")
    names = _ordered_column_names(loaded_files)

    names_array = lit(names).cast("array<string>")
    field_indexes = transform(
        names_array, lambda name: array_position("names", name).cast("int") - 1
    )
    layouts = loaded_files.select(
        "file_name",
        "header_no",
        array_size("titles").alias("width"),
        field_indexes.alias("slots"),
    )
    reject_reason_sql = """
        CASE WHEN width IS NULL THEN 'malformed header' WHEN fields IS NULL THEN 'malformed quotes'
             WHEN size(fields) > width THEN 'too many fields' END AS reason"""
    data_rows = lookup_join(
        split_lines, layouts, ["file_name"], "inner", "line_no > header_no", files.size
    ).selectExpr("*", reject_reason_sql)
    columns = [
        f"{name}(delivered)" if name in _RESERVED_NAMES else name for name in names
    ]
    value_exprs = [
        f"nullif(get(fields, slots[{i}]), '') AS {quoted(column)}"
        for i, column in enumerate(columns)
    ]
    return ParsedDelivery(
        rows=(data_rows if strict else data_rows.filter("reason IS NULL")).selectExpr(
            "file_name", "line_no", *value_exprs
        ),
        columns=columns,
        files=files.rows,
        rejected=data_rows.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line", "reason"
        ),
        n_loaded=files.size - files.figures["n_skipped"],
        n_skipped=files.figures["n_skipped"],
    )


def _describe_files(
    split_lines: DataFrame, file_format: FileFormat, strict: bool
) -> DataFrame:
    """Return one row of metadata per file.

    Only numeric values are aggregated, which avoids a sort. Headers are then joined back by line number.
    """
    aggregates = [expr("min(line_no) AS line_no"), expr("count(*) - 1 AS n_records")]
    if strict:
        aggregates.append(
            expr("max(coalesce(array_size(fields), double('inf'))) AS most_fields")
        )
    file_stats, n_files, maxima = checkpoint_with_stats(
        split_lines.groupBy("file_name").agg(*aggregates), header_no=F.max("line_no")
    )
    header_candidates = split_lines.filter(
        col("line_no") <= maxima["header_no"]
    ).selectExpr("file_name", "line_no", "fields AS titles")
    files = lookup_join(
        header_candidates, file_stats, ["file_name", "line_no"], "inner", size=n_files
    )
    files = files.withColumnRenamed("line_no", "header_no")
    files = files.withColumn("names", normalize_column_names("titles"))
    if not strict:
        return files.selectExpr("*", "CAST(NULL AS STRING) AS skipped")
    skip_reason_sql = """
        CASE WHEN most_fields = double('inf') THEN 'malformed quotes'
             WHEN most_fields > size(titles) THEN 'too many fields' END"""
    valid_names_sql = (
        "zip_with(titles, names, (title, name) -> IF(title RLIKE '[,;]', NULL, name))"
    )
    return files.withColumns(
        {"skipped": expr(skip_reason_sql), "names": expr(valid_names_sql)}
    )


def _ordered_column_names(files: DataFrame) -> list[str]:
    """Return the distinct column names across all files, ordered by first occurrence (file name, then position)."""
    occurrences = files.selectExpr(
        "file_name", "posexplode(names) AS (position, name)"
    ).filter("name IS NOT NULL")
    first_occurrences = occurrences.groupBy("name").agg(
        expr("min(struct(file_name, position)) AS first_use")
    )
    return [
        row.name
        for row in sorted(first_occurrences.collect(), key=lambda row: row.first_use)
    ]


def find_volume_column(columns: Sequence[str]) -> str | None:
    """Return the first column whose name contains one of `VOLUME_KEYWORDS`, or None."""
    return next(
        (
            name
            for name in columns
            if any(keyword in name for keyword in VOLUME_KEYWORDS)
        ),
        None,
    )


def with_file_year(df: DataFrame) -> DataFrame:
    """Add `file_year`, the part of the file name between the last underscore and `.csv`."""
    return df.selectExpr(
        "*", r"regexp_extract(file_name, r'_([^_]*)\.csv\z', 1) AS file_year"
    )


def read_activity(
    spark: SparkSession, folder: str, file_format: FileFormat = ACTIVITY_FILE_FORMAT
) -> ParsedDelivery:
    """Read the yearly activity files in `folder`. A file with any malformed line is considered unreliable and skipped."""
    records = named_like(
        read_records(spark, folder, "activity_lines", file_format), file_format.pattern
    )
    delivery = parse_records(records, file_format, strict=True)
    if delivery.n_skipped and not delivery.n_loaded:
        raise ValueError(
            f"None of the {delivery.n_skipped} activity files in {folder} could be loaded."
        )
    if not delivery.n_loaded:
        raise FileNotFoundError(
            f"{folder} has no activity file named {file_format.pattern} that holds anything."
        )
    return delivery


def read_register(
    spark: SparkSession, path: str, file_format: FileFormat = REGISTER_FILE_FORMAT
) -> ParsedDelivery:
    """Read the facility register from a single file of any name, or from all non-activity CSV files in a directory."""
    return parse_records(
        read_records(spark, path, "register_lines", file_format),
        file_format,
        strict=False,
    )


def list_unrecognised_files(spark: SparkSession, folder: str) -> list[str]:
    """List the names of files in `folder` that are not Parquet tables, register files or activity files."""
    known_paths = {
        path
        for file_format in (ACTIVITY_FILE_FORMAT, REGISTER_FILE_FORMAT)
        for path in loose_files(spark, folder, file_format)
    }
    other_paths = sorted(
        set(filesystem.glob_paths(spark, folder, "*"))
        - known_paths
        - set(filesystem.glob_paths(spark, folder, "*.parquet"))
    )
    return [
        path.rpartition("/")[2]
        for path in other_paths
        if filesystem.is_file(spark, path)
    ]
