"""Clean the four input tables, write them to `processed/` and report their row, column and null counts."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carereach.functions.geometry import geometry_part_counts
from carereach.functions.text import count_value, quoted
from carereach.jobs import job
from carereach.operators import profile
from carereach.operators.cleaning import (
    VISITS_COLUMN,
    deduplicate_facilities,
    get_filing_key_columns,
    in_country_bbox,
    parse_activity,
    tidy_districts,
    tidy_settlements,
)
from carereach.operators.dedupe import distinct_rows
from carereach.runtime import checkpoint, run_concurrently, checkpoint_with_stats
from carereach.sources.outputs import Outputs
from carereach.sources.tables import read_table

DISTRICTS_LAYER_PATH = "processed/districts_layer"


def _write_csv_with_profile(df: DataFrame, outputs: Outputs, name: str) -> None:
    df, get_profile = profile.observe_profile(df)
    outputs.write_csv(df, f"processed/{name}")
    outputs.report(name, get_profile())


def store_districts(raw: DataFrame, outputs: Outputs) -> DataFrame:
    """Clean the boundary layer and write it as Parquet."""
    cleaned, get_profile = profile.observe_profile(tidy_districts(raw))
    stored = outputs.write_parquet(cleaned, DISTRICTS_LAYER_PATH)
    outputs.report("districts_clean", get_profile())
    return stored


def store_settlements(raw: DataFrame, outputs: Outputs) -> DataFrame:
    """Clean the settlement layer and write it as Parquet and as CSV (without geometry)."""
    cleaned = checkpoint(tidy_settlements(raw))
    stored, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.write_parquet(cleaned, "processed/settlements_layer"),
        lambda: _write_csv_with_profile(cleaned, outputs, "settlements_clean"),
    )
    return stored


def store_facilities(raw: DataFrame, outputs: Outputs) -> DataFrame:
    """Clean the facility register, report how many rows pass coordinate validation, and write it as CSV."""
    deduplicated = checkpoint_with_stats(
        deduplicate_facilities(raw),
        with_numbers=expr("count(longitud, latitud)"),
        kept=expr(f"count_if({in_country_bbox()})"),
    )
    outputs.report(
        "facility_positions", {"distinct": deduplicated.size, **deduplicated.figures}
    )
    cleaned = deduplicated.rows.filter(in_country_bbox())
    _write_csv_with_profile(cleaned, outputs, "facilities_clean")
    return cleaned


def _stage_by_year(reports: DataFrame, outputs: Outputs) -> DataFrame:
    """Stage reports as Parquet partitioned by year, enabling partition and column pruning downstream."""
    # Prefix and URL-encode the year so that any value, even an empty string, is a valid partition directory name.
    staged = reports.withColumn("file_year", expr("'y' || url_encode(file_year)"))
    path = outputs.path("processed/activity_distinct")
    staged.write.parquet(path, mode="overwrite", partitionBy="file_year")
    stored = outputs.spark.read.schema(staged.schema).parquet(path)
    decoded = stored.withColumn("file_year", expr("url_decode(substr(file_year, 2))"))
    return decoded.selectExpr(*map(quoted, reports.columns))


def store_activity(
    raw: DataFrame, outputs: Outputs, volume: str = VISITS_COLUMN
) -> DataFrame:
    """Clean the activity reports and write them as CSV, casting mostly numeric string columns to numbers."""
    text_columns = profile.get_text_columns(raw)
    observation = Observation()
    count_exprs = F.count("*").alias("rows"), profile.numeric_value_counts(
        text_columns
    ).alias("numbers")
    deduplicated = distinct_rows(raw, get_filing_key_columns(raw))
    cleaned = parse_activity(
        _stage_by_year(deduplicated.observe(observation, *count_exprs), outputs), volume
    )
    count_threshold = profile.NUMERIC_SHARE_THRESHOLD * observation.get["rows"]
    numeric_columns = {
        name
        for name, count in zip(text_columns, observation.get["numbers"])
        if count > count_threshold
    }
    cast_exprs = {
        name: count_value(quoted(name))
        for name in profile.get_text_columns(cleaned)
        if name in numeric_columns
    }
    _write_csv_with_profile(cleaned.withColumns(cast_exprs), outputs, "activity_clean")
    return cleaned


@job
def clean_districts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate boundaries, derive each district's code and name, and write the layer.

    Returns each district with its geometry part counts, which are 0 for missing or malformed geometry.
    """
    cleaned = store_districts(
        read_table(spark, data_dir, "districts"), Outputs(spark, output_dir)
    )
    return cleaned.select("fid", "ubigeo", "district_name", *geometry_part_counts())


@job
def clean_settlements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate settlements, extract coordinates from geometry, cast population to integer, and write the layer."""
    cleaned = store_settlements(
        read_table(spark, data_dir, "settlements"), Outputs(spark, output_dir)
    )
    return cleaned.select("objectid", "nom_poblad", "longitud", "latitud", "poblacion")


@job
def clean_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate facilities, keep those in the country's bounding box, normalise codes, and write the table."""
    cleaned = store_facilities(
        read_table(spark, data_dir, "facilities"), Outputs(spark, output_dir)
    )
    return cleaned.select(
        "row_no", "codigo_unico", "nombre", "categoria", "ubigeo", "longitud", "latitud"
    )


@job
def clean_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate activity reports, normalise codes, parse counts as numbers, and write the table."""
    cleaned = store_activity(
        read_table(spark, data_dir, "emergency_activity"), Outputs(spark, output_dir)
    )
    return cleaned.select(
        "codigo_unico",
        "file_year",
        "mes",
        "ubigeo",
        "sexo",
        "edad",
        "visits",
        "patients",
        "reported_at",
    )
