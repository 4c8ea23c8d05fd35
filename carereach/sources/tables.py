"""Input table schemas and readers. Each table is stored as `<name>.parquet` in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from carereach.functions.geometry import GEOMETRY_TYPE, POINT_TYPE
from carereach.operators.cleaning import (
    DISTRICT_NAME_ALIASES,
    POINT_CODE_ALIASES,
    POLYGON_CODE_ALIASES,
    POPULATION_ALIASES,
    lowercase_column_names,
)
from carereach.session import apply_default_settings
from carereach.sources import filesystem

_FACILITY_FIELDS = """
    nombre string, institucion string, categoria string, ubigeo string, direccion string,
    norte string, este string, camas string"""
RECORDS_SCHEMA = "file_name string, line_no bigint, raw_line binary"

SCHEMAS = {
    "districts": f"fid bigint, iddist string, distrito string, prov string, dep string, geometry {GEOMETRY_TYPE}",
    "settlements": f"""
        objectid bigint, nom_poblad string, fuente string, codigo string, cat_poblad string, dist string,
        prov string, dep string, cod_int string, categoria string, x double, y double, n_busqda string,
        pob_censo string, geometry {POINT_TYPE}""",
    "facilities": f"row_no bigint, codigo_unico bigint, {_FACILITY_FIELDS}",
    "emergency_activity": """
        codigo_unico bigint, file_year string, mes string, ubigeo string, razon_soc string, sector string,
        categoria string, sexo string, edad string, nro_total_atenciones string, nro_total_atendidos string,
        observacion string, reported_at timestamp""",
    "facility_updates": f"""
        update_id bigint, codigo_unico bigint, changed_at timestamp, closed boolean, {_FACILITY_FIELDS}""",
    "activity_lines": RECORDS_SCHEMA,
    "register_lines": RECORDS_SCHEMA,
    "point_features": "feature_id bigint, layer string, epsg int, feature string",
    "polygon_features": "feature_id bigint, layer string, feature string",
}

# Layer schemas vary by source. Each layer requires one column from every group; all other columns are optional.
_REQUIRED_LAYER_COLUMNS = {
    "districts": [("fid",), ("geometry",), POLYGON_CODE_ALIASES],
    "settlements": [("objectid",), ("geometry",)],
}
_COLUMN_ALIASES = {
    *POINT_CODE_ALIASES,
    *POLYGON_CODE_ALIASES,
    *POPULATION_ALIASES,
    *DISTRICT_NAME_ALIASES,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def _enforce_layer_schema(layer_df: DataFrame, table_name: str) -> DataFrame:
    """Validate and cast a layer. Code, name and population columns keep their source names for cleaning to resolve."""
    for candidates in _REQUIRED_LAYER_COLUMNS[table_name]:
        if not set(candidates) & set(layer_df.columns):
            raise ValueError(
                f"The layer {table_name} needs a column named {' or '.join(candidates)}, but has {layer_df.columns}."
            )
    types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    missing = {
        column: lit(None)
        for column in types
        if column not in {*layer_df.columns, *_COLUMN_ALIASES}
    }
    present = {
        column: col(column)
        for column in layer_df.columns
        if column in {*types, *_COLUMN_ALIASES}
    }
    return layer_df.withColumns(
        {
            name: expr.cast(types.get(name, "string"))
            for name, expr in (present | missing).items()
        }
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. The two layers may use aliases for code, name and population."""
    path = table_path(data_dir, table_name)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"This job needs the table {path}.")
    if table_name in _REQUIRED_LAYER_COLUMNS:
        return _enforce_layer_schema(
            lowercase_column_names(apply_default_settings(spark).read.parquet(path)),
            table_name,
        )
    return apply_default_settings(spark).read.schema(SCHEMAS[table_name]).parquet(path)
