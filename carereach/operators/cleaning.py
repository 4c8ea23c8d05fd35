"""Cleaning rules for the four input datasets. Each keeps all source columns and adds those needed downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.functions.geometry import well_formed_geometry
from carereach.functions.text import (
    count_value,
    district_code,
    first_existing_column,
    is_finite,
    number,
    population,
    quoted,
)
from carereach.operators.dedupe import (
    distinct_rows,
    drop_duplicates_keep_first,
    top_n_per_key,
)

# The country's bounding box, in degrees.
COUNTRY_LONGITUDE_RANGE = (-81.5, -68.5)
COUNTRY_LATITUDE_RANGE = (-18.5, 0.0)

# Accepted source column names for each attribute, in order of preference.
POINT_CODE_ALIASES = ("ubigeo", "cod_ubigeo", "codigou")
POPULATION_ALIASES = ("poblacion", "pob_censo", "población", "pob")
POLYGON_CODE_ALIASES = ("ubigeo", "iddist", "codccpp")
DISTRICT_NAME_ALIASES = ("distrito", "district_name", "nombdist")

VISITS_COLUMN = "nro_total_atenciones"
PATIENTS_COLUMN = "nro_total_atendidos"
# A filing is a single submission by one facility for one month. Its few rows share most of their string values.
_FILING_KEY_COLUMNS = ("codigo_unico", "file_year", "mes", "reported_at")


def in_country_bbox(lon: str = "longitud", lat: str = "latitud") -> str:
    """Return a SQL predicate for coordinates within the country's bounding box, bounds inclusive."""
    (west, east), (south, north) = COUNTRY_LONGITUDE_RANGE, COUNTRY_LATITUDE_RANGE
    return (
        f"({lon} BETWEEN {west}D AND {east}D AND {lat} BETWEEN {south}D AND {north}D)"
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def tidy_districts(layer: DataFrame) -> DataFrame:
    """Deduplicate district boundaries, add `ubigeo` and `district_name`, and set malformed geometries to null."""
    layer = lowercase_column_names(layer)
    # Hashing whole geometries is slow, so they are compared only between rows with equal attributes.
    partition_keys = ", ".join(
        [
            "true",
            *(
                quoted(name)
                for name in layer.columns
                if name not in ("fid", "geometry")
            ),
        ]
    )
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY geometry RANGE CURRENT ROW)"
    distinct = (
        layer.selectExpr("*", f"min(fid) {window} AS first_fid")
        .filter("fid = first_fid")
        .drop("first_fid")
    )
    return distinct.withColumns(
        {
            "ubigeo": district_code(
                first_existing_column(layer.columns, POLYGON_CODE_ALIASES)
            ),
            "district_name": expr(
                first_existing_column(layer.columns, DISTRICT_NAME_ALIASES)
            ),
            "geometry": well_formed_geometry(),
        }
    )


def parse_settlements(layer: DataFrame) -> DataFrame:
    """Add `longitud`, `latitud` and `poblacion`, plus a normalised `ubigeo` if the layer has a district code column."""
    layer = lowercase_column_names(layer)
    derived_columns = {
        "longitud": expr(f"IF({is_finite('geometry.lon')}, geometry.lon, NULL)"),
        "latitud": expr(f"IF({is_finite('geometry.lat')}, geometry.lat, NULL)"),
        "poblacion": population(
            first_existing_column(layer.columns, POPULATION_ALIASES)
        ),
    }
    if set(POINT_CODE_ALIASES) & set(layer.columns):
        derived_columns["ubigeo"] = district_code(
            first_existing_column(layer.columns, POINT_CODE_ALIASES)
        )
    return layer.withColumns(derived_columns)


def tidy_settlements(layer: DataFrame) -> DataFrame:
    """Deduplicate settlements by `objectid` and parse them. Rows with the same id are copies, so any can be kept."""
    return parse_settlements(top_n_per_key(layer, ["objectid"], ["objectid"]))


def parse_facilities(facilities: DataFrame) -> DataFrame:
    """Normalise `ubigeo` and parse the coordinates. The source mislabels them: `norte` is the longitude."""
    return facilities.withColumns(
        {
            "ubigeo": district_code("ubigeo"),
            "longitud": number("norte"),
            "latitud": number("este"),
        }
    )


def deduplicate_facilities(facilities: DataFrame) -> DataFrame:
    """Deduplicate and parse the facility register without validating coordinates."""
    return parse_facilities(drop_duplicates_keep_first(facilities, "row_no"))


def tidy_facilities(facilities: DataFrame) -> DataFrame:
    """Return the deduplicated facilities located within the country's bounding box."""
    return deduplicate_facilities(facilities).filter(in_country_bbox())


def parse_activity(reports: DataFrame, visits_col: str = VISITS_COLUMN) -> DataFrame:
    """Normalise `ubigeo`, and parse `mes`, `visits` (from `visits_col`) and `patients` as numbers."""
    return reports.withColumns(
        {
            "ubigeo": district_code(first_existing_column(reports.columns, ["ubigeo"])),
            "mes": count_value(first_existing_column(reports.columns, ["mes"])),
            "visits": count_value(quoted(visits_col)),
            "patients": count_value(
                first_existing_column(reports.columns, [PATIENTS_COLUMN])
            ),
        }
    )


def get_filing_key_columns(reports: DataFrame) -> list[str]:
    """Return the filing key columns that are present in `reports`."""
    return [name for name in _FILING_KEY_COLUMNS if name in reports.columns]


def clean_activity(reports: DataFrame, visits_col: str = VISITS_COLUMN) -> DataFrame:
    """Deduplicate and parse the reports. Deduplication compares raw strings, so corrections are preserved."""
    return parse_activity(
        distinct_rows(reports, get_filing_key_columns(reports)), visits_col
    )
