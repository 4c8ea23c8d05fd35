"""Monthly time series per facility. A facility has at most one row per month, so its window partitions are small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# The natural key of a report. A later report with the same key is a correction.
REPORT_KEY_COLUMNS = ("codigo_unico", "month_start", "sexo", "edad")
HAS_FACILITY_MONTH = "codigo_unico IS NOT NULL AND month_start IS NOT NULL"


def with_series_median(
    series: DataFrame, values_sql: str, output_col: str
) -> DataFrame:
    """Add the exact median of an array of monthly values. Faster than the `median` aggregate on many short series."""
    median_sql = "(get(_sorted, int((size(_sorted) - 1) / 2)) + get(_sorted, int(size(_sorted) / 2))) / 2"
    return series.selectExpr("*", f"sort_array({values_sql}) AS _sorted").selectExpr(
        *series.columns, f"{median_sql} AS {output_col}"
    )


def with_month_start(activity: DataFrame) -> DataFrame:
    """Add `month_start`, the first day of a parsed report's month, or null if its year or month is invalid."""
    year = r"IF(file_year RLIKE r'\A(19|20)[0-9]{2}\z', int(file_year), NULL)"
    month = f"nullif(array_position(array({', '.join(f'{number}D' for number in range(1, 13))}), mes), 0)"
    return activity.selectExpr(
        "*", f"make_date({year}, int({month}), 1) AS month_start"
    )


def aggregate_facility_months(activity: DataFrame) -> DataFrame:
    """Aggregate cleaned reports per facility and month, keeping the most frequent district code."""
    by_district = (
        with_month_start(activity)
        .filter(HAS_FACILITY_MONTH)
        .groupBy("codigo_unico", "month_start", "ubigeo")
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(visits) AS visits"),
            expr("sum(patients) AS patients"),
        )
    )
    return by_district.groupBy("codigo_unico", "month_start").agg(
        expr("min(IF(ubigeo IS NULL, NULL, struct(-n_rows, ubigeo))).ubigeo AS ubigeo"),
        expr("sum(n_rows) AS n_rows"),
        expr("sum(visits) AS visits"),
        expr("sum(patients) AS patients"),
    )


def aggregate_monthly_visits(activity: DataFrame) -> DataFrame:
    """Sum only `visits` per facility and month, with one shuffle fewer than `aggregate_facility_months`."""
    by_month = (
        with_month_start(activity)
        .filter(HAS_FACILITY_MONTH)
        .groupBy("codigo_unico", "month_start")
    )
    return by_month.agg(expr("sum(visits) AS visits"))
