"""Single-pass data profiling: count missing values and detect numeric data in string columns."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, expr, lit

from carereach.functions.text import count_value, quoted

# Identifiers that look like numbers but must keep their leading zeros.
KEY_COLUMNS = ("file_year", "ubigeo")
NUMERIC_SHARE_THRESHOLD = 0.5


def _null_counts(df: DataFrame) -> Column:
    """Return an aggregate expression that counts missing values per column. NaN counts as missing."""
    predicates = [
        f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if dtype == "double" else "")
        for name, dtype in df.dtypes
    ]
    return expr(
        f"array({', '.join(f'count_if({predicate})' for predicate in predicates)})"
    )


def _unpivot_counts(
    df: DataFrame, columns: Sequence[str], counts: Column, output_col: str
) -> DataFrame:
    totals_df = df.agg(
        expr("count(*) AS n_rows"),
        lit(list(columns)).alias("column_name"),
        counts.alias(output_col),
    )
    return totals_df.selectExpr(
        "n_rows", f"inline(arrays_zip(column_name, {output_col}))"
    ).select("column_name", "n_rows", output_col)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's `n_rows` and the column's `n_null` and `null_share`."""
    counts_df = _unpivot_counts(df, df.columns, _null_counts(df), "n_null")
    return counts_df.selectExpr("*", "try_divide(n_null, n_rows) AS null_share")


def observe_profile(df: DataFrame) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return the observed DataFrame and a function giving its row count, columns and null counts after a write."""
    observation = Observation()

    def get_summary() -> dict[str, Any]:
        # Spark prunes stages that turn out empty from the plan, which also drops their observed metrics.
        metrics = (
            observation.get
            if observation._jo.getRow().length()
            else {"rows": 0, "nulls": []}
        )
        null_counts = {name: n for name, n in zip(df.columns, metrics["nulls"]) if n}
        return {"rows": metrics["rows"], "columns": df.columns, "nulls": null_counts}

    return (
        df.observe(
            observation, expr("count(*) AS rows"), _null_counts(df).alias("nulls")
        ),
        get_summary,
    )


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the non-key string columns, which may hold numeric values."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in KEY_COLUMNS
    ]


def numeric_value_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts, per column, the values that parse as numbers."""
    return array(*(count(count_value(quoted(name))) for name in columns)).cast(
        "array<bigint>"
    )


def profile_numeric_shares(df: DataFrame) -> DataFrame:
    """Return one row per text column, with `is_numeric` true if more than half of all rows parse as numbers."""
    columns = get_text_columns(df)
    return _unpivot_counts(
        df, columns, numeric_value_counts(columns), "n_numeric"
    ).selectExpr(
        "*",
        "try_divide(n_numeric, n_rows) AS numeric_share",
        f"n_numeric > {NUMERIC_SHARE_THRESHOLD} * n_rows AS is_numeric",
    )
