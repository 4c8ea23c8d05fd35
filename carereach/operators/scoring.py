"""The access score: a weighted sum of supply, activity and proximity, each min-max scaled to 0..1.

All inputs are aggregated to one row per area before scoring. The window functions in this module therefore
only cover the areas of the boundary layer, a few thousand rows regardless of input size.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from carereach.operators.ranking import quintile_class_sql, quintile_label_sql


class Weights(NamedTuple):
    """Weights of the sub-scores `fs`, `as_` and `acs` in the overall score."""

    supply: float
    activity: float
    access: float

    def score(self) -> str:
        """Return SQL for the weighted sum."""
        return " + ".join(
            f"{float(weight)!r}D * {name}"
            for weight, name in zip(self, SUB_SCORE_COLUMNS)
        )


SUB_SCORE_COLUMNS = ("fs", "as_", "acs")
BASELINE_WEIGHTS = Weights(0.33, 0.33, 0.34)
ALTERNATIVE_WEIGHTS = Weights(0.20, 0.40, 0.40)
WEIGHTINGS: Mapping[str, Weights] = {
    "baseline": BASELINE_WEIGHTS,
    "alternative": ALTERNATIVE_WEIGHTS,
}
SCORED_YEAR = "2024"
RATE_BASE = 10_000

INPUT_COLUMNS = (
    "fid",
    "ubigeo",
    "district_name",
    "n_facilities",
    "total_emergency",
    "n_pop_centers",
    "mean_dist_km",
)
RATE_COLUMNS = ("fac_per_10k", "emg_per_10k", "inv_dist")


def metrics_schema(weightings: Collection[str] = WEIGHTINGS) -> str:
    """Return the DDL schema of the district metrics for the named weightings."""
    input_fields = """fid bigint, ubigeo string, district_name string, n_facilities bigint, total_emergency double,
        n_pop_centers bigint, mean_dist_km double"""
    numeric_fields = (
        f"{name} double"
        for name in (
            *RATE_COLUMNS,
            *SUB_SCORE_COLUMNS,
            *(f"eas_{name}" for name in weightings),
        )
    )
    return ", ".join(
        [
            input_fields,
            *numeric_fields,
            *(f"quintile_{name} string" for name in weightings),
        ]
    )


def over(by: Sequence[str] = (), order: str = "") -> str:
    """Return a SQL OVER clause spanning all areas, optionally partitioned by the scenario columns in `by`."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition_clause} {order and 'ORDER BY ' + order})"


def rounded_score_sql(score: str) -> str:
    """Return SQL for a score's comparison key, with nine-decimal precision so summation order can't break a tie."""
    return f"rint(({score}) * 1e9)"


def facility_counts(facilities: DataFrame, area_col: str = "ubigeo") -> DataFrame:
    """Count the facilities in each area as `n_facilities`."""
    return facilities.groupBy(area_col).agg(expr("count(*) AS n_facilities"))


def visit_totals(activity: DataFrame, *by: str) -> DataFrame:
    """Aggregate parsed reports into `n_rows`, `n_unreadable` and `total_emergency` per group."""
    return activity.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr("count(*) - count(visits) AS n_unreadable"),
        expr("coalesce(sum(visits), 0) AS total_emergency"),
    )


def aggregate_settlements(
    settlements: DataFrame, area_col: str = "ubigeo", *extra_aggs: Column
) -> DataFrame:
    """Compute `n_pop_centers`, `mean_dist_km` and any `extra_aggs` per area."""
    return settlements.groupBy(area_col).agg(
        expr("count(*) AS n_pop_centers"),
        expr("avg(dist_nearest_km) AS mean_dist_km"),
        *extra_aggs,
    )


def join_area_stats(
    areas: DataFrame, *stats_dfs: DataFrame, on: Sequence[str] = ("ubigeo",)
) -> DataFrame:
    """Left-join statistics onto areas. Missing counts default to 0, or 1 for `n_pop_centers`, which is a divisor."""
    joined_df = reduce(
        lambda left, right: left.join(right, list(on), "left"), stats_dfs, areas
    )
    defaults = {"n_facilities": 0, "total_emergency": 0.0, "n_pop_centers": 1}
    return joined_df.fillna(
        {name: value for name, value in defaults.items() if name in joined_df.columns}
    )


def impute_median(areas: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls in a column with its exact median, and flag those rows as `imputed`."""
    filled_sql = f"coalesce({column}, median({column}) {over(by)})"
    return areas.withColumns(
        {column: expr(filled_sql), "imputed": expr(f"{column} IS NULL")}
    )


def with_rates(
    areas: DataFrame, per: str = "n_pop_centers", distance: str = "mean_dist_km"
) -> DataFrame:
    """Add the `RATE_COLUMNS`: facilities and visits per 10,000 of the `per` column, and inverse distance."""
    return areas.selectExpr(
        "*",
        f"try_divide({RATE_BASE}D * n_facilities, {per}) AS fac_per_10k",
        f"try_divide({RATE_BASE}D * total_emergency, {per}) AS emg_per_10k",
        f"1 / ({distance} + 1) AS inv_dist",
    )


def with_sub_scores(
    areas: DataFrame,
    per: str = "n_pop_centers",
    distance: str = "mean_dist_km",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the `RATE_COLUMNS` and their min-max scaled `SUB_SCORE_COLUMNS`."""
    rates_df = with_rates(areas, per, distance)

    def min_max_scale(rate_col: str) -> str:
        value_sql = f"coalesce({rate_col}, 0)"
        min_sql = f"min({value_sql}) {over(by)}"
        max_sql = f"max({value_sql}) {over(by)}"
        return (
            f"coalesce(try_divide({value_sql} - {min_sql}, {max_sql} - {min_sql}), 0)"
        )

    return rates_df.selectExpr(
        "*",
        *(
            f"{min_max_scale(rate_col)} AS {name}"
            for rate_col, name in zip(RATE_COLUMNS, SUB_SCORE_COLUMNS)
        ),
    )


def score_rank(score: str, tie: str = "fid", by: Sequence[str] = ()) -> str:
    """Return SQL for an area's rank, starting at 1 for the lowest score."""
    return f"bigint(row_number() {over(by, f'{rounded_score_sql(score)}, {tie}')})"


def score_quintile_sql(score: str, tie: str = "fid", by: Sequence[str] = ()) -> str:
    """Return SQL for an area's quintile, from 1 (most underserved) to 5."""
    return quintile_class_sql(score_rank(score, tie, by), f"count(*) {over(by)}")


def with_baseline_score(
    sub_scores_df: DataFrame, tie: str = "fid", by: Sequence[str] = ()
) -> DataFrame:
    """Add `eas_baseline` and its `quintile` to areas with sub-scores."""
    scored_df = sub_scores_df.selectExpr(
        "*", f"{BASELINE_WEIGHTS.score()} AS eas_baseline"
    )
    return scored_df.selectExpr(
        "*", f"{score_quintile_sql('eas_baseline', tie, by)} AS quintile"
    )


def score_districts(
    inputs: DataFrame, weightings: Mapping[str, Weights] = WEIGHTINGS
) -> DataFrame:
    """Return the district metrics: `INPUT_COLUMNS`, rates, sub-scores, and a score and quintile label per weighting."""
    score_exprs = [
        f"{weights.score()} AS eas_{name}" for name, weights in weightings.items()
    ]
    label_exprs = [
        f"{quintile_label_sql(score_quintile_sql(f'eas_{name}'))} AS quintile_{name}"
        for name in weightings
    ]
    return (
        with_sub_scores(inputs.select(*INPUT_COLUMNS))
        .selectExpr("*", *score_exprs)
        .selectExpr("*", *label_exprs)
    )
