"""Summary statistics, rankings and top-N tables for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.operators.scoring import (
    SUB_SCORE_COLUMNS,
    rounded_score_sql,
    over,
    score_rank,
)
from carereach.reports.weightings import unpivot_weightings

_DISTRICT_ID_COLUMNS = ("fid", "ubigeo", "district_name")


def _position(score_column: str) -> str:
    return f"bigint(row_number() {over(order=f'{rounded_score_sql(score_column)} DESC, fid')}) AS position"


def headline(metrics: DataFrame) -> DataFrame:
    """Return one row with the district count, baseline score statistics and number of codes with a leading zero."""
    return metrics.selectExpr(
        "count(*) AS n_districts",
        "avg(eas_baseline) AS mean_eas",
        "stddev_samp(eas_baseline) AS std_eas",
        "median(eas_baseline) AS median_eas",
        "count_if(startswith(ubigeo, '0')) AS n_zero_codes",
    )


def district_ranking(metrics: DataFrame) -> DataFrame:
    """Return all metrics with a `position` column that ranks districts by descending baseline score."""
    return metrics.selectExpr(_position("eas_baseline"), "*")


def top_and_bottom_districts(metrics: DataFrame, n: int = 15) -> DataFrame:
    """Return the `n` lowest- and `n` highest-scoring districts, flagging those below the median score."""
    ranked = metrics.selectExpr(
        *_DISTRICT_ID_COLUMNS,
        f"{score_rank('eas_baseline')} AS score_rank",
        "eas_baseline",
        f"median(eas_baseline) {over()} AS median_eas",
        f"count(*) {over()} AS n_districts",
    )
    stack_sql = f"stack(2, 'bottom', score_rank <= {n}, 'top', score_rank > n_districts - {n}) AS (side, listed)"
    below_median_sql = f"{rounded_score_sql('eas_baseline')} < {rounded_score_sql('median_eas')} AS below_median"
    return (
        ranked.selectExpr(stack_sql, "*", below_median_sql)
        .filter("listed")
        .drop("listed", "n_districts")
    )


def most_underserved(metrics: DataFrame, n: int = 30) -> DataFrame:
    """Return the three sub-scores of the `n` districts with the lowest baseline score."""
    return metrics.selectExpr(
        *_DISTRICT_ID_COLUMNS,
        f"{score_rank('eas_baseline')} AS score_rank",
        "fs AS facility_score",
        "as_ AS activity_score",
        "acs AS access_score",
    ).filter(f"score_rank <= {n}")


def weighting_deltas(metrics: DataFrame) -> DataFrame:
    """Compute each district's change in score and rank from the baseline to the alternative weighting."""
    deltas = metrics.selectExpr(
        *_DISTRICT_ID_COLUMNS,
        "eas_baseline",
        "eas_alternative",
        "eas_alternative - eas_baseline AS delta",
    )
    return deltas.selectExpr(
        "*",
        f"int(sign({rounded_score_sql('delta')})) AS side",
        _position("delta"),
        f"{score_rank('eas_alternative')} - {score_rank('eas_baseline')} AS rank_shift",
    )


def quintile_means(metrics: DataFrame) -> DataFrame:
    """Count districts and average their score, facility count and distance per weighting and quintile."""
    quintiles = unpivot_weightings(metrics).groupBy("spec", "quintile")
    return quintiles.agg(
        expr("count(*) AS n_districts"),
        expr("avg(score) AS mean_eas"),
        expr("avg(n_facilities) AS mean_facilities"),
        expr("avg(mean_dist_km) AS mean_dist"),
    )


def low_on_all_sub_scores(metrics: DataFrame) -> DataFrame:
    """Return the districts in the bottom quintile of every sub-score, including ties at the cutoff."""
    cutoff_rank_sql = f"(count(*) {over()} - 1) DIV 5 + 1"
    all_low_sql = " AND ".join(
        f"rank() {over(order=rounded_score_sql(name))} <= {cutoff_rank_sql}"
        for name in SUB_SCORE_COLUMNS
    )
    return (
        metrics.selectExpr(
            *_DISTRICT_ID_COLUMNS,
            *SUB_SCORE_COLUMNS,
            "eas_baseline",
            f"{all_low_sql} AS low",
        )
        .filter("low")
        .drop("low")
    )
