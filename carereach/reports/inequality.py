"""Access inequality measures, their drivers, and agreement between weightings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.functions.text import explode_area_levels
from carereach.operators.ranking import QUINTILE_LABELS
from carereach.operators.scoring import SUB_SCORE_COLUMNS, rounded_score_sql, over
from carereach.reports.weightings import get_weighting_names

_RAW_MEASURE_COLUMNS = ("n_facilities", "total_emergency", "mean_dist_km")


def _correlation_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, which yields null instead of failing if either column is constant."""
    ratio = f"covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1, least(1, {ratio})), NULL)"


def weighting_agreement(metrics: DataFrame) -> DataFrame:
    """Compare baseline and alternative scores in one row: correlations and districts with an unchanged quintile."""

    def average_rank_sql(score_column: str) -> str:
        window = over(order=rounded_score_sql(score_column))
        return f"(rank() {window} + count(*) {window}) / 2"

    ranked = metrics.selectExpr(
        "*",
        f"{average_rank_sql('eas_baseline')} AS rank_baseline",
        f"{average_rank_sql('eas_alternative')} AS rank_alternative",
    )
    return ranked.selectExpr(
        "count(*) AS n_districts",
        f"{_correlation_sql('eas_baseline', 'eas_alternative')} AS pearson",
        f"{_correlation_sql('rank_baseline', 'rank_alternative')} AS spearman",
        "count_if(quintile_baseline = quintile_alternative) AS n_same_quintile",
    )


def between_quintile_variance_shares(metrics: DataFrame) -> DataFrame:
    """Compute the between-quintile share of total variance for each weighting and measure."""
    spec_measures = [
        (spec, measure)
        for spec in get_weighting_names(metrics)
        for measure in (*_RAW_MEASURE_COLUMNS, *SUB_SCORE_COLUMNS)
    ]
    quintile_means = [
        f"nvl2({measure}, avg({measure}) {over([f'quintile_{spec}'])}, NULL) AS {spec}_{measure}"
        for spec, measure in spec_measures
    ]
    stack_args = ", ".join(
        f"""'{spec}', '{measure}',
            IF(min({measure}) < max({measure}), least(1, var_pop({spec}_{measure}) / var_pop({measure})), NULL)"""
        for spec, measure in spec_measures
    )
    stack_sql = (
        f"stack({len(spec_measures)}, {stack_args}) AS (spec, measure, between_share)"
    )
    return metrics.selectExpr("*", *quintile_means).selectExpr(stack_sql)


def quintile_gaps(metrics: DataFrame) -> DataFrame:
    """Compute the means of the worst- and best-served quintiles, and their ratios, per weighting and measure."""
    stack_rows = []
    for spec in get_weighting_names(metrics):
        for measure, column in [
            *zip(_RAW_MEASURE_COLUMNS, _RAW_MEASURE_COLUMNS),
            ("score", f"eas_{spec}"),
        ]:
            mean_exprs = (
                f"avg({column}) FILTER (WHERE quintile_{spec} = '{QUINTILE_LABELS[i]}')"
                for i in (0, -1)
            )
            stack_rows.append(f"'{spec}', '{measure}', {', '.join(mean_exprs)}")
    means = metrics.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (spec, measure, q1_mean, q5_mean)"
    )
    return means.selectExpr(
        "*",
        "try_divide(q5_mean, q1_mean) AS q5_to_q1",
        "try_divide(q1_mean, q5_mean) AS q1_to_q5",
    )


def concentration_indices(metrics: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of facilities, visits and scores, per region and for 'all'."""
    areas = metrics.select("*", explode_area_levels("region")).filter(
        "area IS NOT NULL"
    )
    unpivoted = areas.unpivot(
        "area", ["n_facilities", "total_emergency", "eas_baseline"], "measure", "value"
    )
    group_keys = ["area", "measure"]
    ranked = unpivoted.selectExpr(
        "*",
        f"row_number() {over(group_keys, 'value')} AS place",
        f"count(*) {over(group_keys)} AS n",
    )
    # Sum pairwise differences by rank: a sorted value is the larger in `place - 1` pairs and the smaller in `n - place`.
    sums = ranked.groupBy(*group_keys).agg(
        expr("count(*) AS n_districts"),
        expr("sum(value) AS total"),
        expr(
            "IF(min(value) < max(value), sum((2 * place - n - 1) * value), 0) AS differences"
        ),
        expr("sum(value) FILTER (WHERE place > n - ceil(n / 10)) AS top_tenth"),
    )
    return sums.selectExpr(
        *group_keys,
        "n_districts",
        "total",
        "IF(total > 0, differences / (n_districts * total), NULL) AS gini",
        "IF(total > 0, top_tenth / total, NULL) AS top_tenth_share",
    )
