"""Compute the access score at scale, replacing the windows in `scoring` with aggregates and range partitioning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
)

from carereach.operators.ranking import (
    quintile_class_sql,
    quintile_label_sql,
    with_global_rank,
)
from carereach.operators.scoring import (
    INPUT_COLUMNS,
    RATE_COLUMNS,
    SUB_SCORE_COLUMNS,
    WEIGHTINGS,
    Weights,
    rounded_score_sql,
    with_rates,
)
from carereach.runtime import checkpoint_with_stats


def _exact_median(values: DataFrame, row_count: int) -> float | None:
    ranked = with_global_rank(values, [col("value"), col("fid")], "rank")
    return (
        ranked.filter(col("rank").isin((row_count + 1) // 2, row_count // 2 + 1))
        .agg(avg("value"))
        .first()[0]
    )


def score_zones(
    inputs: DataFrame, weightings: Mapping[str, Weights] = WEIGHTINGS
) -> DataFrame:
    """Score zones, imputing missing distances with the median.

    Returns the same columns as `score_districts`, without moving all zones into a single partition.
    """
    zones, n_zones, stats = checkpoint_with_stats(
        inputs.select(*INPUT_COLUMNS), n_distances=count("mean_dist_km")
    )
    median = _exact_median(
        zones.selectExpr("fid", "mean_dist_km AS value").dropna(), stats["n_distances"]
    )
    imputed = zones.withColumn("mean_dist_km", coalesce("mean_dist_km", lit(median)))

    filled_rates = {rate: coalesce(rate, lit(0.0)) for rate in RATE_COLUMNS}
    scaling_stats = {
        rate: array(F.min(value), F.max(value) - F.min(value))
        for rate, value in filled_rates.items()
    }
    scored, _, scaling_stats = checkpoint_with_stats(
        with_rates(imputed), **scaling_stats
    )
    for rate, name in zip(RATE_COLUMNS, SUB_SCORE_COLUMNS):
        min_value, value_range = (
            lit(stat).cast("double") for stat in scaling_stats[rate]
        )
        scored = scored.withColumn(
            name,
            coalesce(try_divide(filled_rates[rate] - min_value, value_range), lit(0.0)),
        )

    scored = scored.selectExpr(
        "*",
        *(f"{weights.score()} AS eas_{name}" for name, weights in weightings.items()),
    )
    for name in weightings:
        ranked = with_global_rank(
            scored, [expr(rounded_score_sql(f"eas_{name}")), col("fid")], "rank"
        )
        label = quintile_label_sql(quintile_class_sql("rank", f"{n_zones}L"))
        scored = ranked.selectExpr(*scored.columns, f"{label} AS quintile_{name}")
    return scored
