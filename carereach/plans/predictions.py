"""Imputation and forecasting models. Each is fitted on its full training set using grouped aggregates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from carereach.functions.text import REGION_WIDTH
from carereach.jobs import job
from carereach.operators.effects import AdditiveEffects, Factor
from carereach.operators.monthly import (
    aggregate_facility_months,
    aggregate_monthly_visits,
    with_series_median,
)
from carereach.operators.register import CARE_LEVELS, care_level_sql
from carereach.operators.scoring import SCORED_YEAR
from carereach.plans import inputs
from carereach.plans.register import first_row_per_facility
from carereach.runtime import checkpoint, checkpoint_with_stats

_MIN_MONTHS = 6
_FORECAST_MONTHS = 6
# Clip spikes and partially reported months at this log ratio so they don't distort the seasonal effects.
_MAX_FLUCTUATION = 0.6
_RECENCY_WEIGHT_SQL = (
    "CASE WHEN age > 0 THEN 0 WHEN age = 0 THEN 3 WHEN age = -1 THEN 2 ELSE 1 END"
)


def _solve_least_squares(
    group_stats: Sequence[Row],
) -> tuple[float, list[float], list[float]]:
    """Solve for the slope, month effects and care level effects from the moments of each (month, level) group.

    Each group contributes two rows to the design matrix: one for its mean and one for its variance in size.
    """
    design = np.zeros((2, len(group_stats), 1 + 12 + 1 + len(CARE_LEVELS)))
    target = np.zeros((2, len(group_stats)))
    for i, group in enumerate(sorted(group_stats)):
        design[0, i, [0, group.month, 13 + group.level]] = np.sqrt(group.n) * np.array(
            [group.mean_size, 1, 1]
        )
        target[0, i] = np.sqrt(group.n) * group.mean_target
        if group.variance > 0:
            design[1, i, 0] = np.sqrt(group.n * group.variance)
            target[1, i] = design[1, i, 0] * group.covariance / group.variance
    coefficients = np.linalg.lstsq(np.vstack(design), target.ravel(), rcond=1e-10)[
        0
    ].tolist()
    return coefficients[0], coefficients[1:13], coefficients[13:]


@job
def expected_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model expected visits from beds, care level and month, and flag facilities reporting less than half of that.

    The model is a least-squares fit of ln(1 + visits) over all facility months.
    """
    monthly_visits = aggregate_monthly_visits(inputs.activity(spark, data_dir)).filter(
        "visits >= 0"
    )
    register = first_row_per_facility(spark, data_dir).filter("beds >= 0")
    features = register.selectExpr(
        "codigo_unico", "log1p(beds) AS size", f"{care_level_sql()} AS level"
    )
    examples = monthly_visits.selectExpr(
        "codigo_unico", "month(month_start) AS month", "log1p(visits) AS target"
    )
    examples = checkpoint(examples.join(features, "codigo_unico"))
    group_stats = examples.groupBy("month", "level").agg(
        expr("count(*) AS n"),
        expr("avg(size) AS mean_size"),
        expr("avg(target) AS mean_target"),
        expr("var_pop(size) AS variance"),
        expr("covar_pop(size, target) AS covariance"),
    )
    slope, month_effects, level_effects = _solve_least_squares(group_stats.collect())
    fitted = (
        slope * col("size")
        + lit(month_effects)[col("month") - 1]
        + lit(level_effects)[col("level")]
    )
    facility_stats = examples.groupBy("codigo_unico").agg(
        expr("count(*) AS n_months"),
        expr("avg(target) AS observed_log"),
        avg(fitted).alias("expected_log"),
    )
    return facility_stats.selectExpr(
        "*", "observed_log < expected_log - ln(2) AS under_reporting"
    )


@job
def activity_forecast(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Forecast each facility's visits for the six months after `year`, alongside its mean for `year` and the actuals.

    The forecast is the product of the facility's level, a seasonal factor and a shared year-over-year growth rate.
    Seasonality depends on climate, so it is estimated per region and shrunk toward the national estimate. The level
    is a weighted median of the facility's history, which is robust to spikes and partially reported months: months
    in `year` have weight 3, those in the previous year 2, and older ones 1. No data after `year` is used for training.
    """
    cutoff_year = int(year)
    monthly = aggregate_facility_months(inputs.activity(spark, data_dir)).filter(
        "visits IS NOT NULL"
    )
    monthly = monthly.selectExpr(
        "*", f"year(month_start) - {cutoff_year} AS age", "month(month_start) AS month"
    )
    monthly = monthly.selectExpr(
        "*", "IF(age <= 0, log1p(greatest(visits, 0)), NULL) AS logged"
    )
    facility_window = "PARTITION BY codigo_unico"
    year_window = "PARTITION BY codigo_unico, age"
    prior_year_window = f"{facility_window} ORDER BY age * 12 + month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    yearly_mean_sql = f"IF(count(*) OVER ({year_window}) >= {_MIN_MONTHS}, avg(logged) OVER ({year_window}), NULL)"
    features = monthly.selectExpr(
        "*",
        f"coalesce(mode(IF(age <= 0, left(ubigeo, {REGION_WIDTH}), NULL), true) OVER ({facility_window}), '') AS region",
        f"logged - max(logged) OVER ({prior_year_window}) AS growth",
        f"logged - {yearly_mean_sql} AS swing",
    )
    series = checkpoint_with_stats(
        features,
        growth=expr(
            f"round(avg(IF(abs(growth) < {_MAX_FLUCTUATION}, growth, NULL)), 8)"
        ),
    )
    growth = series.figures["growth"] or 0.0

    clipped_deviation_sql = (
        f"greatest(-{_MAX_FLUCTUATION}, least({_MAX_FLUCTUATION}, swing))"
    )
    factors = [Factor(["month"], prior=5), Factor(["region", "month"], prior=2)]
    seasonal_model = AdditiveEffects.fit(
        series.rows.filter("swing IS NOT NULL"), clipped_deviation_sql, factors
    )
    by_facility = seasonal_model.predict(series.rows, "season").groupBy(
        "codigo_unico", "region"
    )
    histories = by_facility.agg(
        expr(
            f"flatten(collect_list(array_repeat(logged - season - age * {growth!r}D, {_RECENCY_WEIGHT_SQL}))) AS adjusted"
        ),
        expr("avg(visits) FILTER (WHERE age = 0) AS baseline"),
        expr("count_if(age = 0) AS n_months"),
        expr(
            "map_from_entries(collect_list(struct(month, visits)) FILTER (WHERE age = 1)) AS actuals"
        ),
    )
    levels = with_series_median(
        histories.filter(f"n_months >= {_MIN_MONTHS}"), "adjusted", "level"
    )
    horizon = seasonal_model.predict(
        levels.selectExpr("*", f"explode(sequence(1, {_FORECAST_MONTHS})) AS month"),
        "season",
    )
    return horizon.selectExpr(
        "codigo_unico",
        f"make_date({cutoff_year + 1}, month, 1) AS month_start",
        "baseline",
        "try_element_at(actuals, month) AS actual",
        f"greatest(0, expm1(level + season + {growth!r}D)) AS forecast",
    )


@job
def settlement_population_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every settlement's population from its type and location, to impute missing census values.

    Settlements with a known population and an `objectid` divisible by 5 are held out with role 'test'. Log
    population is modelled as additive effects of urban/rural setting, settlement type and one-degree grid cell.
    """
    normalize_sql = "coalesce(translate(upper(trim({})), 'ÁÉÍÓÚ\N{COMBINING ACUTE ACCENT}', 'AEIOU'), '')"
    settlements = inputs.settlements(spark, data_dir).selectExpr(
        "objectid",
        "poblacion",
        "CASE WHEN poblacion <= 0 THEN 'unknown' WHEN objectid % 5 = 0 THEN 'test' ELSE 'train' END AS role",
        f"{normalize_sql.format('categoria')} AS setting",
        f"{normalize_sql.format('cat_poblad')} AS kind",
        "xxhash64(floor(longitud), floor(latitud)) AS square",
    )
    dataset = checkpoint_with_stats(
        settlements, mean=expr("round(avg(IF(role = 'train', ln(poblacion), NULL)), 8)")
    )
    mean = dataset.figures["mean"] or 0.0
    factors = [
        Factor(["setting"], prior=1),
        Factor(["setting", "kind"], prior=0.5),
        Factor(["square"], prior=100),
    ]
    model = AdditiveEffects.fit(
        dataset.rows.filter("role = 'train'"), f"ln(poblacion) - {mean!r}D", factors
    )
    prediction_sql = f"exp({mean!r}D + effect) AS predicted"
    return model.predict(dataset.rows, "effect").selectExpr(
        "objectid", "poblacion", "role", prediction_sql
    )
