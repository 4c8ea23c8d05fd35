"""Histograms and density estimates of the scores under each weighting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.operators.scoring import over
from carereach.reports.weightings import unpivot_weightings


def _with_score_statistics(metrics: DataFrame, **statistics: str) -> DataFrame:
    """Return each score with its weighting's count (`n`), min (`low`), max (`high`) and any extra `statistics`."""
    statistics = {
        "n": "count(*)",
        "low": "min(score)",
        "high": "max(score)",
        **statistics,
    }
    window_exprs = (
        f"{statistic} {over(['spec'])} AS {name}"
        for name, statistic in statistics.items()
    )
    return unpivot_weightings(metrics).selectExpr("spec", "score", *window_exprs)


def histogram(metrics: DataFrame) -> DataFrame:
    """Count districts per score bin, including empty bins.

    The number of bins follows the Freedman-Diaconis rule, capped at twice the square root of the district
    count. Sturges' rule sets the lower bound and takes precedence over the cap.
    """
    freedman_diaconis_sql = (
        "try_divide((high - low) * cbrt(n), 2 * (quartiles[1] - quartiles[0]))"
    )
    with_bin_params = _with_score_statistics(
        metrics, quartiles="percentile(score, array(0.25, 0.75))"
    ).selectExpr(
        "spec",
        "score",
        f"IF(low = high, 1, int(ceil(greatest(log2(n) + 1, least(2 * sqrt(n), {freedman_diaconis_sql}))))) AS n_bins",
        "IF(low = high, low - 0.5D, low) AS start",
        "IF(low = high, 1, high - low) AS extent",
    )
    bins = with_bin_params.selectExpr(
        "*", "explode(sequence(1, n_bins)) AS bin"
    ).selectExpr(
        "*",
        "start + (bin - 1) * extent / n_bins AS bin_low",
        "start + bin * extent / n_bins AS bin_high",
    )
    district_count = expr(
        "count_if(score >= bin_low AND (score < bin_high OR bin = n_bins)) AS n_districts"
    )
    return bins.groupBy("spec", "bin", "bin_low", "bin_high").agg(district_count)


def density(metrics: DataFrame, n_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate (Scott's bandwidth) at `n_points` from the min to the max score."""
    non_constant = _with_score_statistics(
        metrics, deviation="stddev_samp(score)"
    ).filter("low < high")
    grid = non_constant.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS grid_no"
    ).selectExpr(
        "*",
        f"low + grid_no * (high - low) / {n_points - 1} AS x",
        "deviation * pow(n, -0.2D) AS bandwidth",
    )
    kernel_sql = (
        "exp(-pow((x - score) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    )
    curve = grid.groupBy("spec", "grid_no", "x", "bandwidth").agg(
        expr(f"avg({kernel_sql}) AS density")
    )
    return curve.withColumn("density", expr("IF(density < 1e-12, 0, density)"))
