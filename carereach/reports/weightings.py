"""Helpers for listing and unpivoting the weightings in the district metrics."""

from pyspark.sql import DataFrame


def get_weighting_names(metrics: DataFrame) -> list[str]:
    """Return the names of the weightings that have a score column in `metrics`."""
    return [
        name.removeprefix("eas_") for name in metrics.columns if name.startswith("eas_")
    ]


def unpivot_weightings(metrics: DataFrame) -> DataFrame:
    """Unpivot to one row per district and weighting, adding `spec` (the weighting name), `score` and `quintile`."""
    stack_rows = [
        f"'{name}', eas_{name}, quintile_{name}"
        for name in get_weighting_names(metrics)
    ]
    return metrics.selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (spec, score, quintile)",
    )
