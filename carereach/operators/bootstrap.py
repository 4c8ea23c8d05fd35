"""Compute an exact bootstrap of each group's mean without moving a large group into a single task.

A group's units are hashed into buckets. A resample of n units is drawn in two steps: a multinomial allocates
the n draws to buckets, and each bucket samples that many of its own units with replacement. Every draw is
therefore uniform over the whole group. All buckets derive the same multinomial from the group's seed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, task_rows


def _bucket_sums(
    values: np.ndarray, bucket: int, sizes: np.ndarray, seed: int, n_resamples: int
) -> list[float]:
    """Return the bucket's observed sum, followed by its partial sum for each resample."""
    n_draws = np.random.default_rng([seed, 0]).multinomial(
        sizes.sum(), sizes / sizes.sum(), n_resamples
    )[:, bucket]
    bucket_rng = np.random.default_rng([seed, 1 + bucket])
    indices = bucket_rng.integers(len(values), size=n_draws.sum())
    return [
        values.sum(),
        *np.bincount(
            np.arange(n_resamples).repeat(n_draws), values[indices], n_resamples
        ),
    ]


def bootstrap_means(
    units: DataFrame,
    group_col: str,
    unit_cols: Sequence[str],
    value_col: str,
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Return `n_units` and `means` (the observed mean, then one per resample) for each non-null group.

    `unit_cols` identify a unit within its group. Null values count towards `n_units` but are excluded from means.
    """

    def resample(
        values: pa.Array, bucket_indices: pa.Array, sizes: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        rows = zip(
            values.to_numpy(False),
            bucket_indices.to_pylist(),
            sizes.to_numpy(False),
            seeds.to_pylist(),
        )
        return pa.array(
            [_bucket_sums(*row, n_resamples) for row in rows], pa.list_(pa.float64())
        )

    hashed = checkpoint(
        units.selectExpr(
            group_col,
            f"xxhash64({', '.join(unit_cols)}) AS lot",
            f"double({value_col}) AS value",
        )
    )
    units_per_bucket = max(task_rows(units.sparkSession) // n_resamples, n_resamples)
    counts = hashed.groupBy(group_col).agg(expr("count(*) AS n_units"))
    bucket_expr = f"pmod(lot, ceil(n_units / {units_per_bucket})) AS bucket"
    bucketed = lookup_join(hashed, counts, [group_col], "inner").selectExpr(
        "*", bucket_expr
    )
    buckets = bucketed.groupBy(group_col, "n_units", "bucket").agg(
        expr("sort_array(collect_list(value)) AS values")
    )
    bucket_sizes = (
        bucketed.groupBy(group_col, "bucket")
        .agg(expr("count(value) AS held"))
        .groupBy(group_col)
        .agg(
            expr("sort_array(collect_list(struct(bucket, held))) AS layout"),
            expr("sum(held) AS n_values"),
        )
    )
    bucket_index = expr("array_position(layout.bucket, bucket) - 1")
    group_seed = expr(f"xxhash64({group_col}, {seed}) >>> 1")
    partial_sums = arrow_udf(resample, "array<double>")(
        "values", bucket_index, "layout.held", group_seed
    )
    buckets_with_sizes = lookup_join(
        buckets, bucket_sizes.filter("n_values > 0"), [group_col], "inner"
    )
    means = (
        buckets_with_sizes.select(
            group_col, "n_values", posexplode(partial_sums).alias("resample", "total")
        )
        .groupBy(group_col, "resample")
        .agg(expr("sum(total) / max(n_values) AS mean"))
        .groupBy(group_col)
        .agg(expr("sort_array(collect_list(struct(resample, mean))).mean AS means"))
    )
    return counts.filter(f"{group_col} IS NOT NULL").join(means, group_col, "left")
