"""Deterministic deduplication. Heavily duplicated rows are pre-aggregated, so any number of duplicates is safe."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from carereach.functions.text import quoted
from carereach.runtime import task_rows

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")

# A task's capacity is `task_rows` rows of this size, or proportionally fewer wide rows.
_NARROW_ROW_BYTES = 128
_FIELD_BYTES = 16
_SAMPLE_PER_TASK = 100
# Groups up to this fraction of a task's capacity still distribute evenly across tasks.
_SMALL_GROUP_FRACTION = 1 / 32
# The maximum that Spark's `approx_top_k` sketch allows. Up to this many sampled groups are counted exactly.
_MAX_TRACKED_GROUPS = 1_000_000


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash as two columns, to use in place of long text values when deduplicating.

    Across a trillion rows, the probability of any collision is about one in 10**15. Each value is hashed
    with its column name, and nulls are skipped, so a null hashes the same as a missing column.
    """
    hash_args = ", ".join(
        f"IF({quoted(name)} IS NULL, NULL, '{name}'), {quoted(name)}"
        for name in sorted(columns)
    )
    return [
        expr(f"xxhash64('{output_col}', {hash_args}) AS {output_col}")
        for output_col in FINGERPRINT_COLUMNS
    ]


def _estimate_task_load(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[float, float, float]:
    """Estimate the uncompressed size, highest duplicate count and largest group size, in units of task capacity."""
    rows_per_task = task_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLE_PER_TASK / rows_per_task)
    length_exprs = (
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = " + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *length_exprs])
    top_row = f"get(approx_top_k(xxhash64({', '.join(map(quoted, df.columns))}), 1), 0)"
    top_group = f"get(approx_top_k(xxhash64({', '.join(group_cols)}), 1, {_MAX_TRACKED_GROUPS}), 0)"
    stat_exprs = (
        f"coalesce({stat}, 0)"
        for stat in (f"sum({row_bytes})", f"{top_row}.count", f"{top_group}.count")
    )
    sample_bytes, max_duplicates, max_group_rows = (
        df.sample(fraction, seed=0).selectExpr(*stat_exprs).first()
    )
    samples_per_task = fraction * rows_per_task
    return (
        sample_bytes / (_NARROW_ROW_BYTES * samples_per_task),
        max_duplicates / samples_per_task,
        max_group_rows / samples_per_task,
    )


def distinct_with_counts(
    df: DataFrame, count_col: str = "copies", colocate_by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row with its count. The number of tasks scales with the data; per-task memory does not.

    A plain `groupBy` holds every row of an input split in a hash table, which for well-compressed text is many
    times the split's size. Inputs that exceed one task's capacity are therefore hash-partitioned first.
    Rows with equal `colocate_by` values are colocated, which lets the shuffle compress the text they
    share. If such a group could cause skew, the data is partitioned by all columns instead.
    `df` is read twice, first to estimate its size. The estimate affects partition balance, never results.
    """
    columns = [quoted(column) for column in df.columns]
    group_cols = [quoted(column) for column in colocate_by] or columns
    total_load, duplicate_load, group_load = _estimate_task_load(df, group_cols)
    n_partitions = max(
        math.ceil(total_load), df.sparkSession.sparkContext.defaultParallelism
    )
    partition_cols = group_cols if group_load <= _SMALL_GROUP_FRACTION else columns

    def sum_counts(counts_df: DataFrame, *extra_keys: str) -> DataFrame:
        hashed = counts_df.withColumn("_hash", F.hash(*partition_cols, *extra_keys))
        partitioned = (
            hashed.repartition(n_partitions, "_hash") if total_load > 1 else hashed
        )
        return (
            partitioned.groupBy("_hash", *columns, *extra_keys)
            .agg(F.sum(count_col).alias(count_col))
            .drop("_hash")
        )

    counted = df.withColumn(count_col, lit(1))
    if duplicate_load > 1:
        # The duplicates of a single row would overload one task, so pre-aggregate per input split.
        counted = sum_counts(
            counted.withColumn("_split", spark_partition_id()), "_split"
        )
    return sum_counts(counted)


def distinct_rows(df: DataFrame, colocate_by: Sequence[str] = ()) -> DataFrame:
    """Return the same rows as `distinct()`, optimised for large, wide tables with few duplicates."""
    return distinct_with_counts(df, "_copies", colocate_by).drop("_copies")


def drop_duplicates_keep_first(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except `order_col`, keeping the row with the lowest `order_col`."""
    columns = df.columns
    key_cols = [quoted(name) for name in columns if name != order_col]
    return (
        df.groupBy(*key_cols)
        .agg(expr(f"min({order_col}) AS {order_col}"))
        .selectExpr(*map(quoted, columns))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. `order_by` holds SQL sort expressions such as 'changed_at DESC'."""
    partition_by = ", ".join(keys)
    if len(keys) > 1:
        # Spark's fast prefix sort only uses the first column, so lead with a hash of the whole key.
        partition_by = f"xxhash64({partition_by}), {partition_by}"
    row_number_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter(f"_place <= {n}")
        .drop("_place")
    )
