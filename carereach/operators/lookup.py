"""Equi-joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from carereach.runtime import (
    get_broadcast_row_limit,
    checkpoint,
    checkpoint_with_stats,
    task_rows,
)

SALT_COLUMN = "_salt"
WORKING_COLUMNS = (SALT_COLUMN, "_row", "_shares", "_hot_key")
_MAX_HOT_KEYS = 100_000


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], weight_sql: str = "1"
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join so that no salted key in `df` greatly exceeds one task's capacity.

    Only the hot-key rows of `lookup_df` are replicated, once per salt value. A task's capacity is `task_rows`,
    but at least the total load divided by `_MAX_HOT_KEYS`, which bounds the number of keys to broadcast.
    `weight_sql` is a SQL expression for a row's cost relative to an ordinary row.
    """
    df, _, stats = checkpoint_with_stats(
        df.withColumn("_row", monotonically_increasing_id()),
        load=expr(f"sum({weight_sql})"),
    )
    task_capacity = max(
        task_rows(df.sparkSession), (stats["load"] or 0) // _MAX_HOT_KEYS
    )
    salt_counts = (
        df.groupBy(*keys)
        .agg(expr(f"int(ceil(sum({weight_sql}) / {task_capacity})) AS _shares"))
        .filter("_shares > 1")
    )
    key_struct = f"struct({', '.join(keys)})"
    hot_keys = broadcast(
        checkpoint(salt_counts.selectExpr(f"{key_struct} AS _hot_key", "_shares"))
    )

    def with_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        joined = side_df.join(hot_keys, expr(f"{key_struct} = _hot_key"), "left")
        return joined.selectExpr("*", f"{salt_sql} AS {SALT_COLUMN}").drop(
            "_hot_key", "_shares"
        )

    return (
        with_salt(
            df, "IF(_shares IS NULL, 0, int(pmod(xxhash64(_row), _shares)))"
        ).drop("_row"),
        with_salt(lookup_df, "explode(sequence(0, coalesce(_shares, 1) - 1))"),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: str = "true",
    size: int | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup_df` that has few rows per key.

    `lookup_df` is broadcast if it is small enough; otherwise a sort-merge join is used with hot keys salted.
    `size` is an upper bound on its row count; if omitted, `lookup_df` is checkpointed and counted.
    `extra_condition` is an additional SQL join predicate.
    """
    if size is None:
        lookup_df, size, _ = checkpoint_with_stats(lookup_df)
    if size <= get_broadcast_row_limit(df.sparkSession):
        strategy = "broadcast"
    else:
        df, lookup_df = salt_hot_keys(df, lookup_df, keys)
        keys, strategy = [*keys, SALT_COLUMN], "merge"
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        [
            *(f"{key} = {alias}" for key, alias in key_aliases.items()),
            f"({extra_condition})",
        ]
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(strategy), expr(condition), how
    )
    return joined.drop(SALT_COLUMN, *key_aliases.values())
