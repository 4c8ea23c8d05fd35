"""Ranks, quintiles and running aggregates computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, task_rows

# Labels for quintiles 1 to 5.
QUINTILE_LABELS = ("Q1 (Most Underserved)", "Q2", "Q3", "Q4", "Q5 (Best Served)")

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def quintile_class_sql(rank: str, n_rows: str) -> str:
    """Return SQL that maps a rank from 1 to `n_rows` to its quintile, 1 to 5.

    The rank range is split into five equal intervals, unlike `ntile`, which puts the remainder in the first buckets.
    """
    return f"int(IF({n_rows} = 1, 1, greatest(1, (5 * ({rank} - 1) + {n_rows} - 2) DIV ({n_rows} - 1))))"


def quintile_label_sql(quintile: str) -> str:
    """Return SQL that maps a quintile to its label."""
    return f"elt({quintile}, {', '.join(map(repr, QUINTILE_LABELS))})"


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given sort order, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition; only the per-partition counts
    go to a single task. Range partitioning scans its input twice, so `df` should be cheap to compute.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats_df = sorted_df.groupBy("_range").agg(
        expr("count(*) AS n"), expr("min(_id) AS first_id")
    )
    offsets_df = partition_stats_df.selectExpr(
        "_range", "sum(n) OVER (ORDER BY _range) - n - first_id + 1 AS _shift"
    )
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = lookup_join(sorted_df, offsets_df, ["_range"], size=max_partitions)
    return joined_df.selectExpr(*df.columns, f"_id + _shift AS {output_col}")


def with_preceding_aggregate(
    df: DataFrame,
    group_col: str,
    position_col: str,
    agg_func: str,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the 'sum' or 'max' of a non-negative `value_expr` over the group's preceding rows; 0 for its first row.

    `position_col` must be an integer that is unique within the group. To support groups of any size, rows are
    split into blocks by position, and each block is combined with the aggregate of the preceding blocks.
    """
    block_size = task_rows(df.sparkSession)
    blocked_df = checkpoint(
        df.selectExpr(
            "*", f"{position_col} DIV {block_size} AS _block", f"{value_expr} AS _value"
        )
    )
    block_totals_df = blocked_df.groupBy(group_col, "_block").agg(
        expr(f"{agg_func}(_value) AS _value")
    )

    def preceding_agg_sql(partition_by: str, order_by: str) -> str:
        return f"coalesce({agg_func}(_value) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}), 0)"

    prefix_df = block_totals_df.selectExpr(
        group_col, "_block", f"{preceding_agg_sql(group_col, '_block')} AS _carried"
    )
    in_block_sql = preceding_agg_sql(f"{group_col}, _block", position_col)
    combined_sql = {
        "sum": f"_carried + {in_block_sql}",
        "max": f"greatest(_carried, {in_block_sql})",
    }[agg_func]
    return blocked_df.join(prefix_df, [group_col, "_block"]).selectExpr(
        *df.columns, f"{combined_sql} AS {output_col}"
    )
