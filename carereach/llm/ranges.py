"""Range partitioning with bounds that are computed once, so they stay consistent across passes and task retries."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from carereach.runtime import checkpoint, checkpoint_with_stats, task_rows

# A partition counts as skewed only if it exceeds this multiple of the average rows per task.
_SKEW_FACTOR = 2


class KeyRanges(NamedTuple):
    """`size` consecutive key ranges. The array `firsts` holds the inclusive lower bound of each."""

    firsts: Column
    size: int

    def number(self, key: Column) -> Column:
        """Return the zero-based index of the range containing `key`, using binary search."""
        steps = lit([1 << power for power in reversed(range(self.size.bit_length()))])
        return aggregate(
            steps,
            lit(0),
            lambda idx, step: when(
                get(self.firsts, idx + step) <= key, idx + step
            ).otherwise(idx),
        )


def compute_key_ranges(df: DataFrame) -> KeyRanges:
    """Split the `key` column into one range per shuffle partition, with roughly equal row counts."""
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        df.select("key")
        .repartitionByRange(n_ranges, "key")
        .withColumn("part", spark_partition_id())
    )
    min_keys = (
        partitioned.groupBy("part")
        .agg(to_json(struct(F.min("key").alias("key"))))
        .collect()
    )
    bounds_json = f"[{','.join(key for _, key in sorted(min_keys))}]"
    lower_bounds = from_json(
        lit(bounds_json), ArrayType(StructType().add("key", df.schema["key"].dataType))
    )
    return KeyRanges(lower_bounds["key"], max(len(min_keys), 1))


def checkpoint_and_detect_skew(partition_counts: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint per-partition row counts (`n_rows`) and report whether any partition is too large for one task."""
    spark = partition_counts.sparkSession
    partition_counts, _, stats = checkpoint_with_stats(
        partition_counts, largest=F.max("n_rows"), total=F.sum("n_rows")
    )
    avg_rows = (stats["total"] or 0) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return partition_counts, (stats["largest"] or 0) > max(
        _SKEW_FACTOR * avg_rows, task_rows(spark)
    )


def with_unique_keys(df: DataFrame) -> DataFrame:
    """Append a unique id to the `key` struct so ranges can split duplicate keys. Checkpointing keeps the ids stable."""
    return checkpoint(
        df.withColumn(
            "key", col("key").withField("serial", monotonically_increasing_id())
        )
    )


def _exclusive_running_sum(value_col: str, window: Window) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)


class PrefixSums(NamedTuple):
    """Ranges of `key`, with one row per range in `offsets` holding the total bytes and rows of all preceding ranges.

    `crowded` indicates skew: so many rows share a key that its range is too large for one task.
    """

    ranges: KeyRanges
    offsets: DataFrame
    crowded: bool

    def add_to(self, df: DataFrame, *tiebreak_cols: str) -> DataFrame:
        """Add `byte`, the total `size` of all preceding rows, and a one-based `rank`. `tiebreak_cols` order equal keys."""
        partitioned = df.withColumn(
            "part", self.ranges.number(col("key"))
        ).repartitionById(self.ranges.size, "part")
        window = Window.partitionBy("part").orderBy("key", *tiebreak_cols)
        sums = {
            "byte": col("byte") + _exclusive_running_sum("size", window),
            "rank": col("rank") + row_number().over(window),
        }
        return (
            partitioned.join(broadcast(self.offsets), "part")
            .withColumns(sums)
            .drop("part")
        )


def compute_prefix_sums(sizes: DataFrame) -> PrefixSums:
    """Prepare running totals of `size` ordered by `key`. `sizes` is read several times, so checkpoint it first."""
    ranges = compute_key_ranges(sizes)
    window = Window.orderBy("part")
    by_range = sizes.groupBy(ranges.number(col("key")).alias("part"))
    totals = by_range.agg(F.sum("size").alias("size"), count("*").alias("n_rows"))
    offset_cols = _exclusive_running_sum("size", window).alias(
        "byte"
    ), _exclusive_running_sum("n_rows", window).alias("rank")
    offsets, is_skewed = checkpoint_and_detect_skew(
        totals.select("part", "n_rows", *offset_cols)
    )
    return PrefixSums(ranges, offsets.drop("n_rows"), is_skewed)
