"""Split an ordered corpus into contiguous shards of nearly equal size in bytes.

Rows are range-partitioned. Partition totals give each partition's offset, a running sum within the partition gives
each row's global byte offset, and the byte stream is split at equal intervals. Totals and shard boundaries come
from a narrow projection of keys and sizes, so the full rows are shuffled only once. They are checkpointed only
if duplicates of one row would skew a partition; the duplicates then get unique keys and are spread across tasks.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    struct,
)

from carereach.llm.frames import pack_rows, row_hash, unpack_rows
from carereach.llm.ranges import compute_prefix_sums, with_unique_keys
from carereach.runtime import checkpoint, checkpoint_with_stats

DEFAULT_N_SHARDS = 8


def stored_size(text: Column) -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for its separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def storage_order_keys(df: DataFrame) -> list[Column]:
    """Return sort keys that restore the write order of a DataFrame read directly from Parquet, or [] for any other."""
    try:
        file_metadata = df.metadataColumn("_metadata")
        keys = [
            length(file_metadata["file_name"]),
            file_metadata["file_name"],
            file_metadata["row_index"],
        ]
        df.select(keys)
    except AnalysisException:
        return []
    return keys


def assign_shards(
    df: DataFrame,
    n_shards: int = DEFAULT_N_SHARDS,
    order: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` (the row's zero-based index in its shard), replacing existing columns of those names.

    Sorting by shard and slot gives the rows in `order`, nulls first. A row hash breaks ties, and duplicate rows
    get distinct slots. Each row goes to the shard containing its middle byte, so no shard deviates from the target
    size by more than the size of the largest row. Rows are never split, so a row larger than the target may
    leave a shard empty. `size` defaults to the `stored_size` of `text`; sizes that are null or below 1 count as 1.
    An empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = [col(key) if isinstance(key, str) else key for key in (*order, row_hash(df))]
    size = (
        stored_size(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(1))
    )
    packed = pack_rows(
        df,
        key=struct(*(key.alias(f"key_{n}") for n, key in enumerate(keys))),
        size=size,
    )

    key_sizes, _, stats = checkpoint_with_stats(packed.drop("row"), total=F.sum("size"))
    prefix_sums = compute_prefix_sums(key_sizes)
    if prefix_sums.crowded:
        packed = with_unique_keys(packed)
        key_sizes = checkpoint(packed.drop("row"))
        prefix_sums = compute_prefix_sums(key_sizes)
    shard = expr(
        f"int(CAST(2 * byte + size AS DECIMAL(20)) * {n_shards} DIV {2 * (stats['total'] or 1)})"
    )

    def with_shard(keyed: DataFrame) -> DataFrame:
        return prefix_sums.add_to(keyed).withColumn("shard", shard)

    shard_starts = checkpoint(
        with_shard(key_sizes).groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    sharded = (
        with_shard(packed)
        .join(broadcast(shard_starts), "shard")
        .withColumn("slot", col("rank") - col("first_rank"))
    )
    return unpack_rows(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new Parquet directory. Within `shard=<n>`, file name order matches slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
