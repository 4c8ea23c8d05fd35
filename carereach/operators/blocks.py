"""Partition points into spatially compact blocks of roughly equal size.

Block boundaries come from a sample, as in range partitioning, so a dense city gets many small blocks and a
sparse region one large block. Only the sample is collected to the driver: a few rows per block, or fewer if
that would exceed the broadcast limit. Sampling affects load balance, never results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from carereach.functions.arrays import columns_to_matrix
from carereach.operators.lookup import SALT_COLUMN, salt_hot_keys
from carereach.operators.site_search import SiteGroups
from carereach.runtime import get_broadcast_row_limit, checkpoint_with_stats, task_rows

BLOCK_COLUMN = "_block"
BLOCK_LIST_TYPE = f"array<struct<{BLOCK_COLUMN}:bigint>>"
_SAMPLE_PER_BLOCK = 64
_BLOCKS_PER_CORE = 4


def partition_points(
    points: DataFrame, axes: Sequence[str], min_samples: int = 1
) -> tuple[DataFrame, SiteGroups]:
    """Return the points with `BLOCK_COLUMN` added, and the grouped sample that defines the blocks.

    Points with identical coordinates can't be split across blocks, so deduplicate them first. Each block has at
    least `min_samples` sampled points.
    """
    spark = points.sparkSession
    points, n_points, _ = checkpoint_with_stats(points)
    block_rows = min(
        task_rows(spark),
        1 + n_points // (_BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    max_sample_rows = get_broadcast_row_limit(spark) // (1 + n_points // block_rows)
    sample_rows = max(
        min(_SAMPLE_PER_BLOCK, block_rows, max_sample_rows), 4 * min_samples
    )
    sample = columns_to_matrix(
        points.select(*axes)
        .sample(min(1.0, sample_rows / block_rows), seed=0)
        .toArrow()
        .columns
    )
    blocks = SiteGroups.of(
        sample if sample.size else np.zeros((len(axes), 1)), sample_rows
    )

    def assign_block(*coordinates: pa.Array) -> pa.Array:
        return pa.array(blocks.home(columns_to_matrix(coordinates))[0])

    return (
        points.withColumn(BLOCK_COLUMN, arrow_udf(assign_block, "bigint")(*axes)),
        blocks,
    )


def cogroup_by_block(
    queries: DataFrame,
    points: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    weight: str = "1",
) -> DataFrame:
    """Apply `func` to each block's queries and points. Hot blocks are salted to spread queries by `weight`."""
    queries, points = (
        df.groupBy(BLOCK_COLUMN, SALT_COLUMN)
        for df in salt_hot_keys(queries, points, [BLOCK_COLUMN], weight)
    )
    return queries.cogroup(points).applyInArrow(func, schema)
