"""Runtime helpers shared by all jobs: checkpointing, size limits and concurrent actions."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

BROADCAST_ROWS_KEY = "spark.carereach.broadcastRows"
TASK_ROWS_KEY = "spark.carereach.taskRows"


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "2000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which a skewed key is split across several tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in `spark.checkpoint.dir` and make sure that checkpoints go there.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="carereach-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory, so that the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class CheckpointResult(NamedTuple):
    """A checkpointed DataFrame, its row count, and the aggregates observed while it was written."""

    rows: DataFrame
    size: int
    figures: dict[str, Any]


def checkpoint_with_stats(rows: DataFrame, /, **aggregates: Column) -> CheckpointResult:
    """Checkpoint `rows`, counting them and evaluating `aggregates` in the same pass."""
    observation = Observation()
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed = checkpoint(
        rows.observe(observation, expr("count(*) AS _size"), *aliased)
    )
    stats = dict(observation.get)
    return CheckpointResult(checkpointed, stats.pop("_size"), stats)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
