"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from carereach.runtime import is_local

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Jobs have most stages in common, so a larger codegen cache lets them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parsing and geometry cost far more CPU per byte than Spark's defaults assume, so a few megabytes would
# otherwise run on a single core. Inputs that are large enough to saturate the cluster are not affected.
_SMALL_INPUT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Stored reports decompress to about 25 times their size, and a wide shuffle buffers a task's entire input.
_LARGE_INPUT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Streaming queries keep state for every row seen. At cluster scale that exceeds the heap, so store it on disk.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run may end before Spark takes a background snapshot, leaving later runs an ever longer changelog to replay.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the job defaults to an existing session without overriding the caller's settings."""
    defaults = (
        _SMALL_INPUT_SETTINGS
        | _LARGE_INPUT_SETTINGS
        | ({} if is_local(spark) else _CLUSTER_SETTINGS)
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("carereach").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
