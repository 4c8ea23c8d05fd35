"""Shared streaming utilities: file sources, deduplication and checkpointed execution.

Every job processes the available input and then returns. When restarted with the same output directory, it
resumes from its checkpoint. No job sets a watermark, because late data must never be dropped. State is
therefore never evicted, and is kept small by storing only each row's key or fingerprint.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carereach.session import apply_default_settings
from carereach.sources import filesystem
from carereach.sources.outputs import Outputs
from carereach.sources.tables import SCHEMAS, table_path

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    path = table_path(data_dir, table_name)
    if filesystem.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file.
        path = f"{filesystem.escape_glob(data_dir)}/{{{table_name}}}.parquet"
    return (
        apply_default_settings(spark)
        .readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each row once, in the micro-batch where it first appears. Rows with the same key must be identical.

    Spark's stateful operator sends all duplicates of a row to one task, so each Arrow batch is deduplicated
    before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    outputs: Outputs,
    checkpoint_name: str,
) -> None:
    """Call `batch_handler` with each micro-batch's new or updated rows and its batch ID until no input is left.

    The last batch may be replayed after a restart, so `batch_handler` must be idempotent per batch ID.
    """
    checkpoint_dir = outputs.path(f"checkpoints/{checkpoint_name}")
    may_be_replay = filesystem.exists(outputs.spark, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # Force evaluation: `batch_handler` skips completed writes, but state is committed only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            may_be_replay = False
        batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
