"""Versioned Parquet tables for incrementally updated results.

Each version is a directory that is committed, and immutable, once Spark writes its `_SUCCESS` marker.
Writes are therefore atomic and idempotent: readers never see a partial change, and a writer can safely
retry a version after a restart.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carereach.operators.dedupe import top_n_per_key
from carereach.sources import filesystem

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self._spark = spark
        self._folder = table_dir
        self._empty = spark.createDataFrame([], schema).limit(0)

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 for a new table."""
        return max((version.number for version in self._versions()), default=-1) + 1

    def _versions(self, before: int | None = None) -> list[_Version]:
        versions = []
        for success_marker in filesystem.glob_paths(
            self._spark, self._folder, "[0-9]*-*/_SUCCESS"
        ):
            path = success_marker.removesuffix("/_SUCCESS")
            number, kind = path.rpartition("/")[2].split("-")
            versions.append(_Version(int(number), kind, path))
        return [
            version for version in versions if before is None or version.number < before
        ]

    def _load(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            return self._empty
        return self._spark.read.schema(self._empty.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, rows: DataFrame, version_number: int, kind: str) -> None:
        if all(version.number != version_number for version in self._versions()):
            writer = rows.select(*self._empty.columns).write
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(
                f"{self._folder}/{version_number:010d}-{kind}", mode="overwrite"
            )


class AppendTable(_VersionedTable):
    """An append-only table with one batch of rows per version."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append `rows`, unless `version` is already committed."""
        self._write(rows, version, _CHANGES)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read all rows, or only those from versions `since` (inclusive) to `before` (exclusive)."""
        return self._load(
            [version for version in self._versions(before) if version.number >= since]
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream. Start the stream only when there are no uncommitted versions."""
        reader = self._spark.readStream.schema(self._empty.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{filesystem.escape_glob(self._folder)}/*-{_CHANGES}")


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, using null-safe key comparison.

    An upsert writes only the changed rows, and the table is compacted into a full snapshot every
    `snapshot_every` versions to keep reads cheap. The latest row per key is kept by default. If `prefer`,
    a list of SQL sort expressions, is given, the first row in that order is kept instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        key: Sequence[str],
        prefer: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        super().__init__(spark, table_dir, schema)
        self._key = key
        self._prefer = prefer
        self._snapshot_every = snapshot_every

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version `before`."""
        live_versions = self._live_versions(before)
        if len(live_versions) <= 1:
            return self._load(live_versions)
        changes_df = self._load(live_versions[1:]).withColumn(
            "_file", col("_metadata.file_path")
        )
        deduplicated_df = top_n_per_key(
            changes_df, self._key, self._prefer or ["_file DESC"]
        ).drop("_file")
        return self._apply(deduplicated_df, self._load(live_versions[:1]))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table contents with a snapshot of `rows`."""
        self._write(rows, version, _SNAPSHOT)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert `rows`, which must be unique by key."""
        if 0 < len(self._live_versions(version)) < self._snapshot_every:
            self._write(rows, version, _CHANGES)
        else:
            self.replace(
                self._apply(rows.select(*self._empty.columns), self.read(version)),
                version,
            )

    def accumulate(self, rows: DataFrame, version: int, **agg_functions: str) -> None:
        """Merge `rows` into the running totals. Columns are summed unless overridden in `agg_functions`."""
        value_columns = [name for name in self._empty.columns if name not in self._key]
        agg_exprs = [
            expr(f"{agg_functions.get(name, 'sum')}({name}) AS {name}")
            for name in value_columns
        ]
        combined_df = self.read(version).unionByName(rows.select(*self._empty.columns))
        self.replace(combined_df.groupBy(*self._key).agg(*agg_exprs), version)

    def _apply(self, changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        if stored_df is self._empty:
            return changes_df
        if self._prefer:
            return top_n_per_key(
                stored_df.unionByName(changes_df), self._key, self._prefer
            )
        join_condition = expr(
            " AND ".join(f"stored.{name} <=> changes.{name}" for name in self._key)
        )
        return (
            stored_df.alias("stored")
            .join(changes_df.alias("changes"), join_condition, "left_anti")
            .unionByName(changes_df)
        )

    def _live_versions(self, before: int | None) -> list[_Version]:
        """Return the latest snapshot and all subsequent change versions."""
        versions = self._versions(before)
        snapshot_index = max(
            (
                index
                for index, version in enumerate(versions)
                if version.kind == _SNAPSHOT
            ),
            default=0,
        )
        return versions[snapshot_index:]
