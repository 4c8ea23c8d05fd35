"""Output storage for a job's tables, quarantined rows and reports."""

import json
import logging
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carereach.runtime import ensure_checkpoint_dir
from carereach.sources import filesystem

log = logging.getLogger(__name__)

# Use RFC 4180 quoting with no trimming or rounding, so that tables round-trip losslessly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` by name from a DataFrame of strings and cast them to their declared types."""
    target_schema = StructType.fromDDL(schema)
    if missing := [name for name in target_schema.names if name not in df.columns]:
        raise ValueError(
            f"The stored table lacks the columns {missing}; it has {df.columns}."
        )
    return df.select(*(df[field.name].cast(field.dataType) for field in target_schema))


class Outputs:
    """Read and write named outputs under one directory. Writing to an existing name overwrites only that output.

    If no directory is given, a unique one under the shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            output_dir or f"{ensure_checkpoint_dir(spark)}/carereach-{uuid.uuid4().hex}"
        )
        if not output_dir:
            log.info("No output folder was given; using %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write_parquet(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as Parquet and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, df: DataFrame, name: str) -> None:
        """Write `df` as UTF-8 CSV with a header, dropping any `geometry` column."""
        df.drop("geometry").write.options(**_CSV_OPTIONS).csv(
            self.path(name), mode="overwrite"
        )

    def write_lines(self, lines: DataFrame, name: str, folder_per: str) -> None:
        """Write a single string column as UTF-8 lines, partitioned by the column `folder_per`."""
        lines.write.mode("overwrite").partitionBy(folder_per).text(self.path(name))

    def has(self, name: str) -> bool:
        """Return True if the named output exists."""
        return filesystem.exists(self.spark, self.path(name))

    def _existing(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(
                f"There is no table at {self.path(name)}. Run the job that writes it first."
            )
        return self.path(name)

    def read_parquet(self, name: str, schema: str) -> DataFrame:
        """Read the columns of `schema` from a table written by `write_parquet`."""
        return self.spark.read.schema(schema).parquet(self._existing(name))

    def read_csv(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table written by `write_csv`: the columns of `schema`, matched by header, or else all as strings."""
        # The default `nullValue` would also turn quoted empty strings into null.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, lineSep="\n", nullValue=chr(0xFFFF)
        )
        raw_df = reader.csv(self._existing(name), enforceSchema=False)
        return cast_to_schema(raw_df, schema) if schema else raw_df

    def quarantine(self, df: DataFrame, name: str) -> None:
        """Write rejected rows under `quarantine/` for inspection."""
        df.write.parquet(self.path(f"quarantine/{name}"), mode="overwrite")

    def report(self, name: str, stats: Mapping[str, Any]) -> None:
        """Log summary statistics and write them as JSON under `reports/`."""
        report_json = json.dumps(stats, ensure_ascii=False)
        log.info("%s: %s", name, report_json)
        filesystem.write_text(
            self.spark, self.path(f"reports/{name}.json"), report_json + "\n"
        )
