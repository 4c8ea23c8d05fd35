"""Scoring runs: compute and persist scores once, then build reports without rereading the raw tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carereach.functions.geometry import GEOMETRY_TYPE
from carereach.operators.scoring import (
    SCORED_YEAR,
    WEIGHTINGS,
    Weights,
    metrics_schema,
    score_districts,
)
from carereach.plans import inputs
from carereach.plans.cleaning import DISTRICTS_LAYER_PATH
from carereach.plans.scores import (
    PROCESSED_METRICS_PATH,
    district_inputs,
    write_metrics,
)
from carereach.runtime import run_concurrently
from carereach.sources.outputs import Outputs, cast_to_schema


def _read_metrics(store: Outputs) -> DataFrame:
    """Read stored metrics and cast them by column name, inferring the weightings from the `eas_*` columns."""
    raw_metrics = store.read_csv(PROCESSED_METRICS_PATH)
    weighting_names = sorted(
        column.removeprefix("eas_")
        for column in raw_metrics.columns
        if column.startswith("eas_")
    )
    return cast_to_schema(
        raw_metrics,
        metrics_schema(sorted(weighting_names, key=lambda name: name != "baseline")),
    )


class Run(NamedTuple):
    """Source of scores for reports: the `stored_run` folder if set, otherwise `year` scored under `weightings`."""

    year: str = SCORED_YEAR
    weightings: Mapping[str, Weights] = WEIGHTINGS
    stored_run: str = ""

    def metrics(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the district metrics. A missing stored run raises an error and is never recomputed."""
        if self.stored_run:
            return _read_metrics(Outputs(spark, self.stored_run))
        return score_districts(
            district_inputs(spark, data_dir, self.year), self.weightings
        )

    def districts(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the `fid` and `geometry` columns of the cleaned boundary layer."""
        if self.stored_run:
            store = Outputs(spark, self.stored_run)
            return store.read_parquet(
                DISTRICTS_LAYER_PATH, f"fid bigint, geometry {GEOMETRY_TYPE}"
            )
        return inputs.districts(spark, data_dir).select("fid", "geometry")

    def store(self, spark: SparkSession, data_dir: str, folder: str) -> "Run":
        """Write the metrics and the cleaned boundary layer to `folder`, and return a run that reads from it."""
        outputs = Outputs(spark, folder)
        run_concurrently(
            spark,
            lambda: write_metrics(self.metrics(spark, data_dir), outputs),
            lambda: outputs.write_parquet(
                inputs.districts(spark, data_dir), DISTRICTS_LAYER_PATH
            ),
        )
        return self._replace(stored_run=folder)
