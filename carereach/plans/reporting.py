"""Jobs that each derive one report from the district metrics.

Each takes a `Run`. The default run computes scores from `data_dir`; with a stored run, no other input is read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carereach.jobs import job
from carereach.plans.runs import Run
from carereach.plans.scores import PROCESSED_METRICS_PATH, write_metrics
from carereach.reports import distributions, inequality, maps, tables
from carereach.runtime import checkpoint, run_concurrently
from carereach.sources.outputs import Outputs


def _write_all(outputs: Outputs, folder: str, results: dict[str, DataFrame]) -> None:
    write_tasks = (
        partial(outputs.write_csv, df, f"{folder}/{name}")
        for name, df in results.items()
    )
    run_concurrently(outputs.spark, *write_tasks)


def publish_tables(outputs: Outputs, stored_run: str = "") -> DataFrame:
    """Write the dashboard tables from a stored run (by default the one in `outputs`) and return the headline metrics."""
    metrics = Run(stored_run=stored_run or outputs.folder).metrics(
        outputs.spark, outputs.folder
    )
    report_tables = {
        "headline": tables.headline(metrics),
        "metrics_ranked": tables.district_ranking(metrics),
        "quintile_summary": tables.quintile_means(metrics),
        "score_delta": tables.weighting_deltas(metrics),
    }
    _write_all(outputs, "final", report_tables)
    return report_tables["headline"]


def publish_charts(districts: DataFrame, metrics: DataFrame, outputs: Outputs) -> None:
    """Write the datasets for the charts and the two choropleth maps."""
    choropleth = maps.choropleth(districts, metrics)
    charts = {
        "top_bottom": tables.top_and_bottom_districts(metrics),
        "score_histogram": distributions.histogram(metrics),
        "score_density": distributions.density(metrics),
        "score_scatter": tables.weighting_deltas(metrics),
        "sub_score_heatmap": tables.most_underserved(metrics),
        "map_baseline": choropleth.filter("spec = 'baseline'"),
        "map_alternative": choropleth.filter("spec = 'alternative'"),
    }
    _write_all(outputs, "charts", charts)


def publish_features(
    districts: DataFrame, metrics: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write line-delimited GeoJSON partitioned by weighting, and return the features."""
    features = checkpoint(maps.features(districts, metrics))
    outputs.write_lines(
        features.select("spec", "feature"), "map_features", folder_per="spec"
    )
    return features


@job
def publish_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run: Run = Run()
) -> DataFrame:
    """Read the stored metrics with their schema, and publish the dashboard's headline metrics and tables.

    Metrics are read from `run.stored_run` if set, otherwise from the output folder. They are computed and written
    first only if no stored run is given and that folder has none. Stored metrics are never overwritten.
    """
    outputs = Outputs(spark, output_dir)
    if not run.stored_run and not outputs.has(f"{PROCESSED_METRICS_PATH}/_SUCCESS"):
        write_metrics(run.metrics(spark, data_dir), outputs)
    return publish_tables(outputs, run.stored_run)


@job
def export_map_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run: Run = Run()
) -> DataFrame:
    """Export districts as GeoJSON with score and tooltip properties, for an interactive map of either weighting."""
    metrics = run.metrics(spark, data_dir)
    return publish_features(
        run.districts(spark, data_dir), metrics, Outputs(spark, output_dir)
    )


@job
def choropleth_table(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return every district polygon with its score and colour class, flagging those without data."""
    return maps.choropleth(run.districts(spark, data_dir), run.metrics(spark, data_dir))


@job
def metrics_ranked(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Rank all districts by score, best served first."""
    return tables.district_ranking(run.metrics(spark, data_dir))


@job
def top_bottom_districts(
    spark: SparkSession, data_dir: str, run: Run = Run(), n: int = 15
) -> DataFrame:
    """Return the `n` worst and `n` best served districts, to show the gap between them."""
    return tables.top_and_bottom_districts(run.metrics(spark, data_dir), n)


@job
def underserved_matrix(
    spark: SparkSession, data_dir: str, run: Run = Run(), n: int = 30
) -> DataFrame:
    """Return the sub-scores of the `n` most underserved districts, to show where each falls short."""
    return tables.most_underserved(run.metrics(spark, data_dir), n)


@job
def triple_deficit(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the districts in the bottom quintile on all three sub-scores: supply, activity and access."""
    return tables.low_on_all_sub_scores(run.metrics(spark, data_dir))


@job
def score_delta(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compare the two weightings per district, to show which districts gain under the alternative."""
    return tables.weighting_deltas(run.metrics(spark, data_dir))


@job
def quintile_summary(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Summarise each quintile under each weighting."""
    return tables.quintile_means(run.metrics(spark, data_dir))


@job
def score_histogram(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Count districts per score bin under each weighting, with bin edges derived from the data."""
    return distributions.histogram(run.metrics(spark, data_dir))


@job
def score_density(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compute a smoothed density estimate of the scores under each weighting."""
    return distributions.density(run.metrics(spark, data_dir))


@job
def score_correlation(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Measure the agreement between the two weightings by value, rank and quintile."""
    return inequality.weighting_agreement(run.metrics(spark, data_dir))


@job
def variance_share(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compute each metric's between-quintile share of variance, to show which best separates the quintiles."""
    return inequality.between_quintile_variance_shares(run.metrics(spark, data_dir))


@job
def quintile_contrast(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Measure the gap between the worst and best served quintiles in supply, activity, distance and score."""
    return inequality.quintile_gaps(run.metrics(spark, data_dir))


@job
def supply_concentration(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Measure the concentration of facilities, visits and scores across districts, per region and nationally."""
    return inequality.concentration_indices(run.metrics(spark, data_dir))
