"""Build the datasets for all dashboard tables, charts, maps and findings using only stored scoring runs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from carereach.jobs import job
from carereach.operators.scoring import SCORED_YEAR, WEIGHTINGS, Weights
from carereach.plans.runs import Run
from carereach.reports import distributions, inequality, maps, tables
from carereach.runtime import run_concurrently
from carereach.sources.outputs import Outputs

_SUMMARY_SCHEMA = "report string, n_rows bigint, min_value double, mean_value double, max_value double"


def _write_with_summary(
    outputs: Outputs, name: str, rows: DataFrame, measure: str
) -> tuple:
    observation = Observation()
    measure_col = col(measure).cast("double")
    stats_expr = array(F.min(measure_col), avg(measure_col), F.max(measure_col)).alias(
        "figures"
    )
    outputs.write_csv(
        rows.observe(observation, count("*").alias("n_rows"), stats_expr),
        f"dashboard/{name}",
    )
    return name, observation.get["n_rows"], *observation.get["figures"]


@job
def report_stored_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_extremes: int = 15,
    n_underserved: int = 30,
) -> DataFrame:
    """Write all fourteen reports for the run stored in `data_dir` to `dashboard/` and return a summary of each.

    `data_dir` can be the output directory of `access_score_run`. It is not modified, and no raw tables are required.
    """
    run = Run(stored_run=data_dir)
    outputs = Outputs(spark, output_dir)
    metrics = run.metrics(spark, data_dir).coalesce(1)
    districts = run.districts(spark, data_dir)
    reports = {
        "metrics_ranked": (tables.district_ranking(metrics), "eas_baseline"),
        "top_bottom_districts": (
            tables.top_and_bottom_districts(metrics, n_extremes),
            "eas_baseline",
        ),
        "triple_deficit": (tables.low_on_all_sub_scores(metrics), "eas_baseline"),
        "underserved_matrix": (
            tables.most_underserved(metrics, n_underserved),
            "access_score",
        ),
        "score_delta": (tables.weighting_deltas(metrics), "delta"),
        "quintile_summary": (tables.quintile_means(metrics), "mean_eas"),
        "score_histogram": (distributions.histogram(metrics), "n_districts"),
        "score_density": (distributions.density(metrics), "density"),
        "choropleth_table": (maps.choropleth(districts, metrics), "shade"),
        "export_map_features": (maps.features(districts, metrics), "score"),
        "score_correlation": (inequality.weighting_agreement(metrics), "pearson"),
        "variance_share": (
            inequality.between_quintile_variance_shares(metrics),
            "between_share",
        ),
        "quintile_contrast": (inequality.quintile_gaps(metrics), "q5_to_q1"),
        "supply_concentration": (inequality.concentration_indices(metrics), "gini"),
    }
    write_tasks = (
        partial(_write_with_summary, outputs, name, *report)
        for name, report in reports.items()
    )
    return spark.createDataFrame(
        run_concurrently(spark, *write_tasks), _SUMMARY_SCHEMA
    ).coalesce(1)


@job
def dashboard_from_stored_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: str = f"2023,{SCORED_YEAR}",
    weightings: Mapping[str, Weights] = WEIGHTINGS,
    n_extremes: int = 15,
    n_underserved: int = 30,
) -> DataFrame:
    """Score each of the comma-separated `years` once, store the run in `runs/<year>`, and build its reports from there.

    Reports are written to `published/<year>`. Returns each report's row count and the min, mean and max of its
    main measure.
    """
    outputs = Outputs(spark, output_dir)

    def score_and_report(year: str) -> DataFrame:
        run_dir = (
            Run(year, weightings)
            .store(spark, data_dir, outputs.path(f"runs/{year}"))
            .stored_run
        )
        summary = report_stored_run(
            spark, run_dir, outputs.path(f"published/{year}"), n_extremes, n_underserved
        )
        return summary.select(lit(year).alias("file_year"), "*")

    unique_years = dict.fromkeys(year.strip() for year in years.split(","))
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(score_and_report, year) for year in unique_years)
        ),
    )
