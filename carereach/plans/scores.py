"""District access scores, with variants by year, population, province and weighting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from carereach.functions.text import PROVINCE_WIDTH, is_digits
from carereach.jobs import job
from carereach.operators import scoring
from carereach.operators.ranking import quintile_class_sql
from carereach.operators.scoring import SCORED_YEAR, WEIGHTINGS, Weights
from carereach.plans import inputs
from carereach.plans.layers import Locator
from carereach.runtime import checkpoint, run_concurrently, checkpoint_with_stats
from carereach.sources.outputs import Outputs

PROCESSED_METRICS_PATH = "processed/district_metrics"
FINAL_METRICS_PATH = "final/district_metrics"
_WEIGHT_STEPS = 20
_FACILITY_CODE_COLUMNS = {"code": "ubigeo", "polygon": "polygon_ubigeo"}


def load_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the cleaned districts, located settlements and located facilities from `data_dir`."""
    districts = inputs.districts(spark, data_dir)
    locator = Locator(districts, inputs.facilities(spark, data_dir))
    return (
        districts,
        locator.settlements(inputs.load_settlement_points(spark, data_dir)),
        locator.facilities(),
    )


def _load_layers_and_visits(
    spark: SparkSession, data_dir: str, year: str
) -> tuple[DataFrame, ...]:
    """Load the three layers and one year's visit totals per code, aggregating visits while the indexes are built."""
    layers, visit_totals = run_concurrently(
        spark,
        lambda: load_layers(spark, data_dir),
        lambda: checkpoint(
            scoring.visit_totals(inputs.activity(spark, data_dir, year), "ubigeo")
        ),
    )
    return *layers, visit_totals


def build_district_geography(
    districts: DataFrame, located_settlements: DataFrame, located_facilities: DataFrame
) -> DataFrame:
    """Build the district inputs that don't depend on activity reports, joining the aggregates on district code."""
    area_stats = scoring.facility_counts(
        located_facilities
    ), scoring.aggregate_settlements(located_settlements)
    return scoring.join_area_stats(
        districts.select("fid", "ubigeo", "district_name"), *area_stats
    )


def with_canonical_names(districts: DataFrame) -> DataFrame:
    """Set `district_name` on all rows that share a code to the name of the row with the lowest `fid`."""
    first_name_sql = "first(district_name) OVER (PARTITION BY ubigeo ORDER BY fid)"
    return districts.withColumn(
        "district_name", expr(f"IF(ubigeo IS NULL, district_name, {first_name_sql})")
    )


def with_visits(district_geography: DataFrame, visit_totals: DataFrame) -> DataFrame:
    """Join the visit totals per code to the scoring inputs and impute missing distances."""
    joined = scoring.join_area_stats(
        district_geography, visit_totals.select("ubigeo", "total_emergency")
    )
    return with_canonical_names(scoring.impute_median(joined, "mean_dist_km"))


def load_metrics(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Compute the district metrics for `data_dir` with the default weightings, without writing them."""
    return scoring.score_districts(district_inputs(spark, data_dir, year))


def write_metrics(metrics: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the metrics as CSV to both the processed and final directories."""
    metrics = checkpoint(metrics)
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_csv(metrics, PROCESSED_METRICS_PATH),
        lambda: outputs.write_csv(metrics, FINAL_METRICS_PATH),
    )
    return metrics


@job
def activity_by_district(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Sum one year's emergency visits per district code. Corrections add to the original rows, not replace them."""
    return scoring.visit_totals(
        inputs.activity(spark, data_dir, year), "ubigeo"
    ).filter("ubigeo IS NOT NULL")


@job
def district_inputs(
    spark: SparkSession,
    data_dir: str,
    year: str = SCORED_YEAR,
    place_facilities_by: str = "code",
) -> DataFrame:
    """Aggregate facilities, visits, settlements and mean distance per district, imputing missing values.

    Facilities are assigned to districts by their reported 'code' (the default) or their containing 'polygon'.
    """
    if place_facilities_by not in _FACILITY_CODE_COLUMNS:
        raise ValueError(
            f"Facilities are placed by one of {list(_FACILITY_CODE_COLUMNS)}, not {place_facilities_by!r}."
        )
    districts, settlements, facilities, visit_totals = _load_layers_and_visits(
        spark, data_dir, year
    )
    assigned = facilities.withColumn(
        "ubigeo", col(_FACILITY_CODE_COLUMNS[place_facilities_by])
    )
    return with_visits(
        build_district_geography(districts, settlements, assigned), visit_totals
    ).select(*scoring.INPUT_COLUMNS, "imputed")


@job
def district_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: str = SCORED_YEAR,
    weightings: Mapping[str, Weights] = WEIGHTINGS,
    place_facilities_by: str = "code",
) -> DataFrame:
    """Score each district's emergency care access under each weighting, assign quintiles and write the table.

    Only one year is scored, so that facilities with a long reporting history don't outweigh new ones.
    """
    metrics = scoring.score_districts(
        district_inputs(spark, data_dir, year, place_facilities_by), weightings
    )
    return write_metrics(metrics, Outputs(spark, output_dir))


@job
def scores_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each district within each reported year and compute its year-over-year quintile change."""
    activity = inputs.activity(spark, data_dir).filter(is_digits("file_year", 4))
    visit_totals, layers = run_concurrently(
        spark,
        lambda: checkpoint_with_stats(
            scoring.visit_totals(activity, "file_year", "ubigeo"),
            years=collect_set("file_year"),
        ),
        lambda: load_layers(spark, data_dir),
    )
    years = explode(lit(list(visit_totals.figures["years"])).cast("array<string>"))
    yearly = scoring.impute_median(
        build_district_geography(*layers), "mean_dist_km"
    ).withColumn("file_year", years)
    yearly = scoring.join_area_stats(
        yearly, visit_totals.rows, on=["file_year", "ubigeo"]
    )
    scored = scoring.with_baseline_score(
        scoring.with_sub_scores(yearly, by=["file_year"]), by=["file_year"]
    )
    previous_sql = "max(quintile) OVER (PARTITION BY fid ORDER BY int(file_year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return scored.select(
        "file_year", "fid", "ubigeo", "total_emergency", "eas_baseline", "quintile"
    ).selectExpr(
        "*",
        f"{previous_sql} AS previous_quintile",
        f"quintile - {previous_sql} AS quintile_change",
    )


@job
def scores_per_population(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Score districts per capita instead of per settlement and compute the resulting quintile change."""
    districts, settlements, facilities, visit_totals = _load_layers_and_visits(
        spark, data_dir, year
    )
    settlement_stats = scoring.aggregate_settlements(
        settlements,
        "ubigeo",
        expr("sum(people) AS population"),
        expr(
            "try_divide(sum(people * dist_nearest_km), sum(nvl2(dist_nearest_km, people, 0))) AS weighted_dist_km"
        ),
    )
    joined = scoring.join_area_stats(
        districts.drop("geometry"),
        scoring.facility_counts(facilities),
        settlement_stats,
    )
    joined = with_visits(joined.fillna({"population": 0}), visit_totals)
    standard = scoring.with_baseline_score(scoring.with_sub_scores(joined))
    standard = standard.selectExpr(*joined.columns, "quintile AS standard_quintile")
    imputed = scoring.impute_median(standard, "weighted_dist_km")
    scored = scoring.with_baseline_score(
        scoring.with_sub_scores(imputed, per="population", distance="weighted_dist_km")
    )
    output_columns = (
        "fid",
        "ubigeo",
        "population",
        "fac_per_10k",
        "emg_per_10k",
        "weighted_dist_km",
        "eas_baseline",
    )
    return scored.selectExpr(
        *output_columns, "quintile", "quintile - standard_quintile AS quintile_change"
    )


@job
def province_scores(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Score provinces, assigning facilities by containing polygon. A point on an internal boundary counts once."""

    def distinct_by_province(
        df: DataFrame, code_column: str, *columns: str
    ) -> DataFrame:
        with_code = df.filter(f"{code_column} IS NOT NULL")
        return with_code.selectExpr(
            f"left({code_column}, {PROVINCE_WIDTH}) AS province", *columns
        ).distinct()

    districts, settlements, facilities, visit_totals = _load_layers_and_visits(
        spark, data_dir, year
    )
    visits_by_code = scoring.join_area_stats(
        distinct_by_province(districts, "ubigeo", "ubigeo"), visit_totals
    )
    province_stats = scoring.join_area_stats(
        visits_by_code.groupBy("province").agg(
            expr("sum(total_emergency) AS total_emergency")
        ),
        scoring.facility_counts(
            distinct_by_province(facilities, "polygon_ubigeo", "row_no"), "province"
        ),
        scoring.aggregate_settlements(
            distinct_by_province(settlements, "ubigeo", "objectid", "dist_nearest_km"),
            "province",
        ),
        on=["province"],
    )
    sub_scores = scoring.with_sub_scores(
        scoring.impute_median(province_stats, "mean_dist_km")
    )
    return scoring.with_baseline_score(sub_scores, tie="province").select(
        "province",
        "n_facilities",
        "total_emergency",
        "n_pop_centers",
        "mean_dist_km",
        "eas_baseline",
        "quintile",
    )


@job
def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each district's rank stability over a grid of all strictly positive weights in steps of 0.05."""
    weight_columns = ["supply", "activity"]
    grid = (
        load_metrics(spark, data_dir)
        .selectExpr(
            "fid",
            "ubigeo",
            *scoring.SUB_SCORE_COLUMNS,
            f"explode(sequence(1, {_WEIGHT_STEPS} - 2)) AS supply",
        )
        .selectExpr(
            "*", f"explode(sequence(1, {_WEIGHT_STEPS} - 1 - supply)) AS activity"
        )
    )
    score_sql = f"(supply * fs + activity * as_ + ({_WEIGHT_STEPS} - supply - activity) * acs) / {_WEIGHT_STEPS}"
    ranked = grid.selectExpr(
        "fid",
        "ubigeo",
        f"{scoring.score_rank(score_sql, by=weight_columns)} AS rank",
        f"count(*) {scoring.over(weight_columns)} AS n",
    )
    return ranked.groupBy("fid", "ubigeo").agg(
        expr("min(rank) AS min_rank"),
        expr("max(rank) AS max_rank"),
        expr("avg(rank) AS mean_rank"),
        expr(f"count_if({quintile_class_sql('rank', 'n')} = 1) AS n_bottom"),
        expr(f"count_if({quintile_class_sql('rank', 'n')} = 5) AS n_top"),
    )
