"""Data quality jobs that profile the raw inputs and count the rows lost in cleaning and joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carereach.functions.text import CODE_WIDTH, district_code, is_digits
from carereach.jobs import job
from carereach.operators import profile
from carereach.operators.cleaning import (
    in_country_bbox,
    parse_activity,
    parse_facilities,
)
from carereach.operators.dedupe import distinct_rows, distinct_with_counts
from carereach.operators.scoring import SCORED_YEAR
from carereach.plans import inputs
from carereach.plans.inputs import HAS_POSITION
from carereach.sources.tables import read_table

RAW_TABLES = ("districts", "settlements", "facilities", "emergency_activity")


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the missing values in every column of the four raw inputs."""
    profiles = (
        profile.profile_missing_values(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in RAW_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


@job
def numeric_column_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which string columns of the activity reports are numeric, using all distinct rows."""
    return profile.profile_numeric_shares(
        distinct_rows(read_table(spark, data_dir, "emergency_activity"))
    )


@job
def district_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the register and activity rows whose district code is valid, repairable or unusable.

    The code is the join key to districts, so 'missing', 'malformed' and 'unknown' rows generally don't
    contribute to any district's score. 'repaired' codes match after normalization.
    """

    def count_raw_codes(table_name: str) -> DataFrame:
        code_counts = (
            read_table(spark, data_dir, table_name)
            .groupBy(F.expr("ubigeo AS written"))
            .count()
        )
        return code_counts.select(
            lit(table_name).alias("table_name"),
            "*",
            district_code("written").alias("ubigeo"),
        )

    known_codes = (
        inputs.districts(spark, data_dir)
        .selectExpr("ubigeo", "true AS known")
        .distinct()
    )
    codes = (
        count_raw_codes("facilities")
        .unionByName(count_raw_codes("emergency_activity"))
        .join(known_codes, "ubigeo", "left")
    )
    state_sql = """
        CASE WHEN ubigeo IS NULL THEN 'missing' WHEN known THEN IF(written = ubigeo, 'sound', 'repaired')
             WHEN well_formed THEN 'unknown' ELSE 'malformed' END AS state"""
    by_state = codes.withColumn("well_formed", is_digits("ubigeo", CODE_WIDTH)).groupBy(
        "table_name", F.expr(state_sql)
    )
    return by_state.agg(
        F.expr("sum(count) AS n_rows"), F.expr("count(written) AS n_spellings")
    )


def _unpivot_counters(df: DataFrame, counter_exprs: Mapping[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', coalesce({expr}, 0)" for name, expr in counter_exprs.items()
    )
    return df.selectExpr(f"stack({len(counter_exprs)}, {stack_args}) AS (counter, n)")


def _facility_counters(raw_facilities: DataFrame) -> DataFrame:
    counter_exprs = {
        "facilities_raw": "sum(copies)",
        "facilities_repeated": "sum(copies - 1)",
        "facilities_no_number": f"count_if(NOT ({HAS_POSITION}))",
        "facilities_out_of_box": f"count_if({HAS_POSITION} AND NOT {in_country_bbox()})",
        "facilities_clean": f"count_if({in_country_bbox()})",
        "facilities_no_code": f"count_if({in_country_bbox()} AND ubigeo IS NULL)",
    }
    return _unpivot_counters(
        parse_facilities(distinct_with_counts(raw_facilities.drop("row_no"))),
        counter_exprs,
    )


def _settlement_counters(
    clean_settlements: DataFrame, districts: DataFrame
) -> DataFrame:
    located = inputs.district_index(districts).locate(
        clean_settlements.select("objectid", "longitud", "latitud")
    )
    match_counts = located.groupBy("objectid").agg(
        F.expr("count(fid) AS n"), F.expr(f"any({HAS_POSITION}) AS placed")
    )
    counter_exprs = {
        "settlements_clean": "count(*)",
        "settlements_no_coordinates": "count_if(NOT placed)",
        "settlements_unmatched": "count_if(placed AND n = 0)",
        "settlements_multiple": "count_if(n > 1)",
    }
    return _unpivot_counters(match_counts, counter_exprs)


def _activity_counters(
    raw_activity: DataFrame, districts: DataFrame, year: str
) -> DataFrame:
    grouped = parse_activity(distinct_with_counts(raw_activity)).groupBy(
        "ubigeo", (col("file_year") == str(year)).alias("in_year")
    )
    totals = grouped.agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS n"))
    known_codes = districts.selectExpr("ubigeo", "true AS known").distinct()
    counter_exprs = {
        "activity_raw": "sum(copies)",
        "activity_clean": "sum(n)",
        "activity_in_year": "sum(n) FILTER (WHERE in_year)",
        "activity_unknown_district": "sum(n) FILTER (WHERE in_year AND known IS NULL)",
    }
    return _unpivot_counters(totals.join(known_codes, "ubigeo", "left"), counter_exprs)


@job
def quality_counters(
    spark: SparkSession, data_dir: str, year: str = SCORED_YEAR
) -> DataFrame:
    """Count the rows dropped by cleaning or left unmatched by joins, to surface silent data loss."""
    districts = inputs.districts(spark, data_dir)
    counters = [
        _unpivot_counters(
            read_table(spark, data_dir, "districts"), {"districts_raw": "count(*)"}
        ),
        _unpivot_counters(districts, {"districts_clean": "count(*)"}),
        _unpivot_counters(
            read_table(spark, data_dir, "settlements"), {"settlements_raw": "count(*)"}
        ),
        _settlement_counters(inputs.settlements(spark, data_dir), districts),
        _facility_counters(read_table(spark, data_dir, "facilities")),
        _activity_counters(
            read_table(spark, data_dir, "emergency_activity"), districts, year
        ),
    ]
    return reduce(DataFrame.unionByName, counters)
