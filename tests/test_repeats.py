"""Deduplication is exact, and partition sizes stay bounded as the table grows. All reports here are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, spark_partition_id

from carereach.jobs import get_all_jobs
from carereach.operators.cleaning import VISITS_COLUMN, clean_activity
from carereach.operators.dedupe import distinct_rows, distinct_with_counts
from carereach.runtime import TASK_ROWS_KEY
from carereach.session import apply_default_settings
from tests.comparing import assert_same_rows, run_reference_sql


def get_max_partition_size(df: DataFrame) -> int:
    return max(Counter(df.select(spark_partition_id()).collect()).values())


@pytest.mark.parametrize(
    ("n_reports", "remark_length"), [(5_000, 100), (50_000, 100), (2_000, 4_000)]
)
def test_partition_bytes_stay_bounded_for_longer_or_wider_tables(
    spark, configure, n_reports, remark_length
):
    configure(TASK_ROWS_KEY, 1_000)
    remark_expr = f"repeat('x', {remark_length}) AS observacion"
    clean_df = clean_activity(
        spark.range(n_reports).selectExpr(f"string(id) AS {VISITS_COLUMN}", remark_expr)
    )
    assert clean_df.count() == n_reports
    assert get_max_partition_size(clean_df) * remark_length <= 2 * 128 * 1_000


def create_reports_df(spark, facility_expr: str) -> DataFrame:
    return spark.range(3_000).selectExpr(
        f"{facility_expr} AS codigo_unico", f"string(id % 2000) AS {VISITS_COLUMN}"
    )


def test_rows_of_a_filing_share_a_partition(spark, configure):
    configure(TASK_ROWS_KEY, 100)
    clean_df = clean_activity(create_reports_df(spark, "nullif(id % 1000, 0)"))
    row_counts = Counter(
        clean_df.select("codigo_unico", spark_partition_id()).collect()
    )
    assert list(row_counts.values()) == [2] * 1_000


@pytest.mark.parametrize("crowded", ["-1", "NULL"])
def test_skewed_filing_is_spread_across_partitions(spark, configure, crowded):
    configure(TASK_ROWS_KEY, 100)
    clean_df = clean_activity(
        create_reports_df(spark, f"IF(id % 5 = 0, {crowded}, id % 1000)")
    )
    assert clean_df.count() == 2_000
    assert get_max_partition_size(clean_df) < 300


@pytest.mark.parametrize("task_rows", [10, 60, 500_000])
def test_removes_only_exact_duplicates(spark, configure, task_rows):
    configure(TASK_ROWS_KEY, task_rows)
    row_counts = {
        ("a", None): 50,
        (None, "a"): 40,
        (None, None): 50,
        ("", None): 50,
        ("a ", None): 50,
        ("A", None): 1,
    }
    df = spark.createDataFrame(
        list(Counter(row_counts).elements()), "`n. visits` string, width string"
    )
    assert sorted((row[:2] for row in distinct_rows(df).collect()), key=repr) == sorted(
        row_counts, key=repr
    )
    assert {
        row[:2]: row.copies for row in distinct_with_counts(df).collect()
    } == row_counts


@pytest.mark.parametrize(
    ("remark", "n_shuffles"), [("string(id)", 1), ("string(least(id, 100))", 2)]
)
def test_heavily_duplicated_rows_are_pre_aggregated_per_split(
    spark, configure, capsys, remark, n_shuffles
):
    configure(TASK_ROWS_KEY, 25)
    distinct_rows(spark.range(900).selectExpr(f"{remark} AS remark")).explain()
    assert capsys.readouterr().out.count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "activity_by_district",
        "clean_activity",
        "numeric_column_inference",
        "quality_counters",
    ],
)
def test_jobs_match_reference_when_reports_are_repartitioned(
    spark, country, configure, name
):
    configure(TASK_ROWS_KEY, 25)
    assert_same_rows(
        get_all_jobs()[name](spark, country).toArrow(), run_reference_sql(country, name)
    )


def test_upstream_observation_counts_each_input_row_once(spark):
    observation = Observation()
    df = (
        spark.range(9)
        .selectExpr("id % 3 AS code")
        .observe(observation, expr("count(*) AS n"))
    )
    assert (distinct_rows(df).count(), observation.get["n"]) == (3, 9)


def test_max_partition_bytes_defaults_to_16m_unless_overridden(spark):
    key = "spark.sql.files.maxPartitionBytes"
    custom_session = spark.newSession()
    custom_session.conf.set(key, "1g")
    assert [
        apply_default_settings(session).conf.get(key)
        for session in (spark.newSession(), custom_session)
    ] == ["16m", "1g"]
