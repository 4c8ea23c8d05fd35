"""Physical plans use the joins, pushdowns and shuffles needed to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from carereach.jobs import get_all_jobs
from carereach.operators.dedupe import top_n_per_key
from carereach.runtime import TASK_ROWS_KEY, ensure_checkpoint_dir


@pytest.fixture
def plan_of(spark, country, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's intermediate checkpoints and final result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )

    def explain_job(job_name: str, condition: str = "true") -> str:
        get_all_jobs()[job_name](spark, country).filter(condition).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "name",
    [
        "district_inputs",
        "settlements_in_zones",
        "zone_district_overlay",
        "dissolve_provinces",
    ],
)
def test_spatial_joins_are_equi_joins(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_year_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_year,2024\)", plan_of("activity_by_district")
    )


def test_year_filter_prunes_clean_activity_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: .*file_year.* = 2024",
        plan_of("clean_activity", "file_year = '2024'"),
    )


def test_nearest_facility_reads_three_columns_and_shuffles_once(plan_of):
    plan = plan_of("nearest_facility").rpartition("== Physical Plan ==")[2]
    assert (
        "ReadSchema: struct<objectid:bigint,pob_censo:string,geometry:struct<lon:double,lat:double>>"
        in plan
    )
    assert (
        len(re.findall(r"\) Exchange", plan))
        == len(re.findall(r"\) ArrowEvalPython", plan))
        == 1
    )


def test_timeliness_shuffles_filings_once_for_region_and_country_levels(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*codigo_unico.*)\)", plan_of("reporting_timeliness")
    )
    assert shuffle_keys and not any("area" in key for key in shuffle_keys)


@pytest.mark.parametrize("key", [["a"], ["a", "b"]])
def test_duplicates_are_dropped_before_shuffle(spark, capsys, key):
    top_n_per_key(
        spark.range(9).selectExpr("id", "id % 2 AS a", "id % 3 AS b"), key, ["id"]
    ).explain()
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_by_district",
        "correction_overcount",
        "nearest_reporting_facility",
        "scores_without_duplicates",
        "activity_register_reconcile",
        "choropleth_table",
        "dashboard_from_stored_runs",
        "district_inputs",
        "district_metrics",
        "district_typology",
        "export_map_features",
        "principal_component_score",
        "province_scores",
        "supply_concentration",
        "top_bottom_districts",
        "underserved_matrix",
        "underserved_regions",
        "publish_report_tables",
        "quintile_contrast",
        "quintile_summary",
    ],
)
def test_large_activity_input_is_repartitioned_before_deduplication(
    plan_of, configure, name
):
    configure(TASK_ROWS_KEY, 25)
    shuffle_origins = re.findall(
        r"observacion.*\nArguments: hashpartitioning\(.*\), (\w+)", plan_of(name)
    )
    assert set(shuffle_origins) == {"REPARTITION_BY_NUM"}


def test_checkpoints_use_shared_directory(spark):
    assert ensure_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
