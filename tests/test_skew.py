"""Tests that joins, ranks and running totals stay correct and balanced under data skew."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from carereach.jobs import get_all_jobs
from carereach.operators.lookup import SALT_COLUMN, lookup_join, salt_hot_keys
from carereach.operators.ranking import (
    quintile_class_sql,
    with_global_rank,
    with_preceding_aggregate,
)
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture
def skewed(spark):
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(500).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, table, both_strategies, how):
    joined_df = lookup_join(skewed, table, ["key"], how)
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(table, "key", how).select(*joined_df.columns).collect()
    )


def test_salting_splits_and_replicates_only_hot_keys(skewed, table, beyond_broadcast):
    salted_df, replicated_df = salt_hot_keys(skewed, table, ["key"])
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        <= 50
    )
    assert {row.key for row in replicated_df.where(col(SALT_COLUMN) > 0).collect()} == {
        7,
        None,
    }


def test_tables_above_threshold_are_not_broadcast(
    skewed, table, beyond_broadcast, capsys
):
    lookup_join(skewed, table, ["key"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["district_inputs", "floating_catchment_access", "snap_unmatched_settlements"],
)
def test_jobs_match_reference_sql_without_broadcast(
    spark, country, beyond_broadcast, name
):
    assert_same_rows(
        get_all_jobs()[name](spark, country).toArrow(), run_reference_sql(country, name)
    )


def test_global_rank_is_consecutive_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_rows = with_global_rank(
        skewed.fillna(0), [desc("key"), asc("id")], "rank"
    ).collect()
    assert [
        row.rank for row in sorted(ranked_rows, key=lambda row: (-row.key, row.id))
    ] == list(range(1, 901))


@pytest.mark.parametrize("function", [sum, max])
def test_preceding_aggregate_accumulates_across_blocks(
    spark, beyond_broadcast, function
):
    df = spark.range(300).selectExpr("id", "id % 2 AS side", "id * 7 % 293 AS amount")
    for row in with_preceding_aggregate(
        df, "side", "id", function.__name__, "amount", "earlier"
    ).collect():
        assert row.earlier == function(
            [0, *(n * 7 % 293 for n in range(row.side, row.id, 2))]
        )


def test_quintile_classes_match_pandas_qcut(spark):
    ranks_df = spark.sql(
        "SELECT n, explode(sequence(1, n)) AS rank FROM explode(array(1, 2, 5, 7, 1873, 1874)) sizes(n)"
    )
    classes_pdf = ranks_df.selectExpr(
        "n", "rank", f"{quintile_class_sql('rank', 'n')} AS class"
    ).toPandas()
    for n, group in classes_pdf.groupby("n"):
        assert group["class"].tolist() == (
            [1] if n == 1 else (pd.qcut(group["rank"], 5, labels=False) + 1).tolist()
        )
