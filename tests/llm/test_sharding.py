"""Test shard assignment against a running-sum reference implementation."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from carereach.llm.sharding import assign_shards, storage_order_keys, write_shards
from carereach.runtime import TASK_ROWS_KEY
from tests.llm.made_up import make_df


def reference_shards(sizes: list[int], n_shards: int) -> list[tuple[int, int]]:
    assignments = []
    shard_counts = Counter()
    offset = 0
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        assignments.append((shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_shards_are_contiguous_and_balanced_for_any_partitioning(
    spark, configure, n_partitions
):
    configure("spark.sql.shuffle.partitions", n_partitions)
    rows = [(n**3 - 500, "é" * (n * 37 % 101)) for n in range(400)]
    sizes = [len(text.encode()) + 1 for _, text in rows]
    sharded_rows = sorted(assign_shards(make_df(spark, rows[::-1]), 7).collect())
    assert [(row["shard"], row["slot"]) for row in sharded_rows] == reference_shards(
        sizes, 7
    )
    for shard in range(7):
        assert abs(
            sum(row["size"] for row in sharded_rows if row["shard"] == shard)
            - sum(sizes) / 7
        ) <= max(sizes)


def test_large_sizes_do_not_overflow_long_multiplication(spark):
    sharded_df = assign_shards(spark.range(4), 1 << 20, ["id"], size=lit(1 << 50))
    assert [row["shard"] >> 17 for row in sorted(sharded_df.collect())] == [1, 3, 5, 7]


def test_hot_key_is_spread_across_partitions(spark):
    sharded_df = assign_shards(make_df(spark, [(None, str(n)) for n in range(400)]))
    assert (
        max(
            row["count"]
            for row in sharded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 150
    )


def test_duplicate_rows_are_spread_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 8)
    configure(TASK_ROWS_KEY, 25)
    rows = sorted(
        [(n, "x" * (n % 9)) for n in range(0, 800, 2)] + [(301, "copy")] * 400
    )
    sharded_rows = (
        assign_shards(make_df(spark, rows[::-1]))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    sharded_rows.sort(key=lambda row: (row["shard"], row["slot"]))
    assert [row[:2] for row in sharded_rows] == rows
    assert [(row["shard"], row["slot"]) for row in sharded_rows] == reference_shards(
        [len(text) + 1 for _, text in rows], 8
    )
    assert max(Counter(row["task"] for row in sharded_rows).values()) < 200


def test_written_shards_preserve_storage_order(spark, tmp_path):
    docs = make_df(spark, [(n, "x" * (n % 9)) for n in range(200)])
    docs.repartitionByRange(5, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    ).write.parquet(f"{tmp_path}/in")
    stored_df = spark.read.parquet(f"{tmp_path}/in")
    write_shards(
        assign_shards(stored_df, 3, storage_order_keys(stored_df)), f"{tmp_path}/out"
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(199, -1, -1))
    assert storage_order_keys(docs) == []


def test_edge_case_rows_each_get_a_slot(odd_docs):
    sharded_df = assign_shards(odd_docs)
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        9,
        9,
    ]
    assert [row["size"] for row in rows] == [
        len((row["text"] or "").encode()) + 1 for row in rows
    ]
    assert [(row["shard"], row["slot"]) for row in rows] == reference_shards(
        [row["size"] for row in rows], 8
    )
    assert {row["key"] for row in rows} == {row["a.b"] for row in rows} == {"extra"}


def test_empty_table(no_docs):
    assert assign_shards(no_docs).collect() == []
