"""Test the mixing schedule against a sequential reference scheduler and check its deviation bound."""

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from carereach.llm import mixing
from carereach.llm.mixing import SCHEDULE_COLUMNS, mix_sources, schedule_sources
from carereach.runtime import TASK_ROWS_KEY
from tests.llm.made_up import make_df


def corpus(spark, sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )


def reference_schedule(shares: dict[str, int], n_blocks: dict[str, int]) -> list[str]:
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    served, stream = Counter(), []
    while True:
        released = [
            source
            for source in weights
            if math.floor(served[source] / weights[source]) <= len(stream)
        ]
        next_source = min(
            released,
            key=lambda name: (
                math.ceil((served[name] + 1) / weights[name]),
                -weights[name],
                name,
            ),
        )
        if served[next_source] == n_blocks[next_source]:
            return stream
        served[next_source] += 1
        stream.append(next_source)


def dampen_sizes(sizes: dict[str, int]) -> dict[str, int]:
    average = sum(sizes.values()) / len(sizes)
    return {
        source: math.ceil(size * min(1, (average / size) ** 0.5))
        for source, size in sizes.items()
    }


def assert_exact_mixture(
    rows: list, shares: dict[str | None, float], sizes: dict[str | None, int]
) -> None:
    """Assert that a schedule of single-document blocks matches a sequential scheduler using unrounded weights."""
    total = sum(map(Fraction, shares.values()))
    weights = {source: Fraction(share) / total for source, share in shares.items()}
    names = sorted(weights, key=lambda name: (-weights[name], name or ""))
    pending = [(0, source_idx) for source_idx in range(len(names))]
    ready = []
    served = Counter()
    stream = []
    while True:
        while pending and pending[0][0] <= len(stream):
            source_idx = heapq.heappop(pending)[1]
            heapq.heappush(
                ready,
                (
                    math.ceil(
                        (served[names[source_idx]] + 1) / weights[names[source_idx]]
                    ),
                    source_idx,
                ),
            )
        name = names[source_idx := heapq.heappop(ready)[1]]
        if served[name] == sizes[name]:
            break
        served[name] += 1
        stream.append(name)
        heapq.heappush(pending, (math.floor(served[name] / weights[name]), source_idx))

    mixture = [row for row in rows if row["in_mixture"]]
    assert len(mixture) == len(stream)
    assert {row["position"]: row["source"] for row in mixture} == dict(
        enumerate(stream)
    )
    for row in mixture:
        weight = weights[row["source"]]
        assert all(
            abs(row["block"] + offset - (row["slot"] + offset) * weight) < 1
            for offset in (0, 1)
        )
    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert all(
        math.isclose(row["target_weight"], weights[row["source"]], rel_tol=1e-12)
        for row in rows
    )


@pytest.mark.parametrize("block_docs", [1, 3])
def test_schedule_is_earliest_deadline_first_with_deviation_below_one_block(
    spark, block_docs
):
    # Sorted by deadline alone, the heavy source would run several blocks ahead of the many light ones.
    shares = {"heavy": 11, "middle": 5, **{f"light{n}": 1 for n in range(7)}}
    n_blocks = {"heavy": 150, "middle": 52, **{f"light{n}": 12 for n in range(7)}}
    docs = corpus(spark, {source: block_docs * n for source, n in n_blocks.items()})
    weights = {source: share / 23 for source, share in shares.items()}
    rows = (
        schedule_sources(docs, weights, block_docs=block_docs)
        .orderBy("position")
        .collect()
    )
    assert (
        len({row["position"] for row in rows})
        == len({row["doc_id"] for row in rows})
        == docs.count()
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    mixture = [row for row in rows if row["in_mixture"]]
    assert [row["position"] for row in mixture] == list(range(len(mixture)))
    stream = [row["source"] for row in mixture[::block_docs]]
    assert stream == reference_schedule(shares, n_blocks)
    assert all(
        abs(stream[:t].count(name) - t * weights[name]) < 1
        for t in range(len(stream) + 1)
        for name in weights
    )


def test_hot_source_is_damped_and_ranked_consistently_across_partitions(
    spark, configure
):
    sizes = {"hot": 900, "a": 100, "b": 100, "c": 100}
    docs = corpus(spark, sizes)
    baseline_rows = sorted(schedule_sources(docs).collect())
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    partitioned_rows = (
        schedule_sources(docs).withColumn("task", spark_partition_id()).collect()
    )
    assert sorted(row[:-1] for row in partitioned_rows) == baseline_rows
    assert max(Counter(row["task"] for row in partitioned_rows).values()) < 300
    source_counts = Counter(row["source"] for row in baseline_rows if row["in_mixture"])
    assert source_counts == Counter(
        reference_schedule(sizes | {"hot": math.ceil(900 / 3**0.5)}, sizes)
    )


def test_null_ids_and_duplicate_rows_are_spread_across_partitions_with_same_schedule(
    spark, configure
):
    rows = [(None, str(n), None, "a") for n in range(400)] + [
        (7, "copy", None, "b")
    ] * 400
    docs = make_df(
        spark,
        rows + [(n, "text", None, ("a", "b", "unlisted")[n % 3]) for n in range(400)],
    )
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    baseline_rows = schedule_sources(docs, {"a": 2, "b": 1}).collect()
    configure(TASK_ROWS_KEY, 25)
    partitioned_rows = (
        schedule_sources(docs, {"a": 2, "b": 1})
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in partitioned_rows) == Counter(baseline_rows)
    assert max(Counter(row["task"] for row in partitioned_rows).values()) < 250


def test_hundreds_of_unequal_sources_keep_unrounded_weights(spark):
    sizes = {f"host{n}": 3000 // n for n in range(1, 301)}
    assert_exact_mixture(
        schedule_sources(corpus(spark, sizes)).collect(), dampen_sizes(sizes), sizes
    )


def test_long_period_weights_are_exact_across_many_windows(
    spark, monkeypatch, both_strategies
):
    monkeypatch.setattr(mixing, "_WINDOW_SLOTS", 1)
    weights = {f"host{n}": math.exp(-n / 2) for n in range(14)} | {
        f"twin{n}": math.pi / 100 for n in range(9)
    }
    sizes = {source: 40 + int(600 * weight) for source, weight in weights.items()} | {
        "twin4": 300
    }
    assert_exact_mixture(
        schedule_sources(corpus(spark, sizes), weights).collect(), weights, sizes
    )


def test_single_document_source_does_not_truncate_mixture(spark):
    assert mix_sources(corpus(spark, {"a": 3000, "b": 3000, None: 1})).count() >= 5999


def test_thousands_of_small_sources_keep_individual_weights(spark):
    sizes = {"hot": 3000, None: 1000} | {f"host{n}": 1 for n in range(4000)}
    docs = corpus(spark, sizes)
    rows = sorted(
        schedule_sources(docs, damping=0).collect(), key=lambda row: row["position"]
    )
    assert [row["position"] for row in rows if row["in_mixture"]] == list(range(8000))
    assert_exact_mixture(rows, sizes, sizes)
    assert (
        Counter(
            row["source"] for row in mix_sources(docs, {"hot": 1, None: 1}).collect()
        )[None]
        == 1000
    )


@pytest.mark.parametrize("n_light", [1999, 2000])
def test_hot_source_uses_same_damping_rule_for_any_source_count(spark, n_light):
    sizes = {"hot": 3000} | {f"host{n}": 3 for n in range(n_light)}
    rows = schedule_sources(corpus(spark, sizes)).collect()
    assert sum(row["in_mixture"] for row in rows if row["source"] == "hot") == 118
    assert_exact_mixture(rows, dampen_sizes(sizes), sizes)


@pytest.mark.parametrize("n_light", [1000, 2500])
def test_many_small_explicit_weights_do_not_dilute_large_weight(spark, n_light):
    light_sizes = {f"host{n}": 1 for n in range(n_light)}
    sizes = {"hot": 12_000} | light_sizes
    weights = {"hot": 0.9} | dict.fromkeys(light_sizes, 0.1 / n_light)
    assert_exact_mixture(
        schedule_sources(corpus(spark, sizes), weights).collect(),
        {"hot": 9 * n_light} | light_sizes,
        sizes,
    )


def test_unweighted_sources_are_excluded_and_absent_sources_are_ignored(spark):
    docs = corpus(spark, {"a": 4, None: 2, "unlisted": 3, "zero": 1})
    rows = (
        schedule_sources(docs, {"a": 2, None: 1, "zero": 0, "absent": 9})
        .orderBy("position")
        .collect()
    )
    assert [(row["position"], row["in_mixture"]) for row in rows[:4]] == [
        (None, False)
    ] * 4
    assert [row["source"] for row in rows if row["in_mixture"]] == ["a", "a", None] * 2
    with pytest.raises(ValueError, match="not negative"):
        schedule_sources(docs, {"a": -1})


def test_edge_case_rows_get_unique_positions_without_python_udfs(odd_docs):
    scheduled_df = schedule_sources(odd_docs)
    assert sorted(scheduled_df.columns) == sorted(
        {*odd_docs.columns, *SCHEDULE_COLUMNS}
    )
    assert sorted(row["position"] for row in scheduled_df.collect()) == list(
        range(odd_docs.count())
    )
    plan = scheduled_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )


def test_empty_table(no_docs):
    assert schedule_sources(no_docs).collect() == []
