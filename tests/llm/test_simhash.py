"""Test SimHash and Hamming distance search against brute-force implementations."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from carereach.llm.hamming import allocate_thresholds, plan_search, find_spanning_edges
from carereach.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.made_up import EDGE_CASE_ROWS, make_df, generate_prose


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_near_pairs(values, distance):
    return [
        (a, b)
        for a, b in itertools.combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def make_fingerprint_df(spark, values):
    return spark.createDataFrame(
        pa.table({"fingerprint": np.array(sorted(values), np.uint64).view(np.int64)})
    )


def test_threshold_allocation_minimises_cost_with_full_recall():
    costs = np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    valid_allocations = [
        levels for levels in itertools.product(range(5), repeat=3) if sum(levels) == 4
    ]
    for query in range(40):
        min_cost = min(
            costs[range(3), levels, query].sum() for levels in valid_allocations
        )
        assert costs[range(3), thresholds[:, query] + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition_and_queries_skip_it(spark):
    rng = random.Random(2)
    correlated_bits = range(0, 64, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    values = {rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(6000)}
    plan = plan_search(make_fingerprint_df(spark, values), len(values), 3)
    assert sorted(plan.partitions[0]) == list(correlated_bits)
    thresholds = plan.thresholds(np.array(list(values), np.uint64).view(np.int64))
    assert set(map(tuple, thresholds.T.tolist())) == {(-1, 1, 1)}


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_connected_components_match_brute_force_with_dense_cluster(
    spark, configure, distance
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(distance)
    values = {0, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(3):
            values.add(
                value := value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    values |= {value ^ rng.getrandbits(10) << 20 for _ in range(400)}
    fingerprint_df = make_fingerprint_df(spark, values)
    signed_values = [row[0] for row in fingerprint_df.collect()]
    edges = find_spanning_edges(
        fingerprint_df, len(values), distance, cell_rows=50
    ).collect()
    assert groups(signed_values, edges) == groups(
        signed_values, brute_force_near_pairs(signed_values, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    edges = find_spanning_edges(
        make_fingerprint_df(spark, range(1024)), 1024, 3
    ).collect()
    assert len(groups(range(1024), edges)) == 1
    assert len(edges) < len(brute_force_near_pairs(range(1024), 3)) / 10


def test_near_duplicate_groups_match_brute_force(spark, both_strategies):
    texts = [
        generate_prose(n // 8, 400).replace(" ka ", " xo ", n % 8) for n in range(64)
    ] + [generate_prose(0, 400).upper()] * 40
    fingerprints = [plain_simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(104), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = {
        (n, f"{fingerprints[n]:016x}", min(group))
        for group in groups(range(104), edges)
        for n in group
    }
    assert len({row[2] for row in expected}) < len(set(fingerprints))
    assert (
        set(near_duplicate_groups(make_df(spark, list(enumerate(texts)))).collect())
        == expected
    )


def test_edge_case_rows_get_expected_groups(odd_docs):
    components = [1, 1, 1, 4, 5, 6, 7, 7, 7, 9, 9, None, 1]
    expected = [
        (row[0], f"{plain_simhash(row[1]):016x}", component)
        for row, component in zip(EDGE_CASE_ROWS, components)
    ]
    assert sorted(
        map(tuple, near_duplicate_groups(odd_docs).collect()), key=str
    ) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row["doc_id"] or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        4,
        5,
        6,
        7,
        9,
        9,
    ]


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
