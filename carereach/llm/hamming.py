"""Link 64-bit fingerprints by Hamming distance, using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
d - m + 1. Two fingerprints within distance d are then within the threshold in at least one partition. This holds
for any such allocation, so each fingerprint uses the one with the fewest estimated candidates. Correlated bits share
a partition, which keeps the other partitions selective and lets the skewed one be skipped with a threshold of -1.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carereach.functions.arrays import slice_by_budget, run_start_mask, expand_counts
from carereach.operators.components import label_in_memory
from carereach.operators.lookup import lookup_join

FINGERPRINT_BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 50
# Partitions are kept wide enough that an average bucket holds at most 2 ** _BUCKET_BITS fingerprints.
_BUCKET_BITS = 7
_HISTOGRAM_BITS = 16
_BATCH_SIZE = 500_000


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _bits_to_ints(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], n_counts: int
) -> np.ndarray:
    """Apply `count_fn` to the bit matrix of each batch and sum its `n_counts` outputs over all fingerprints."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counts)
        for batch in batches:
            counts += count_fn(_to_bit_matrix(batch["fingerprint"].to_numpy()))
        yield pa.record_batch({"cell": np.arange(n_counts), "n": counts})

    sums = (
        fingerprints.mapInArrow(count_batches, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), n_counts)


def _count_bit_agreements(bits: np.ndarray) -> np.ndarray:
    signs = 2.0 * bits - 1
    return (signs.T @ signs).ravel()


def group_correlated_bits(agreement: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Greedily fill equal-width partitions, each time adding the unassigned bit most correlated with the members."""
    correlation = np.abs(agreement)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        members = []
        while len(members) < width:
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def _distance_histograms(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a matrix whose entry [d, v] is the fraction of fingerprints at Hamming distance exactly d from value v."""
    fractions = np.zeros((max_distance + 1, len(histogram)), np.float32)
    fractions[0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        fractions[1:] += fractions[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return fractions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each query's minimum-cost thresholds with no false negatives, by dynamic programming over the partitions.

    `costs[p, t + 1, q]` is the cost of threshold t for query q in partition p, for t from -1 to the maximum distance.
    In this zero-based indexing, a query's thresholds must sum to the last index.
    """
    n_partitions, n_levels, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        split_costs = [
            min_costs[total::-1] + cost[: total + 1] for total in range(n_levels)
        ]
        choices.append(np.stack([options.argmin(axis=0) for options in split_costs]))
        min_costs = np.stack([options.min(axis=0) for options in split_costs])
    allocation = np.full((n_partitions, n_queries), n_levels - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][
            allocation[0], np.arange(n_queries)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions, with `_distance_histograms` for the pieces of each, used to estimate candidate counts."""

    n_fingerprints: int
    max_distance: int
    partitions: list[np.ndarray]
    pieces: list[list[tuple[np.ndarray, np.ndarray]]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe radius in bits for each partition and fingerprint; -1 skips the partition."""
        bits = _to_bit_matrix(fingerprints)
        n_levels = self.max_distance + 1
        costs = np.zeros((len(self.partitions), n_levels + 1, len(fingerprints)))
        for cost, partition, pieces in zip(costs, self.partitions, self.pieces):
            fractions, *remaining = (
                histograms[:, _bits_to_ints(bits, positions)]
                for positions, histograms in pieces
            )
            for piece_fractions in remaining:
                fractions = np.stack(
                    [
                        (fractions[: d + 1] * piece_fractions[d::-1]).sum(axis=0)
                        for d in range(n_levels)
                    ]
                )
            n_probes = np.array(
                [[math.comb(len(partition), d)] for d in range(n_levels)], float
            )
            cost[1:] = (
                _PROBE_COST * n_probes + self.n_fingerprints * fractions
            ).cumsum(axis=0)
        return allocate_thresholds(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit, per fingerprint and partition, an index row for its bucket and probe rows for buckets in its radius."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for partition, thresholds in zip(
                self.partitions, self.thresholds(fingerprints)
            ):
                yield from _emit_bucket_rows(fingerprints, partition, 0, probe=False)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from _emit_bucket_rows(
                        fingerprints[thresholds == threshold],
                        partition,
                        threshold,
                        probe=True,
                    )


def _emit_bucket_rows(
    fingerprints: np.ndarray, partition: np.ndarray, radius: int, probe: bool
) -> Iterator[pa.RecordBatch]:
    bits = [1 << int(position) for position in partition]
    flip_masks = np.array(
        [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)],
        np.uint64,
    ).view(np.int64)
    complement_mask = (~np.uint64(sum(bits))).view(np.int64)
    for chunk in slice_by_budget(
        np.full(len(fingerprints), len(flip_masks)), _BATCH_SIZE
    ):
        buckets = ((fingerprints[chunk, None] ^ flip_masks) | complement_mask).ravel()
        repeated_fingerprints = fingerprints[chunk].repeat(len(flip_masks))
        yield pa.record_batch(
            {
                "bucket": buckets,
                "fingerprint": repeated_fingerprints,
                "probe": np.full(len(buckets), probe),
            }
        )


def plan_search(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> SearchPlan:
    """Choose the bit partitions and build their histograms over all fingerprints. Only counts leave the executors."""
    n_partitions = max(
        2,
        min(
            max_distance,
            FINGERPRINT_BITS // max(n_fingerprints.bit_length() - _BUCKET_BITS, 1),
        ),
    )
    partitions = group_correlated_bits(
        _aggregate_bit_counts(
            fingerprints, _count_bit_agreements, FINGERPRINT_BITS**2
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
        n_partitions,
    )
    partition_pieces = [
        np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))
        for partition in partitions
    ]
    histogram_sizes = [
        1 << len(piece) for pieces in partition_pieces for piece in pieces
    ]

    def count_values(bits: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(_bits_to_ints(bits, piece), minlength=1 << len(piece))
            for pieces in partition_pieces
            for piece in pieces
        ]
        return np.concatenate(counts)

    histograms = iter(
        np.split(
            _aggregate_bit_counts(fingerprints, count_values, sum(histogram_sizes)),
            np.cumsum(histogram_sizes),
        )
    )
    piece_histograms = [
        [
            (piece, _distance_histograms(next(histograms), max_distance))
            for piece in pieces
        ]
        for pieces in partition_pieces
    ]
    return SearchPlan(n_fingerprints, max_distance, partitions, piece_histograms)


def _in_cells(entries: DataFrame, cell_rows: int) -> DataFrame:
    """Salt the index and probe sides of skewed buckets, so that each pair of salts gets its own `cell`."""
    salt_counts = entries.groupBy("bucket").agg(
        expr(f"int(ceil(count_if(NOT probe) / {cell_rows})) AS listed"),
        expr(f"int(ceil(count_if(probe) / {cell_rows})) AS probing"),
    )
    salted = lookup_join(
        entries, salt_counts.filter("greatest(listed, probing) > 1"), ["bucket"]
    ).selectExpr(
        *entries.columns,
        "int(pmod(xxhash64(fingerprint), coalesce(IF(probe, probing, listed), 1))) AS own",
        "posexplode(array_repeat(true, coalesce(IF(probe, listed, probing), 1))) AS (other, met)",
    )
    cell_expr = "xxhash64(bucket, IF(probe, own, other), IF(probe, other, own)) AS cell"
    return salted.selectExpr(cell_expr, "fingerprint", "probe")


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = cells.searchsorted(cells[-1])
        pending = [rows[last_cell_start:]]
        yield rows[:last_cell_start]
    yield from pending


def _build_verified_forest(rows: pa.RecordBatch, max_distance: int) -> pa.Table:
    """Compare each cell's probes with the index rows sorted before them, and return a spanning forest of the matches."""
    fingerprints = rows["fingerprint"].to_numpy()
    is_probe = rows["probe"].to_numpy(zero_copy_only=False)
    is_cell_start = run_start_mask(rows["cell"].to_numpy())
    cell_idx = is_cell_start.cumsum() - 1
    cell_starts = np.flatnonzero(is_cell_start)[cell_idx[is_probe]]
    n_candidates = np.bincount(cell_idx[~is_probe], minlength=len(rows))[
        cell_idx[is_probe]
    ]
    probes = fingerprints[is_probe]
    forest = pa.table({"a": fingerprints[:0], "b": fingerprints[:0]})
    for chunk in slice_by_budget(n_candidates, _BATCH_SIZE):
        probe_idx, offsets = expand_counts(n_candidates[chunk])
        a = probes[chunk][probe_idx]
        b = fingerprints[cell_starts[chunk][probe_idx] + offsets]
        is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        edges = pa.concat_tables(
            [forest, pa.table({"a": a[is_match], "b": b[is_match]})]
        )
        forest = label_in_memory(edges).rename_columns(["a", "b"])
    return forest


def find_spanning_edges(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` holds `n_fingerprints` distinct `fingerprint` values and is read four times, so checkpoint it first.
    A cell has at most about `cell_rows` index rows and as many probes, and produces fewer edges than it has rows.
    A large cluster of near-duplicates therefore never overloads a task and is never output as all pairs.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, n_fingerprints, max_distance)
    entries = fingerprints.mapInArrow(
        plan.entries, "bucket bigint, fingerprint bigint, probe boolean"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_cells(batches):
            yield from _build_verified_forest(rows, max_distance).to_batches()

    cells = (
        _in_cells(entries, cell_rows)
        .repartition("cell")
        .sortWithinPartitions("cell", "probe")
    )
    return (
        cells.mapInArrow(verify_candidates, "a bigint, b bigint")
        .filter("a != b")
        .distinct()
    )
