"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once to select a bin, and each bin keeps its minimum hash (one permutation hashing: Li, Owen
and Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own random probe sequence (optimal
densification: Shrivastava, ICML 2017). Only the low bits of each bin are stored (b-bit MinHash: Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from carereach.llm.text import mix64, map_text_batches, make_shingles, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max


def probe_sequences(n_bins: int) -> np.ndarray:
    """Return a matrix whose row i is the probe order for bin i: a permutation of all bins that starts with i."""
    sort_keys = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    np.fill_diagonal(sort_keys, 0)
    return sort_keys.argsort(axis=1).astype(np.int16)


@dataclass(frozen=True)
class MinHasher:
    """Compute and compare fingerprints of `bins * bits / 8` bytes. Both steps must use the same settings."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.bits not in (1, 2, 4, 8)
            or self.bins not in range(8, 2049, 8)
        ):
            raise ValueError(
                "Use at least 1 word a shingle, 1, 2, 4 or 8 bits, and a multiple of 8 bins up to 2048."
            )

    def _least_hashes(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        shingles = make_shingles(words.bounds, self.shingle_words)
        hashes = shingles.hashes(words.hashes())
        bin_ids = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(min_hashes.ravel(), shingles.owners * self.bins + bin_ids, hashes)
        return min_hashes

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a binary column.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words`
        yields a single shingle. Null and blank texts share one fingerprint, distinct from all others.
        """
        probes = probe_sequences(self.bins)
        bin_ids = np.arange(self.bins)
        probe_ranks = np.ascontiguousarray(probes.argsort(axis=1).T, np.int16)
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            min_hashes = self._least_hashes(texts)
            is_filled = min_hashes != _EMPTY_BIN
            for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
                min_hashes[row] = min_hashes[
                    row, probes[bin_ids, probe_ranks[is_filled[row]].min(axis=0)]
                ]
            # Rehash with the bin index so that chance collisions are independent across bins that copied the same hash.
            low_bits = mix64(min_hashes + bin_ids.view(np.uint64)).astype(np.uint8) & (
                (1 << self.bits) - 1
            )
            packed = np.bitwise_or.reduce(
                low_bits.reshape(len(texts), -1, len(shifts)) << shifts, axis=2
            )
            return pa.array(map(bytes, packed), pa.binary())

        return map_text_batches(compute_fingerprints, "binary", text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null.

        The estimate corrects for different hashes colliding in their low bits with probability `1 / 2 ** bits`.
        """
        n_bytes = self.bins * self.bits // 8
        collision_prob = 0.5**self.bits

        def to_byte_matrix(fingerprints: pa.Array) -> np.ndarray:
            data = b"".join(fingerprints.fill_null(bytes(n_bytes)).to_pylist())
            return np.frombuffer(data, np.uint8).reshape(len(fingerprints), n_bytes)

        def estimate_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
            diff_bits = to_byte_matrix(a) ^ to_byte_matrix(b)
            mask = (1 << self.bits) - 1
            n_matches = sum(
                ((diff_bits >> shift) & mask == 0).sum(axis=1)
                for shift in range(0, 8, self.bits)
            )
            similarity = np.maximum(
                (n_matches / self.bins - collision_prob) / (1 - collision_prob), 0
            )
            return pc.if_else(pc.and_(a.is_valid(), b.is_valid()), similarity, None)

        return arrow_udf(estimate_likeness, "double")(left, right)


def with_fingerprints(
    docs: DataFrame, hasher: MinHasher = MinHasher(), text_col: str = "text"
) -> DataFrame:
    """Add or replace the `fingerprint` column, without a shuffle.

    Fingerprints have a fixed size regardless of text length, and null and blank texts share one fingerprint.
    Duplicate rows are kept and get identical fingerprints, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint(col(text_col)))
