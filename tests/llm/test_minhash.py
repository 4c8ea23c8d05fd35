"""Test MinHash estimates against the exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from carereach.llm.minhash import MinHasher, probe_sequences, with_fingerprints
from carereach.llm.text import mix64, make_shingles, split_words
from tests.llm.made_up import LONG_TEXT, make_df, generate_prose


def jaccard(*texts: str) -> float:
    a, b = (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    )
    return len(a & b) / len(a | b)


def estimates(spark, hasher: MinHasher, pairs: list[tuple]) -> np.ndarray:
    pairs_df = make_df(spark, pairs, pa.schema({"a": pa.string(), "b": pa.string()}))
    similarity = hasher.likeness(
        hasher.fingerprint(col("a")), hasher.fingerprint(col("b"))
    )
    return np.array([row[0] for row in pairs_df.select(similarity).collect()])


def test_fingerprint_matches_reference_densification(spark):
    text = generate_prose(1, 14)
    hasher = MinHasher(bins=32, bits=2)
    words = split_words(pa.array([text]))
    bin_minima = {}
    for shingle_hash in sorted(
        make_shingles(words.bounds, 5).hashes(words.hashes()).tolist()
    ):
        bin_minima.setdefault(shingle_hash >> 59, shingle_hash)
    densified = [
        next(bin_minima[bin_id] for bin_id in probes if bin_id in bin_minima)
        for probes in probe_sequences(32).tolist()
    ]
    low_bits = (
        mix64(np.array(densified, np.uint64) + np.arange(32, dtype=np.uint64)) & 3
    ).tolist()
    fingerprint = with_fingerprints(make_df(spark, [(1, text)]), hasher).first()[
        "fingerprint"
    ]
    assert len(bin_minima) < 32 and len(fingerprint) == 8
    assert int.from_bytes(fingerprint, "little") == sum(
        bits << 2 * n for n, bits in enumerate(low_bits)
    )


@pytest.mark.parametrize(("n_words", "bits"), [(12, 4), (600, 4), (12, 1), (600, 1)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, n_words, bits):
    pairs = [
        (
            generate_prose(n, n_words),
            f"{generate_prose(n, n_words * 3 // 4)} {generate_prose(-n, n_words // 4)}",
        )
        for n in range(1, 301)
    ]
    errors = estimates(spark, MinHasher(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimates(spark, MinHasher(), [(f"a{n}", f"b{n}") for n in range(200)]).max()
        < 0.1
    )


def test_similarity_of_blank_equal_and_very_long_texts(spark):
    half_overlap_text = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_prose(1, 100_000)
    pairs = [
        (None, " \n"),
        ("A  b", "a b"),
        ("", "word"),
        (LONG_TEXT, half_overlap_text),
    ]
    blank, equal, disjoint, half_overlap = estimates(spark, MinHasher(), pairs)
    assert (
        blank == equal == 1
        and disjoint < 0.1
        and half_overlap == pytest.approx(1 / 3, abs=0.1)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    fingerprinted_df = with_fingerprints(odd_docs)
    assert fingerprinted_df.columns == odd_docs.columns
    similarity_to_null = MinHasher().likeness(
        col("fingerprint"), lit(None).cast("binary")
    )
    assert (
        fingerprinted_df.select(length("fingerprint"), similarity_to_null).collect()
        == [(128, None)] * odd_docs.count()
    )
    assert with_fingerprints(no_docs).collect() == []
