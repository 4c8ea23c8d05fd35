"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the similarity
search, so exact duplicates add nothing to its cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lower, lpad, struct

from carereach.llm.frames import with_join_hint, pack_rows, row_hash, unpack_rows
from carereach.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from carereach.llm.text import map_text_batches, make_shingles, split_words
from carereach.operators.components import connected_components
from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, checkpoint_with_stats

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    shingles = make_shingles(words.bounds, shingle_words)
    spans = map(
        slice,
        memoryview(words.starts[shingles.firsts]),
        memoryview(words.ends[shingles.stops - 1]),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(words.data.tobytes().__getitem__, spans),
        repeat(_SEED),
    )
    hashes = np.fromiter(digests, "<u8", len(shingles.owners))
    bit_counts = [
        np.bincount(shingles.owners * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(shingles.owners, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the full text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased and
    words are split on ASCII whitespace. A text with fewer than `shingle_words` words forms a single shingle.
    Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def _with_component_min(members: DataFrame, max_distance: int) -> DataFrame:
    """Add `first`, the minimum `member` in each row's connected component of near-duplicate fingerprints."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    members = checkpoint(members)
    fingerprints, n_fingerprints, _ = checkpoint_with_stats(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("n_rows")
        )
    )
    labels = connected_components(
        find_spanning_edges(fingerprints, n_fingerprints, max_distance)
    )
    duplicates, n_duplicates, _ = checkpoint_with_stats(
        lookup_join(
            fingerprints,
            labels.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
        )
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    minimums = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    by_fingerprint = lookup_join(
        duplicates.drop("first"), minimums, ["component"], size=n_duplicates
    ).drop("component")
    joined = lookup_join(members, by_fingerprint, ["fingerprint"], size=n_duplicates)
    return joined.withColumn("first", coalesce("first", "member"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components of fingerprints within a Hamming distance of `max_distance`. Null and
    blank texts are matched like any other, duplicate rows are preserved, and other columns are dropped. Null ids
    are ignored when choosing `component_id`, which is null only if all ids in the group are null. Long texts are
    not truncated, and empty input returns no rows.
    """
    members = docs.select(
        col(id_col).alias("member"),
        simhash(col(text_col), shingle_words).alias("fingerprint"),
    )
    return _with_component_min(members, max_distance).select(
        col("member").alias(id_col),
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Null ids sort last, ties are broken by row hash, and exact duplicates are reduced to one row.
    """
    row_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        row_hash(docs).alias("hash"),
    )
    members = docs.select(
        row_key.alias("member"),
        simhash(col(text_col), shingle_words).alias("fingerprint"),
    )
    member_counts = (
        _with_component_min(members, max_distance).groupBy("member", "first").count()
    )
    duplicates, n_duplicates, stats = checkpoint_with_stats(
        member_counts.filter("member != first OR count > 1").selectExpr(
            "member", "member = first AS repeated_first"
        ),
        any_repeated=bool_or("repeated_first"),
    )
    packed = pack_rows(docs, member=row_key)
    deduplicated = packed.join(
        with_join_hint(duplicates, n_duplicates), "member", "left_anti"
    )
    if stats["any_repeated"]:
        repeated = packed.join(
            with_join_hint(duplicates.filter("repeated_first"), n_duplicates),
            "member",
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates(["member"]))
    return unpack_rows(deduplicated)
