"""Vectorised tokenisation, shingling and hashing of text batches, using flat NumPy arrays of UTF-8 bytes."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from carereach.functions.arrays import slice_by_budget, expand_counts

SPACE = ord(" ")
SLICE_BYTES = 1 << 19
# Added to the size of each text so that the byte budget also bounds the number of rows per slice.
_ROW_OVERHEAD_BYTES = 512
# This byte never occurs in valid UTF-8, so it is a safe sentinel for bytes to remove.
_REMOVED_BYTE = 0xFF
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

ASCII_NON_ALNUM = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def make_byte_table(
    separators: str = string.whitespace, removed: str = "", lower: bool = True
) -> bytes:
    """Build a translation table for `split_words`: ASCII separators, characters to remove, and optional lowercasing."""
    replacements = dict.fromkeys(removed.encode(), _REMOVED_BYTE) | dict.fromkeys(
        separators.encode(), SPACE
    )
    table = bytes(replacements.get(code, code) for code in range(256))
    return table.lower() if lower else table


SPLIT_ON_WHITESPACE = make_byte_table()
SPLIT_ON_NON_ALNUM = make_byte_table(ASCII_NON_ALNUM)


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def slice_texts(texts: pa.Array, budget: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `budget` bytes each.

    Texts are never split, so memory use scales with the budget or the longest text, whichever is larger.
    """
    return slice_by_budget(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES,
        budget,
    )


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_cols: Column,
    budget: int = SLICE_BYTES
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded slices of the sanitised, non-null `text` and of `other_cols`."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_texts(columns[0], budget)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text), *other_cols)


def normalize_texts(texts: pa.Array, signs: str = " ") -> pa.Array:
    """Lowercase texts in any script, replacing non-ASCII whitespace with a space and non-ASCII symbols with `signs`."""
    if signs != " ":
        texts = pc.replace_substring_regex(texts, r"[^\PZ ]", " ")
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", signs)
    )


class Words(NamedTuple):
    """A tokenised batch of texts. One space follows each word in `data`; text i has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))


def translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and translate it with `table`. Return the concatenated bytes and text offsets."""
    joined = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1).astype(
        np.int64
    )
    return (
        np.frombuffer(
            joined.buffers()[2].to_pybytes().translate(table), np.uint8, offsets[-1]
        ),
        offsets,
    )


def _drop_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(drop_mask)
    return (
        (data[~drop_mask], offsets - positions.searchsorted(offsets))
        if len(positions)
        else (data, offsets)
    )


def split_words(texts: pa.Array, table: bytes = SPLIT_ON_WHITESPACE) -> Words:
    """Split texts into words using a translation table from `make_byte_table`."""
    data, offsets = translate_bytes(texts, table)
    data, offsets = _drop_bytes(data, offsets, data == _REMOVED_BYTE)
    is_space = data == SPACE
    data, offsets = _drop_bytes(data, offsets, is_space & np.roll(is_space, 1))
    ends = np.flatnonzero(data == SPACE)
    return Words(data, np.append(0, ends + 1)[:-1], ends, ends.searchsorted(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    parent_indices, chunk_indices = expand_counts((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[parent_indices]
    offsets = 8 * chunk_indices + 8
    chunks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(chunks + offsets.view(np.uint64) * np.uint64(_GOLDEN))
    )
    return hashes


class Shingles(NamedTuple):
    """Word n-grams, each stored as its text index (`owners`) and its half-open word range (`firsts`, `stops`)."""

    owners: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each shingle, computed from prefix sums."""
        powers = np.full(len(word_hashes), _GOLDEN, np.uint64).cumprod()
        inverse_powers = np.full(
            len(word_hashes), pow(_GOLDEN, -1, 1 << 64), np.uint64
        ).cumprod()
        prefix_sums = np.append(np.uint64(0), (word_hashes * powers).cumsum())
        return mix64(
            (prefix_sums[self.stops] - prefix_sums[self.firsts])
            * inverse_powers[self.firsts]
        )


def make_shingles(bounds: np.ndarray, width: int) -> Shingles:
    """Return all shingles of `width` words. A shorter text yields one shingle; a text without words yields none."""
    n_words = np.diff(bounds)
    text_ids, offsets = expand_counts(np.maximum(n_words - width + 1, n_words > 0))
    starts = bounds[text_ids] + offsets
    return Shingles(text_ids, starts, starts + np.minimum(n_words, width)[text_ids])
