"""Two disjoint feature views of a document, encoded together in a record of a few hundred bytes.

The content view is derived from the text: word frequencies, character-class trigrams and repetition ratios.
The metadata view uses only what a crawl records about a page: its origin, size, layout and compression
ratio. The views share no features.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carereach.functions.arrays import run_start_mask
from carereach.llm.text import Words, make_byte_table, split_words, translate_bytes

# ASCII character classes. All other ASCII characters form one extra class, and non-ASCII bytes count as lowercase.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:?'\"()-",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_TABLE = bytes(
    next(
        (n for n, members in enumerate(_CHAR_CLASSES) if chr(code) in members),
        len(_CHAR_CLASSES),
    )
    for code in range(128)
) + bytes(128)
_CASE_SENSITIVE_TABLE = make_byte_table(lower=False)
_WORD_BINS = 128
_CONTENT_WIDTH = _N_CHAR_CLASSES**3 + _WORD_BINS + 3
_N_PAGE_STATS = 5
_BINS_PER_STAT = 16
_ORIGIN_BINS = 64
# Collisions make hashed word and origin features less informative, so scale them down to regularize them more.
_HASHED_SCALE = 0.25


def _normalized_histograms(
    row_ids: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(row_ids * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _char_class_trigrams(texts: pa.Array) -> np.ndarray:
    classes, offsets = translate_bytes(texts, _CHAR_CLASS_TABLE)
    lag2_classes = np.roll(classes, 2)
    lag2_classes[offsets[:-1]] = _CHAR_CLASS_TABLE[ord(" ")]
    trigrams = (
        lag2_classes * _N_CHAR_CLASSES + np.roll(classes, 1)
    ) * _N_CHAR_CLASSES + classes
    return _normalized_histograms(
        np.arange(len(texts)).repeat(np.diff(offsets)),
        trigrams,
        len(texts),
        _N_CHAR_CLASSES**3,
    )


def _word_frequency_features(words: Words) -> np.ndarray:
    """Return hashed word frequencies, then the ratios of top-word repeats, all repeats and consecutive repeats."""
    row_ids = words.owners()
    n_rows = len(words.bounds) - 1
    keys = row_ids << 40 | (words.hashes() >> 24).view(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    top_word_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(top_word_repeats, unique_keys >> 40, counts - 1)
    repeats = np.bincount(unique_keys >> 40, counts - 1, n_rows)
    consecutive_repeats = np.bincount(row_ids[~run_start_mask(keys)], minlength=n_rows)
    ratios = (
        np.column_stack([top_word_repeats, repeats, consecutive_repeats])
        / np.maximum(np.diff(words.bounds), 1)[:, None]
    )
    return np.hstack(
        [_normalized_histograms(row_ids, keys % _WORD_BINS, n_rows, _WORD_BINS), ratios]
    )


def _compute_page_stats(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Return size, line count, mean line length, mean word length and compression ratio, log-scaled to about [0, 1]."""
    size = pc.binary_length(texts).to_numpy() + 1.0
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    codec = pa.Codec("lz4_raw")
    compressed_size = (
        np.array([codec.compress(text.as_buffer()).size for text in texts]) + 1
    )
    stats = [
        size,
        n_lines,
        size / n_lines,
        size / np.maximum(n_words, 1),
        size / compressed_size,
    ]
    return np.log2(np.column_stack(stats)) / [20, 14, 16, 5, 5]


def encode_features(texts: pa.Array, *origin_hashes: pa.Array) -> np.ndarray:
    """Encode each full text and the hashes of its origin columns as one uint8 feature record."""
    words = split_words(texts, _CASE_SENSITIVE_TABLE)
    features = np.hstack(
        [
            _char_class_trigrams(texts),
            _word_frequency_features(words),
            _compute_page_stats(texts, np.diff(words.bounds)),
        ]
    )
    origin_bins = [hashes.to_numpy() % _ORIGIN_BINS for hashes in origin_hashes]
    return np.column_stack([np.rint(255 * features.clip(0, 1)), *origin_bins]).astype(
        np.uint8
    )


def content_view(records: np.ndarray) -> np.ndarray:
    """Return the feature matrix for the content classifier."""
    features = records[:, :_CONTENT_WIDTH] / np.float32(255)
    features[:, _N_CHAR_CLASSES**3 : _N_CHAR_CLASSES**3 + _WORD_BINS] *= _HASHED_SCALE
    return features


def metadata_view(records: np.ndarray) -> np.ndarray:
    """Return the metadata classifier's features. Page stats are piecewise-linear encoded to allow nonlinear effects."""
    page_stats, origin_bins = np.split(
        records[:, _CONTENT_WIDTH:], [_N_PAGE_STATS], axis=1
    )
    binned_stats = page_stats[:, :, None] * np.float32(
        _BINS_PER_STAT / 255
    ) - np.arange(_BINS_PER_STAT, dtype=np.float32)
    one_hot = np.zeros((len(records), _ORIGIN_BINS), np.float32)
    np.put_along_axis(one_hot, origin_bins, _HASHED_SCALE, axis=1)
    return np.hstack(
        [
            binned_stats.clip(0, 1).reshape(
                len(records), _N_PAGE_STATS * _BINS_PER_STAT
            ),
            one_hot,
        ]
    )


VIEWS = (content_view, metadata_view)
