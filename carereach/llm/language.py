"""Identify languages by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, EMNLP 2014).

The blended presence kernel counts the distinct byte n-grams of length 1 to 4 that two texts share, and is
normalised so that self-similarity is 1. A one-vs-rest regression is fitted per language. The Nyström
approximation expresses each solution as a weighted sum of kernels against a few landmark texts. That sum is
expanded once into per-n-gram weights, so scoring a batch of passages takes one product with its presence matrix.

Presence features ignore frequency, so a short foreign quotation would be overweighted in a long text. Texts are
therefore split into passages of similar length, and the passage scores are combined in a vote weighted by word count.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carereach.functions.arrays import slice_by_budget, run_start_mask, expand_counts
from carereach.llm.frames import sample_texts, with_struct_fields
from carereach.llm.text import (
    ASCII_NON_ALNUM,
    make_byte_table,
    normalize_texts,
    map_text_batches,
    split_words,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_LETTERS_ONLY_TABLE = make_byte_table(ASCII_NON_ALNUM + string.digits)
_PASSAGE_WORDS = 48
_BATCH_BYTES = 1 << 15


def has_letter(texts: pa.Array) -> pa.Array:
    """Return a mask of the texts that contain at least one Unicode letter."""
    return pc.match_substring_regex(texts, r"\pL")


class Passages(NamedTuple):
    """Lowercased passages containing only words, each followed by one space. `owners` indexes the source texts."""

    texts: pa.Array
    owners: np.ndarray
    n_words: np.ndarray


def split_passages(texts: pa.Array, max_words: int = _PASSAGE_WORDS) -> Passages:
    """Split each text evenly into the fewest passages of at most `max_words` words."""
    words = split_words(normalize_texts(texts), _LETTERS_ONLY_TABLE)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // max_words), 1)
    text_ids, ranks = expand_counts(n_passages)
    bounds = np.append(
        words.bounds[text_ids] + ranks * n_words[text_ids] // n_passages[text_ids],
        words.bounds[-1],
    )
    offsets = np.append(words.starts, len(words.data))[bounds].astype(np.int32)
    passage_texts = pa.StringArray.from_buffers(
        len(text_ids), pa.py_buffer(offsets), pa.py_buffer(words.data)
    )
    return Passages(passage_texts, text_ids, np.diff(bounds))


def _split_batches(texts: pa.Array, max_bytes: int) -> list[pa.Array]:
    return [
        texts[rows]
        for rows in slice_by_budget(
            pc.binary_length(texts).to_numpy().clip(256), max_bytes
        )
    ]


class NgramSpectra(NamedTuple):
    """The distinct n-grams in a batch of texts, as (text index, n-gram) pairs, and each text's L2 norm."""

    owners: np.ndarray
    grams: np.ndarray
    norms: np.ndarray

    def presence(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the `vocabulary` indices that occur in the batch, and a binary matrix with a column for each."""
        # Out-of-vocabulary n-grams get index -1, so they map to an extra last column that is dropped.
        ngram_ids = vocabulary.get_indexer(self.grams)
        is_used = np.zeros(len(vocabulary) + 1, bool)
        is_used[ngram_ids] = is_used[-1] = True
        matrix = np.zeros((len(self.norms), is_used.sum()), np.float32)
        matrix.ravel()[
            self.owners * matrix.shape[1] + (is_used.cumsum() - 1)[ngram_ids]
        ] = 1
        return np.flatnonzero(is_used[:-1]), matrix[:, :-1]


def compute_spectra(texts: pa.Array) -> NgramSpectra:
    """Extract the distinct byte n-grams of each passage."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    padded = np.insert(data, (offsets[1:] - offsets[0]).repeat(MAX_NGRAM_LENGTH), 0)
    windows = np.ndarray(len(padded) - MAX_NGRAM_LENGTH, ">u4", padded, strides=(1,))
    keys = np.sort(
        (np.arange(len(texts)) << 32).repeat(np.diff(offsets) + MAX_NGRAM_LENGTH)[
            :-MAX_NGRAM_LENGTH
        ]
        | windows
    )
    # Sorting by the longest n-grams also sorts their prefixes. Drop n-grams that start or end in padding.
    keys = keys[keys & 0xFF000000 != 0]
    keys_by_length = []
    for shift in range(0, 8 * MAX_NGRAM_LENGTH, 8):
        keys = keys >> shift << shift
        keys = keys.take(np.flatnonzero(run_start_mask(keys)))
        keys_by_length.append(keys[keys & (0xFF << shift) != 0])
    keys = np.concatenate(keys_by_length)
    return NgramSpectra(
        keys >> 32,
        keys & 0xFFFFFFFF,
        np.sqrt(np.maximum(np.bincount(keys >> 32, minlength=len(texts)), 1)),
    )


class Landmarks(NamedTuple):
    """The n-gram vocabulary of the landmark texts, with a packed bitmap per n-gram of the landmarks containing it."""

    vocabulary: pd.Index
    holders: np.ndarray
    own: NgramSpectra

    @classmethod
    def of(cls, texts: pa.Array) -> "Landmarks":
        """Build landmarks from the given texts."""
        spectra = compute_spectra(texts)
        ngram_ids, vocabulary = pd.factorize(spectra.grams)
        bitmaps = np.zeros((len(vocabulary), -(-len(texts) // 8)), np.uint8)
        np.bitwise_or.at(
            bitmaps,
            (ngram_ids, spectra.owners // 8),
            (0x80 >> spectra.owners % 8).astype(np.uint8),
        )
        return cls(pd.Index(vocabulary), bitmaps, spectra)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        spectra = compute_spectra(texts)
        ngram_ids, presence = spectra.presence(self.vocabulary)
        shared = presence @ np.unpackbits(
            self.holders[ngram_ids], axis=1, count=len(self.own.norms)
        ).astype(np.float32)
        return shared / np.outer(spectra.norms, self.own.norms)

    def multiplied_out(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark (dual) `coefficients` to equivalent per-n-gram (primal) weights."""
        ngram_ids = self.vocabulary.get_indexer(self.own.grams)
        columns = [
            np.bincount(ngram_ids, (column / self.own.norms)[self.own.owners])
            for column in coefficients.T
        ]
        return np.column_stack(columns).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one weight per landmark n-gram and language."""

    languages: list[str]
    vocabulary: pd.Index
    weights: np.ndarray

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Return the one-vs-rest scores of each passage: about 1 for its own language and 0 for the others."""
        spectra = compute_spectra(texts)
        ngram_ids, presence = spectra.presence(self.vocabulary)
        return presence @ self.weights[ngram_ids] / spectra.norms[:, None]

    def _predict(self, texts: pa.Array) -> pa.Array:
        passages = split_passages(texts)
        outputs = np.vstack(
            [
                self.responses(batch)
                for batch in _split_batches(passages.texts, _BATCH_BYTES)
            ]
        ).clip(1e-9)
        votes = outputs * ((passages.n_words + 1e-9) / outputs.sum(axis=1))[:, None]
        totals = np.add.reduceat(votes, np.flatnonzero(run_start_mask(passages.owners)))
        can_predict = pc.and_(has_letter(texts), len(self.vocabulary) > 0)
        languages = pc.if_else(
            can_predict,
            pa.array(self.languages).take(totals.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(
            can_predict, (totals.max(axis=1) / totals.sum(axis=1)).round(4), 0.0
        )
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, the predicted language's share of the text's weighted votes."""
        return map_text_batches(
            self._predict, "struct<lang_pred: string, score: double>", text
        )


def fit_language_model(
    examples: DataFrame,
    n_landmarks: int = 512,
    l2_penalty: float = 1.0,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit on the middle passage of each text in a language-balanced sample, capped by `max_rows` and `max_bytes`.

    Rows with no label or no letters are ignored, and duplicate rows count once. If no training data remains,
    the model predicts `und` for every text.
    """
    sample = sample_texts(
        examples, col(text_col), col(label_col).cast("string"), max_rows, max_bytes
    )
    sample = sample.filter(has_letter(sample["text"]))
    if not sample:
        return LanguageModel(
            [UNDETERMINED], pd.Index([], np.int64), np.zeros((0, 1), np.float32)
        )
    passages = split_passages(sample["text"].combine_chunks())
    middle_indices = (
        np.flatnonzero(run_start_mask(passages.owners))
        + np.bincount(passages.owners) // 2
    )
    train_texts = passages.texts.take(middle_indices)
    labels, languages = pd.factorize(sample["label"].to_numpy(), sort=True)
    # The sample is ordered round-robin by language, so its first rows are balanced across languages.
    landmark_texts = train_texts[: max(n_landmarks, len(languages))]
    landmarks = Landmarks.of(landmark_texts)
    kernel = np.vstack(
        [
            landmarks.kernel(batch)
            for batch in _split_batches(train_texts, 4 * _BATCH_BYTES)
        ]
    )
    normal_matrix = (
        kernel.T @ kernel
        + l2_penalty * kernel[: len(landmark_texts)]
        + 1e-8 * np.eye(len(landmark_texts))
    )
    coefficients = np.linalg.solve(
        normal_matrix, kernel.T @ np.eye(len(languages))[labels]
    )
    return LanguageModel(
        list(languages), landmarks.vocabulary, landmarks.multiplied_out(coefficients)
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns, without a shuffle.

    Null texts and texts with no letters get `und` and 0. Ties are broken alphabetically by language. Long texts
    are not truncated. Duplicate rows are kept and get identical scores, and empty input gives empty output.
    """
    return with_struct_fields(docs, model.predict(col(text_col)), "lang_pred", "score")
