"""Score texts for toxicity, including obfuscated insults, using an SVM with the subsequence kernel.

The SVM classifies sentences. A sentence's margin is the maximum over its words, so benign words around an
insult can't dilute it (multiple-instance learning: Andrews, Tsochantaridis and Hofmann, NIPS 2002). Symbols inside
a word are ignored, and spaced-out letters and known insults split in two are rejoined; the kernel tolerates
inserted and repeated letters.

The model is trained on labelled sentences. When a label covers a longer text, all sentences of a clean text are
treated as clean, and the toxic sentences of a toxic text (at least one) are reselected in each round.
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

from carereach.functions.arrays import (
    list_parent_indices,
    run_start_mask,
    expand_counts,
)
from carereach.llm.frames import sample_texts, with_struct_fields
from carereach.llm.linear import (
    LinearModel,
    fit_linear,
    logistic,
    sigmoid,
    squared_hinge,
)
from carereach.llm.subsequence_kernel import KernelSum, Nystroem, Strings
from carereach.llm.text import (
    ASCII_NON_ALNUM,
    make_byte_table,
    normalize_texts,
    map_text_batches,
    make_shingles,
    hash_spans,
    split_words,
)

_SENTENCE_END_PATTERN = r"[.!?]\s|\n"
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@", b"oieasta")
_LETTERS_ONLY_TABLE = _LEETSPEAK_TABLE.translate(
    make_byte_table(removed=ASCII_NON_ALNUM + string.digits)
)
# Longer words, and scripts without spaces, are split into sliding windows of this many bytes with 50% overlap.
_WINDOW = 24
# Initial sentence labels are derived from whole words and from word prefixes of these byte lengths.
_STEM_BYTES = (5, 7, _WINDOW)
_MIN_TOXIC_RATIO = 4
_STOCK_PHRASE_WORDS = 20
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    max_rows, max_bytes: limits on the training sample; half of each is reserved for toxic texts.
    n_landmarks: number of Nyström landmark words; at most half are toxic and the rest are hard negatives.
    decay: factor applied to a match for each skipped character.
    penalty: regularisation strength, trading margin width against training error.
    rounds, per_round: number of relabelling rounds, and number of hard examples mined per class in each round.
    """

    max_rows: int = 4000
    max_bytes: int = 12 << 20
    n_landmarks: int = 384
    decay: float = 0.6
    penalty: float = 1.0
    rounds: int = 4
    per_round: int = 1000


class _Sentences(NamedTuple):
    """Tokenised non-empty sentences. Sentence i belongs to text `owners[i]`, and its `words` begin at `starts[i]`."""

    vocabulary: Strings
    words: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def worst_words(self, margins: np.ndarray) -> np.ndarray:
        by_margin = margins.argsort(kind="stable")
        return by_margin[
            np.maximum.reduceat(
                by_margin.argsort().astype(np.int32)[self.words], self.starts
            )
        ]


def _word_spans(sentences: pa.Array) -> tuple[Strings, np.ndarray]:
    """Return the words and their sentence indices, merging runs of three or more single letters into one word."""
    words = split_words(sentences, _LETTERS_ONLY_TABLE)
    sentence_ids = words.owners()
    lead_bytes = words.data[words.starts]
    is_single_char = words.ends - words.starts == 1 + (lead_bytes >= 0xC0).view(
        np.uint8
    ) + (lead_bytes >= 0xE0)
    continues_run = (
        is_single_char & np.roll(is_single_char, 1) & ~run_start_mask(sentence_ids)
    )
    start_indices = np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    )
    letters = np.frombuffer(words.data.tobytes().translate(None, b" "), np.uint8)
    starts = words.starts[start_indices] - start_indices
    return (
        Strings(letters, starts, np.diff(starts, append=len(letters))),
        sentence_ids[start_indices],
    )


def _hash_word_splits(words: Strings, split_offsets: np.ndarray) -> np.ndarray:
    """Hash each word together with the offset at which a space splits it."""
    return hash_spans(
        words.data, words.starts, words.starts + words.lengths
    ) + split_offsets.astype(np.uint64)


def _merge_split_words(
    spans: Strings, sentence_ids: np.ndarray, split_index: pd.Index
) -> tuple[Strings, np.ndarray]:
    """Merge adjacent words within a sentence if the pair appears in `split_index`."""
    data, starts, lengths = spans
    keys = _hash_word_splits(
        Strings(data, starts[:-1], lengths[:-1] + lengths[1:]), lengths[:-1]
    )
    is_start = run_start_mask(sentence_ids)
    is_start[1:] |= split_index.get_indexer(keys) < 0
    return (
        Strings(data, starts[is_start], np.diff(starts[is_start], append=len(data))),
        sentence_ids[is_start],
    )


def _split(texts: pa.Array, split_index: pd.Index | None = None) -> _Sentences:
    sentence_lists = pc.split_pattern_regex(
        normalize_texts(texts, signs=""), _SENTENCE_END_PATTERN
    )
    spans, sentence_ids = _word_spans(sentence_lists.flatten())
    if split_index is not None:
        spans, sentence_ids = _merge_split_words(spans, sentence_ids, split_index)
    span_ids, window_indices = expand_counts(
        np.maximum((spans.lengths - 1) // (_WINDOW // 2), 1)
    )
    starts = spans.starts[span_ids] + window_indices * (_WINDOW // 2)
    ends = np.minimum(starts + _WINDOW, (spans.starts + spans.lengths)[span_ids])
    word_ids, unique_hashes = pd.factorize(hash_spans(spans.data, starts, ends))
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    offsets = np.flatnonzero(run_start_mask(sentence_ids[span_ids]))
    vocabulary = Strings(
        spans.data,
        starts[representatives],
        ends[representatives] - starts[representatives],
    )
    return _Sentences(
        vocabulary,
        word_ids,
        offsets,
        list_parent_indices(sentence_lists)[sentence_ids[span_ids[offsets]]],
    )


def _compute_text_features(
    sentences: _Sentences, word_margins: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text features (max margin, scaled count and density of toxic sentences) and the raw counts."""
    margins = np.maximum.reduceat(word_margins[sentences.words], sentences.starts).clip(
        -1, 1
    )
    max_margins = np.full(n_texts, -1.0)
    np.maximum.at(max_margins, sentences.owners, margins)
    n_toxic = np.bincount(sentences.owners[margins > 0], minlength=n_texts)
    density = n_toxic / (np.bincount(sentences.owners, sentences.sizes(), n_texts) + 1)
    return (
        np.column_stack(
            [max_margins, n_toxic / (n_toxic + 1), np.minimum(100 * density, 1)]
        ),
        n_toxic,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    A word's SVM margin is `kernel_sum + bias`, and `calibration` maps a text's margin features to log odds.
    `breaks` holds the hashes of adjacent word pairs to merge before scoring.
    """

    kernel_sum: KernelSum | None
    bias: float
    calibration: LinearModel
    breaks: pd.Index | None = None

    def _scores(self, texts: pa.Array) -> pa.Array:
        sentences = _split(texts, self.breaks)
        margins = np.full(len(sentences.vocabulary.starts), self.bias)
        if self.kernel_sum:
            margins += self.kernel_sum(sentences.vocabulary)
        features, n_toxic = _compute_text_features(sentences, margins, len(texts))
        has_words = np.bincount(sentences.owners, minlength=len(texts)) > 0
        scores = (sigmoid(self.calibration.margins(features)) * has_words).round(5)
        return pa.StructArray.from_arrays(
            [scores, n_toxic], ["score", "toxic_sentences"]
        )

    def scores(self, text: Column) -> Column:
        """Return a struct of `score`, the probability that the text is toxic, and the `toxic_sentences` count."""
        return map_text_batches(
            self._scores,
            "struct<score: double, toxic_sentences: bigint>",
            text,
            budget=_BATCH_BYTES,
        )


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop longer texts that mostly duplicate earlier texts with the same label.

    Otherwise, all of their rare words would appear predictive of that label.
    """
    words = split_words(sample["text"].combine_chunks(), _LETTERS_ONLY_TABLE)
    shingles = make_shingles(words.bounds, 3)
    is_duplicate = pd.Series(
        shingles.hashes(words.hashes()) ^ sample["label"].to_numpy()[shingles.owners]
    ).duplicated()
    n_duplicates = np.bincount(shingles.owners[is_duplicate], minlength=len(sample))
    return sample.filter(
        n_duplicates <= np.maximum(np.diff(words.bounds) // 2, _STOCK_PHRASE_WORDS)
    )


def _initial_word_margins(sentences: _Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return initial word margins, positive if the word or its stem is strongly overrepresented in toxic texts."""
    data, starts, lengths = sentences.vocabulary
    text_ids = sentences.owners.repeat(sentences.sizes())
    prior = is_toxic.mean()
    scores = np.full(len(starts), -np.inf)
    for n_bytes in _STEM_BYTES:
        stem_ids, _ = pd.factorize(
            hash_spans(data, starts, starts + np.minimum(lengths, n_bytes))
        )
        pairs = np.sort(stem_ids[sentences.words] << 32 | text_ids)
        pairs = pairs[run_start_mask(pairs)]
        n_total = np.bincount(pairs >> 32)
        n_toxic = np.bincount(pairs >> 32, is_toxic[pairs & 0xFFFFFFFF])
        rate = (n_toxic / n_total).clip(1e-9, 1 - 1e-9)
        log_likelihood_ratio = n_total * (
            rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
        )
        is_predictive = rate / (1 - rate) >= _MIN_TOXIC_RATIO * prior / (1 - prior)
        scores = np.maximum(
            scores, np.where(is_predictive, log_likelihood_ratio, rate - 1)[stem_ids]
        )
    return scores - np.log(len(starts))


def _select_toxic_sentences(
    sentences: _Sentences,
    margins: np.ndarray,
    is_candidate: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Select each toxic text's highest-margin sentence, plus its candidate sentences with a positive margin."""
    max_margins = np.full(len(is_toxic), -np.inf)
    np.maximum.at(max_margins, sentences.owners, margins)
    return is_toxic[sentences.owners] & (
        is_candidate & (margins > 0) | (margins == max_margins[sentences.owners])
    )


def _count_texts_by_word(
    sentences: _Sentences, top_words: np.ndarray, sentence_mask: np.ndarray
) -> np.ndarray:
    """For each word, count the texts in which it is the highest-margin word of a selected sentence."""
    pairs = np.unique(top_words[sentence_mask] << 32 | sentences.owners[sentence_mask])
    return np.bincount(pairs >> 32, minlength=len(sentences.vocabulary.starts))


def _top_n_indices(values: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:n]]


def _build_toxic_split_index(toxic_words: Strings, clean_words: Strings) -> pd.Index:
    """Index every two-way split of a toxic word, except into two clean words, which may be adjacent by chance."""
    clean_hashes = hash_spans(
        clean_words.data, clean_words.starts, clean_words.starts + clean_words.lengths
    )
    word_indices, split_indices = expand_counts(toxic_words.lengths - 1)
    words = toxic_words.take(word_indices)
    splits = words.starts + split_indices + 1
    halves = hash_spans(words.data, words.starts, splits), hash_spans(
        words.data, splits, words.starts + words.lengths
    )
    return pd.Index(
        np.unique(
            _hash_word_splits(words, split_indices + 1)[
                ~np.isin(halves, clean_hashes).all(axis=0)
            ]
        )
    )


def _train(
    sentences: _Sentences, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    margins = _initial_word_margins(sentences, is_toxic)
    clean_mask = ~is_toxic[sentences.owners]
    is_candidate = margins > 0
    clean_weights = np.zeros(len(margins))
    for _ in range(config.rounds):
        top_words = sentences.worst_words(margins)
        toxic_mask = _select_toxic_sentences(
            sentences, margins[top_words], is_candidate[top_words], is_toxic
        )
        n_toxic, n_clean = (
            _count_texts_by_word(sentences, top_words, mask)
            for mask in (toxic_mask, clean_mask)
        )
        positives = _top_n_indices(n_toxic, np.flatnonzero(n_toxic), config.per_round)
        hard_negatives = _top_n_indices(
            margins, np.flatnonzero(n_clean), config.per_round
        )
        clean_weights[hard_negatives] = np.maximum(clean_weights, n_clean)[
            hard_negatives
        ]
        negatives = np.flatnonzero(clean_weights)

        landmarks = pd.unique(
            np.append(positives[: config.n_landmarks // 2], hard_negatives)
        )[: config.n_landmarks]
        feature_map = Nystroem(sentences.vocabulary.take(landmarks), config.decay)
        features = feature_map.features(
            sentences.vocabulary.take(np.append(positives, negatives))
        )
        sample_weights = np.append(n_toxic[positives], clean_weights[negatives])
        labels = np.arange(len(features)) < len(positives)
        svm = fit_linear(
            features, labels, squared_hinge, config.penalty, sample_weights
        )
        kernel_sum = feature_map.kernel_sum(svm.weights)
        margins = kernel_sum(sentences.vocabulary) + svm.bias
    calibration = fit_linear(
        _compute_text_features(sentences, margins, len(is_toxic))[0],
        is_toxic,
        logistic,
        1.0,
    )
    clean_words = sentences.vocabulary.take(
        pd.unique(sentences.words[clean_mask.repeat(sentences.sizes())])
    )
    split_index = _build_toxic_split_index(
        sentences.vocabulary.take(positives[margins[positives] > 0]), clean_words
    )
    return ToxicityModel(kernel_sum, svm.bias, calibration, split_index)


def fit_toxicity_model(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of sentences or longer texts labelled toxic (1) or clean (0).

    Rows without a label or without words are ignored, and duplicates count once. Unless both classes remain,
    the model scores every text 0.
    """
    label = col(label_col).cast("boolean")
    sample = _drop_near_duplicates(
        sample_texts(examples, col(text_col), label, config.max_rows, config.max_bytes)
    )
    sentences = _split(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy()
    if len(np.unique(is_toxic[sentences.owners])) < 2:
        return ToxicityModel(None, -1.0, LinearModel(np.zeros(3), -np.inf))
    return _train(sentences, is_toxic, config)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, `toxic_sentences` and `predicted` (1 if `score` >= 0.5) to every row, without a shuffle.

    Existing columns with these names are overwritten. A text that is null or has no words scores 0. Long texts
    are not truncated. Duplicate rows are preserved and get the same score, and empty input returns no rows.
    """
    scored = with_struct_fields(
        docs, model.scores(col(text_col)), "score", "toxic_sentences"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
