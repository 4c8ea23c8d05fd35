"""Detect training documents that are contaminated with benchmark items.

The items are indexed for BM25. Each document is a query made of its words that fall in an n-gram shared with the
benchmark. Each retrieved item is then verified by the verbatim overlap of its question and answer with the document.
An item's retrieval threshold is a lower bound on the score of any leak of it, so retrieval has no false negatives.
The index is shipped to the executors, so the documents are scanned once and never shuffled. If the benchmark's
measured size is too large for that, it is searched in several passes with bounded-size indexes and the same results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from carereach.functions.arrays import (
    slice_by_budget,
    pack_lists,
    run_start_mask,
    expand_counts,
)
from carereach.llm.bm25 import SearchHits, Index, CorpusStatistics, build_index
from carereach.llm.frames import pack_rows, unpack_rows
from carereach.llm.text import (
    SPLIT_ON_NON_ALNUM,
    Shingles,
    Words,
    normalize_texts,
    map_text_batches,
    make_shingles,
    split_words,
    sanitize_text,
)
from carereach.operators.lookup import lookup_join
from carereach.runtime import checkpoint, checkpoint_with_stats

_WORDS_PER_BATCH = 1_000_000
# Retrieve items slightly below their minimum leak score to allow for rounding error.
_SCORE_BOUND_FACTOR = 0.999


@dataclass(frozen=True)
class LeakRules:
    """Criteria for what counts as a leak. Case, punctuation and whitespace are always ignored.

    stride: words between passage starts. Passages overlap by the longest item; the best one gives a leak's score.
    run_words: n-gram size. An item's word matches if it is part of an n-gram that also occurs in the document.
    min_overlap: fraction of its words that must match for a question or an answer to count as present.
    words_alone: both must be present, unless one is present with this many matched words, which rules out chance.
    """

    stride: int = 128
    run_words: int = 4
    min_overlap: float = 0.6
    words_alone: int = 13

    def __post_init__(self) -> None:
        if not (0 < self.min_overlap <= 1 and min(self.stride, self.run_words) >= 1):
            raise ValueError(
                "Shares must be above 0 and at most 1, and numbers of words at least 1."
            )


def _words(texts: pa.Array) -> Words:
    return split_words(normalize_texts(texts), SPLIT_ON_NON_ALNUM)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Indexed benchmark items. Item i spans words `bounds[i]:bounds[i + 1]`; the first `n_asked[i]` are its question.

    `run_at` maps each word to the position in `runs` of the n-gram starting there, or -1. `longest` is the maximum
    item length in words over the whole benchmark. Scores in `index` are relative to each item's `_min_leak_scores`.
    """

    rules: LeakRules
    ids: pa.Array
    index: Index
    bounds: np.ndarray
    n_asked: np.ndarray
    runs: pd.Index
    run_at: np.ndarray
    term_at: np.ndarray
    longest: int

    def _retrieve(
        self, words: Words, hashes: np.ndarray, shared_ngrams: Shingles
    ) -> SearchHits:
        """Query with each document's words in `shared_ngrams`, however far apart. No other words count toward a leak."""
        ngram_idx, offsets = expand_counts(shared_ngrams.stops - shared_ngrams.firsts)
        covered = np.zeros(len(hashes), bool)
        covered[shared_ngrams.firsts[ngram_idx] + offsets] = True
        return self.index.search(
            words.owners()[covered],
            self.index.terms.get_indexer(hashes[covered]),
            _SCORE_BOUND_FACTOR,
        )

    def _best_scores(
        self, words: Words, hashes: np.ndarray, docs: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 score of the document's best passage for each (document, item) pair."""
        overlap, (unique_docs, doc_idx) = self.longest - 1, np.unique(
            docs, return_inverse=True
        )
        stride = max(self.rules.stride, overlap)
        n_passages = np.maximum(
            -((overlap - np.diff(words.bounds)[unique_docs]) // stride), 1
        )
        passage_docs, passage_nums = expand_counts(n_passages)
        word_starts = words.bounds[unique_docs[passage_docs]] + passage_nums * stride
        passages, offsets = expand_counts(
            np.minimum(
                stride + overlap,
                words.bounds[unique_docs[passage_docs] + 1] - word_starts,
            )
        )
        terms = self.index.terms.get_indexer(hashes[word_starts[passages] + offsets])
        passage_term_keys = pd.Index((passages << 32 | terms)[terms >= 0]).unique()

        first_passages = (n_passages.cumsum() - n_passages)[doc_idx]
        passage_counts = n_passages[doc_idx]
        n_words = np.diff(self.bounds)[items]
        best_scores = np.zeros(len(items))
        for chunk in slice_by_budget(passage_counts * n_words, _WORDS_PER_BATCH):
            pairs, passage_nums = expand_counts(passage_counts[chunk])
            candidates, offsets = expand_counts(n_words[chunk][pairs])
            word_idx = self.bounds[items[chunk]][pairs][candidates] + offsets
            present = (
                passage_term_keys.get_indexer(
                    (first_passages[chunk][pairs] + passage_nums)[candidates] << 32
                    | self.term_at[word_idx]
                )
                >= 0
            )
            np.maximum.at(
                best_scores[chunk],
                pairs,
                np.bincount(candidates, self.index.word_scores[word_idx] * present),
            )
        return best_scores

    def _words_found(
        self, doc_ngram_keys: np.ndarray, docs: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Count the question words and answer words covered by shared n-grams for each (document, item) pair."""
        pairs, offsets = expand_counts(np.diff(self.bounds)[items])
        ngram_ids = self.run_at[self.bounds[items][pairs] + offsets]
        is_shared = (ngram_ids >= 0) & np.isin(
            docs[pairs] << 32 | ngram_ids, doc_ngram_keys
        )
        covered = is_shared.copy()
        for shift in range(1, self.rules.run_words):
            covered[shift:] |= is_shared[:-shift] & (offsets[shift:] >= shift)
        in_answer = offsets >= self.n_asked[items][pairs]
        return np.bincount(
            (2 * pairs + in_answer)[covered], minlength=2 * len(items)
        ).reshape(-1, 2)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified leaked items for each text."""
        words = _words(texts)
        hashes = words.hashes()
        ngrams = make_shingles(words.bounds, self.rules.run_words)
        ngram_ids = self.runs.get_indexer(ngrams.hashes(hashes))
        matched_idx = np.flatnonzero(ngram_ids >= 0)
        shared_ngrams = Shingles(*(field[matched_idx] for field in ngrams))
        doc_ngram_keys = shared_ngrams.owners << 32 | ngram_ids[matched_idx]
        hits = self._retrieve(words, hashes, shared_ngrams)
        order = np.lexsort((hits.items, hits.queries))
        docs = hits.queries[order]
        items = hits.items[order]

        n_words = np.diff(self.bounds)[items]
        chunks = slice_by_budget(n_words, _WORDS_PER_BATCH) or [slice(0)]
        n_matched = np.vstack(
            [
                self._words_found(doc_ngram_keys, docs[chunk], items[chunk])
                for chunk in chunks
            ]
        )
        lengths = np.column_stack([self.n_asked[items], n_words - self.n_asked[items]])
        overlaps = np.where(lengths > 0, n_matched / np.maximum(lengths, 1), 1)
        present = overlaps >= self.rules.min_overlap
        leaked = present.all(axis=1) | (
            present & (n_matched >= self.rules.words_alone)
        ).any(axis=1)
        fields = {
            "item_id": self.ids.take(items[leaked]),
            "bm25": self._best_scores(words, hashes, docs[leaked], items[leaked]),
            "question_overlap": overlaps[leaked, 0],
            "answer_overlap": overlaps[leaked, 1],
        }
        return pack_lists(docs[leaked], len(texts), fields)


def _min_leak_scores(
    word_scores: np.ndarray, lengths: np.ndarray, rules: LeakRules
) -> np.ndarray:
    """Return a lower bound on each item's leak score: the score of the fewest, most common words the rules accept.

    `lengths` has one row per item, with the word counts of its question and its answer.
    """
    segments, ranks = expand_counts(lengths.ravel())
    sorted_scores = word_scores[np.lexsort((word_scores, segments))]

    def sum_lowest_scores(n_words: np.ndarray) -> np.ndarray:
        return np.bincount(
            segments, sorted_scores * (ranks < n_words.ravel()[segments]), lengths.size
        ).reshape(-1, 2)

    below_min_overlap = ranks / lengths.ravel()[segments] < rules.min_overlap
    min_words = np.bincount(
        segments[below_min_overlap], minlength=lengths.size
    ).reshape(-1, 2)
    min_words_alone = np.maximum(min_words, max(rules.words_alone, 1))
    return np.minimum(
        sum_lowest_scores(min_words).sum(axis=1),
        np.where(
            min_words_alone <= lengths, sum_lowest_scores(min_words_alone), np.inf
        ).min(axis=1),
    )


def _index_items(
    items_df: DataFrame,
    has_answers: bool,
    rules: LeakRules,
    corpus_stats: CorpusStatistics | None = None,
    max_item_words: int = 1,
) -> _BenchmarkIndex:
    items = items_df.toArrow().sort_by(
        [(name, "ascending") for name in items_df.columns]
    )
    ids, questions, answers = (column.combine_chunks() for column in items.columns)
    words = _words(
        pc.binary_join_element_wise(questions, answers, pa.scalar(" ", questions.type))
    )
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    n_question_words = (
        np.diff(_words(questions).bounds) if has_answers else n_words - n_words // 3
    )
    ngrams = make_shingles(words.bounds, rules.run_words)
    ngram_ids = np.full(len(hashes), -1)
    ngram_ids[ngrams.firsts], distinct_ngrams = pd.factorize(ngrams.hashes(hashes))
    index = build_index(words.owners(), hashes, len(ids), corpus_stats)
    index = index.relative_to(
        _min_leak_scores(
            index.word_scores,
            np.column_stack([n_question_words, n_words - n_question_words]),
            rules,
        )
    )
    term_ids = index.terms.get_indexer(hashes)
    max_item_words = n_words.max(initial=max_item_words)
    return _BenchmarkIndex(
        rules,
        ids,
        index,
        words.bounds,
        n_question_words,
        pd.Index(distinct_ngrams),
        ngram_ids,
        term_ids,
        max_item_words,
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    return pa.ListArray.from_arrays(
        words.bounds.astype(np.int32), words.hashes().view(np.int64)
    )


def _iter_partial_indexes(
    items: DataFrame, n_indexes: int, has_answers: bool, rules: LeakRules
) -> Iterator[_BenchmarkIndex]:
    """Yield one index per shard of items. Spark counts terms globally, and each shard collects only those it uses."""
    shard_col = pmod(xxhash64(*items.columns), n_indexes)
    terms = map_text_batches(
        _hash_words, "array<bigint>", concat_ws(" ", "question", "answer")
    )
    tokenized, n_items, stats = checkpoint_with_stats(
        items.select(shard_col.alias("number"), terms.alias("terms")),
        n_words=F.sum(size("terms")),
        longest=F.max(size("terms")),
    )
    item_terms = tokenized.selectExpr(
        "number", "explode(array_distinct(terms)) AS term"
    )
    term_counts = checkpoint(
        item_terms.groupBy("term").agg(
            count("*").alias("n"), collect_set("number").alias("numbers")
        )
    )
    for shard in range(n_indexes):
        shard_terms = (
            term_counts.where(array_contains("numbers", shard))
            .select("term", "n")
            .toArrow()
        )
        doc_freqs = pd.Series(
            shard_terms["n"].to_numpy(), shard_terms["term"].to_numpy().view(np.uint64)
        )
        corpus_stats = CorpusStatistics(n_items, stats["n_words"], doc_freqs)
        yield _index_items(
            items.where(shard_col == shard),
            has_answers,
            rules,
            corpus_stats,
            max(stats["longest"], 1),
        )


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str,
    rules: LeakRules = LeakRules(),
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the documents in `pack_rows` form with a `leaks` column."""
    items = benchmark.select(
        col(item_col).alias("item_id"),
        sanitize_text(col(question_col)).alias("question"),
        sanitize_text(col(answer_col) if answer_col else lit("")).alias("answer"),
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 16)"
    ).first()[0]
    n_indexes = math.ceil((total_bytes or 1) / index_bytes)
    has_answers = answer_col is not None
    text = col(text_col)
    return_type = f"""array<struct<item_id: {items.schema["item_id"].dataType.simpleString()},
        bm25: double, question_overlap: double, answer_overlap: double>>"""
    if n_indexes == 1:
        return pack_rows(
            docs,
            leaks=sort_array(
                map_text_batches(
                    _index_items(items, has_answers, rules).leaks, return_type, text
                )
            ),
        )

    digest, shard_results = sha2(text, 256), []
    for shard_index in _iter_partial_indexes(
        checkpoint(items), n_indexes, has_answers, rules
    ):
        shard_leaks = docs.select(
            digest.alias("digest"),
            map_text_batches(shard_index.leaks, return_type, text).alias("leaks"),
        )
        shard_results.append(
            checkpoint(shard_leaks.where("size(leaks) > 0").dropDuplicates(["digest"]))
        )
    leaks_by_digest = (
        reduce(DataFrame.union, shard_results)
        .groupBy("digest")
        .agg(expr("flatten(collect_list(leaks)) AS leaks"))
    )
    joined = lookup_join(pack_rows(docs, digest=digest), leaks_by_digest, ["digest"])
    return joined.selectExpr("row", "sort_array(coalesce(leaks, array())) AS leaks")


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Add `contaminated` and `leaks` to every row, including duplicates, replacing existing columns of those names.

    `leaks` lists the items found anywhere in the text under `rules`, sorted by `item_id`, each with `bm25`,
    `question_overlap` and `answer_overlap`. Items are read from `item_col`, `question_col` and `answer_col`;
    without `answer_col`, the final third of an item's words is used as its answer. The documents are scanned once
    per `index_bytes` of benchmark text, and at most about that much of it is held in memory at a time.

    Null or empty texts and items never match. A missing question or answer counts as present. An item shorter
    than one n-gram matches only a text consisting of exactly its words. Duplicate items count once, and an item
    with a null id is reported with a null `item_id`. An empty benchmark flags no documents.
    """
    docs_with_leaks = _find_leaks(docs, benchmark, text_col, **options)
    return unpack_rows(
        docs_with_leaks.withColumn("contaminated", size("leaks") > 0),
        "contaminated",
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows in which `with_leaks` finds no leaks, preserving all columns and duplicate rows."""
    return unpack_rows(
        _find_leaks(docs, benchmark, text_col, **options).where("size(leaks) = 0")
    )
