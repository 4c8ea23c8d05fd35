"""BM25 inverted index that finds all items above a score threshold using block-max WAND (Ding and Suel, SIGIR 2011).

All posting lists share the same block boundaries, and the cursors of many queries advance in lockstep.
This vectorizes pivot selection, skipping and scoring across a whole batch of queries with NumPy.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd

from carereach.functions.arrays import run_start_mask, expand_counts

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-7


class SearchHits(NamedTuple):
    """Matching (query, item) pairs. `shares` is the BM25 score normalized by the item's score against itself."""

    queries: np.ndarray
    items: np.ndarray
    shares: np.ndarray


class CorpusStatistics(NamedTuple):
    """Corpus-wide item and word counts, plus document frequencies (`holders`) indexed by word hash."""

    n_items: int
    n_words: int
    holders: pd.Series


@dataclass(frozen=True)
class Index:
    """Posting lists stored as runs. A run is one term's postings within one block; runs are numbered in block order.

    Run r covers postings `run_bounds[r]:run_bounds[r + 1]`. An empty sentinel run terminates every posting list.
    `word_scores` holds, for each word occurrence, its term's score in that item divided by the term frequency.
    """

    terms: pd.Index
    n_blocks: int
    item_at: np.ndarray
    own_scores: np.ndarray
    word_scores: np.ndarray
    posting_place: np.ndarray
    posting_share: np.ndarray
    run_bounds: np.ndarray
    run_term: np.ndarray
    run_block: np.ndarray
    block_max: np.ndarray
    list_max: np.ndarray
    skip_keys: np.ndarray
    skip_runs: np.ndarray
    first_run: np.ndarray
    next_run: np.ndarray

    def relative_to(self, scores: np.ndarray) -> "Index":
        """Return a copy normalized by the given positive `scores`, which gives each item its own threshold."""
        items = self.item_at[
            self.run_block.repeat(np.diff(self.run_bounds)) * BLOCK_ITEMS
            + self.posting_place
        ]
        norm_scores = self.posting_share * self.own_scores[items] / scores[items]
        block_max = np.maximum.reduceat(norm_scores, self.run_bounds[:-2])
        term_max = np.zeros(len(self.first_run))
        np.maximum.at(term_max, self.run_term[:-1], block_max)
        upper_bounds = {
            "block_max": np.append(block_max, 0),
            "list_max": np.append(term_max[self.run_term[:-1]], 0),
        }
        return replace(
            self, own_scores=scores, posting_share=norm_scores, **upper_bounds
        )

    def _seek(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return each term's first run at or after the given block."""
        return self.skip_runs[
            self.skip_keys.searchsorted(terms * (self.n_blocks + 1) + blocks)
        ]

    def _pivot_blocks(
        self, queries: np.ndarray, runs: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each cursor's pivot block: the first where its query's cumulative upper bound reaches `threshold`."""
        starts = np.flatnonzero(run_start_mask(queries))
        stops = np.append(starts[1:], len(runs))
        cum_bounds = self.list_max[runs].cumsum()
        pivots = cum_bounds.searchsorted(
            cum_bounds[starts]
            - self.list_max[runs[starts]]
            + threshold
            - _ROUNDING_TOLERANCE
        )
        blocks = np.where(
            pivots < stops,
            self.run_block[runs.take(pivots, mode="clip")],
            self.n_blocks,
        )
        return blocks.repeat(stops - starts)

    def _score(
        self, queries: np.ndarray, runs: np.ndarray, threshold: float
    ) -> SearchHits:
        """Fully score one block per query and return the hits. All runs of a query must be in the same block."""
        is_query_start = run_start_mask(queries)
        cursor_indices, offsets = expand_counts(
            self.run_bounds[runs + 1] - self.run_bounds[runs]
        )
        postings = self.run_bounds[runs][cursor_indices] + offsets
        slots = ((is_query_start.cumsum() - 1) * BLOCK_ITEMS)[
            cursor_indices
        ] + self.posting_place[postings]
        norm_scores = np.bincount(slots, self.posting_share[postings])
        hit_slots = np.flatnonzero(norm_scores >= threshold - _ROUNDING_TOLERANCE / 2)
        first_cursors = np.flatnonzero(is_query_start)[hit_slots // BLOCK_ITEMS]
        items = self.item_at[
            self.run_block[runs[first_cursors]] * BLOCK_ITEMS + hit_slots % BLOCK_ITEMS
        ]
        return SearchHits(queries[first_cursors], items, norm_scores[hit_slots])

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> SearchHits:
        """Return all (query, item) pairs whose normalized score is at least `threshold`.

        `queries` and `terms` hold the query ID and term ID of each query word that is in the index.
        """
        cursors = np.sort(queries << 32 | self.first_run[terms])
        cursors = cursors[run_start_mask(cursors)]
        hits = [SearchHits(queries[:0], queries[:0], np.empty(0))]
        while len(cursors):
            queries = cursors >> 32
            runs = cursors & 0xFFFFFFFF
            pivots = self._pivot_blocks(queries, runs, threshold)
            before_pivot = np.flatnonzero(self.run_block[runs] < pivots)
            runs[before_pivot] = self._seek(
                self.run_term[runs[before_pivot]], pivots[before_pivot]
            )
            at_pivot = np.flatnonzero(self.run_block[runs] == pivots)
            upper_bounds = np.bincount(
                queries[at_pivot], self.block_max[runs[at_pivot]]
            )
            candidates = at_pivot[
                upper_bounds[queries[at_pivot]] >= threshold - _ROUNDING_TOLERANCE
            ]
            hits.append(self._score(queries[candidates], runs[candidates], threshold))
            runs[at_pivot] = self.next_run[runs[at_pivot]]
            cursors = np.sort((queries << 32 | runs)[runs < len(self.run_term) - 1])
        return SearchHits(*map(np.concatenate, zip(*hits)))


def _order_by_similarity(
    items: np.ndarray, terms: np.ndarray, idf: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Order items by their lowest-IDF term (a proxy for language), then by length, to tighten block-max bounds."""
    min_idf_rank = np.full(len(lengths), len(idf))
    np.minimum.at(min_idf_rank, items, idf.argsort(kind="stable").argsort()[terms])
    return np.lexsort((lengths, min_idf_rank))


def build_index(
    word_items: np.ndarray,
    word_hashes: np.ndarray,
    n_items: int,
    corpus_stats: CorpusStatistics | None = None,
) -> Index:
    """Build an index from the item ID and hash of each word occurrence.

    When indexing a shard of a larger corpus, pass `corpus_stats` so that scores match those of a full index.
    """
    word_terms, vocabulary = pd.factorize(word_hashes)
    n_terms = max(len(vocabulary), 1)
    n_blocks = -(-n_items // BLOCK_ITEMS)
    pairs, word_to_pair, term_freqs = np.unique(
        word_items * n_terms + word_terms, return_inverse=True, return_counts=True
    )
    items, terms = np.divmod(pairs, n_terms)

    if corpus_stats is None:
        corpus_stats = CorpusStatistics(
            n_items, len(word_items), pd.Series(np.bincount(terms), vocabulary)
        )
    lengths = np.bincount(word_items, minlength=n_items)
    doc_freqs = corpus_stats.holders.loc[vocabulary].to_numpy()
    idf = np.log1p((corpus_stats.n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_lengths = (
        lengths[items] * corpus_stats.n_items / max(corpus_stats.n_words, 1)
    )
    scores = (
        idf[terms]
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * relative_lengths))
    )
    self_scores = np.bincount(items, scores, n_items)

    item_order = _order_by_similarity(items, terms, idf, lengths)
    blocks, offsets = np.divmod(item_order.argsort()[items], BLOCK_ITEMS)
    order = np.lexsort((terms, blocks))
    blocks = blocks[order]
    offsets = offsets[order]
    terms = terms[order]
    norm_scores = (scores / self_scores[items])[order]
    run_starts = np.flatnonzero(run_start_mask(blocks, terms))
    list_max = np.zeros(n_terms)
    np.maximum.at(list_max, terms, norm_scores)

    list_starts = np.arange(n_terms) * (n_blocks + 1)
    keys = np.append(
        list_starts[terms[run_starts]] + blocks[run_starts], list_starts + n_blocks
    )
    skip_keys = np.sort(keys)
    skip_runs = np.minimum(keys.argsort(), len(run_starts))
    next_run = np.empty(len(run_starts) + 1, np.int64)
    next_run[skip_runs[:-1]], next_run[-1] = skip_runs[1:], len(run_starts)
    return Index(
        terms=pd.Index(vocabulary),
        n_blocks=n_blocks,
        item_at=item_order,
        own_scores=self_scores,
        word_scores=(scores / term_freqs)[word_to_pair],
        posting_place=offsets.astype(np.uint8),
        posting_share=norm_scores,
        run_bounds=np.append(run_starts, [len(norm_scores)] * 2),
        run_term=np.append(terms[run_starts], 0),
        run_block=np.append(blocks[run_starts], n_blocks),
        block_max=np.append(np.maximum.reduceat(norm_scores, run_starts), 0),
        list_max=np.append(list_max[terms[run_starts]], 0),
        skip_keys=skip_keys,
        skip_runs=skip_runs,
        first_run=skip_runs[skip_keys.searchsorted(list_starts)],
        next_run=next_run,
    )
