"""Test block-max WAND against brute-force BM25, and detection of injected benchmark leaks."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carereach.llm import bm25
from carereach.llm.decontamination import drop_contaminated, with_leaks
from tests.llm.made_up import LONG_TEXT, make_df, generate_prose

ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)


def generate_zipf_texts(seed: int, n_texts: int, max_length: int) -> list[list[int]]:
    rng = np.random.default_rng(seed)
    return [
        (rng.zipf(1.3, rng.integers(0, max_length)) % 900).tolist()
        for _ in range(n_texts)
    ]


def flatten_texts(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(texts)).repeat([len(text) for text in texts]), np.array(
        sum(texts, []), np.uint64
    )


def brute_force_overlap_shares(
    items: list[list[int]], queries: list[list[int]]
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = np.mean([len(i) for i in items])
    shares = {}
    for item_id, item in enumerate(items):
        scores = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(item) / mean_length))
            )
            for term, term_freq in Counter(item).items()
        }
        for query_id, terms in enumerate(queries):
            shares[query_id, item_id] = sum(
                scores.get(term, 0) for term in set(terms)
            ) / (sum(scores.values()) or 1)
    return shares


def search(
    items: list[list[int]], queries: list[list[int]], threshold: float
) -> bm25.SearchHits:
    index, (query_ids, terms) = bm25.build_index(
        *flatten_texts(items), len(items)
    ), flatten_texts(queries)
    term_ids = index.terms.get_indexer(terms)
    return index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)


@pytest.mark.parametrize("threshold", [0.1, 0.4, 1.0])
def test_search_matches_brute_force_bm25(threshold):
    items = generate_zipf_texts(1, 150, 40)
    queries = generate_zipf_texts(2, 100, 200) + items[:20]
    expected = {
        pair: share
        for pair, share in brute_force_overlap_shares(items, queries).items()
        if share >= threshold - 1e-9
    }
    hits = search(items, queries, threshold)
    assert len(hits.items) == len(expected) > 0
    assert dict(
        zip(zip(hits.queries.tolist(), hits.items.tolist()), hits.shares)
    ) == pytest.approx(expected)


def test_search_prunes_most_blocks(monkeypatch):
    items = [[0, *range(10 * n + 1, 10 * n + 10)] for n in range(800)]
    scored_counts = []
    original_score = bm25.Index._score
    monkeypatch.setattr(
        bm25.Index,
        "_score",
        lambda *args: scored_counts.append(len(args[1])) or original_score(*args),
    )
    assert search(
        items, [items[700] + items[100][:2] + items[300][:2]], 0.5
    ).items.tolist() == [700]
    assert len(scored_counts) <= 3 and np.count_nonzero(scored_counts) == 1


def find_leaked_ids(docs_df, benchmark_df, **options) -> dict[int, list]:
    rows = with_leaks(docs_df, benchmark_df, **options).filter("contaminated").collect()
    return {row["doc_id"]: [leak["item_id"] for leak in row["leaks"]] for row in rows}


@pytest.mark.parametrize("index_bytes", [4 << 20, 6000])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, index_bytes
):
    items = [generate_prose(1000 + n, 15 + 2 * n) for n in range(40)]
    injected_rows = [
        (n, f"{generate_prose(n, n)} {items[n % 40]} {generate_prose(-n, 90)}")
        for n in range(300)
    ]
    variant_rows = [
        (300, f"{LONG_TEXT} {items[0]}"),
        (301, "“" + items[9].upper().replace(" ", " —\n") + "”"),
        (
            302,
            " ".join(
                "other" if n % 15 == 7 else word
                for n, word in enumerate(items[20].split())
            ),
        ),
        (303, f"{items[5]} {generate_prose(1, 900)} {items[3]} {items[5]}"),
    ]
    clean_rows = [(400 + n, generate_prose(2000 + n, 300)) for n in range(200)] + [
        (700, " ".join(sorted(items[30].split())))
    ]
    benchmark_df = make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    actual = find_leaked_ids(
        make_df(spark, injected_rows + variant_rows + clean_rows),
        benchmark_df,
        index_bytes=index_bytes,
    )
    assert actual == {n: [n % 40] for n in range(300)} | {
        300: [0],
        301: [9],
        302: [20],
        303: [3, 5],
    }


def test_multi_pass_scores_match_single_index(spark, both_strategies):
    items = [generate_prose(1000 + n, 20 + 20 * n) for n in range(10)]
    benchmark_df = make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    texts = (
        [f"{generate_prose(n, 200)} {items[n]} {items[-n]}" for n in range(10)]
        + [generate_prose(50), None]
        + [items[3]] * 60
    )
    docs_df = make_df(spark, list(enumerate(texts)))
    single_pass, multi_pass = (
        sorted(
            with_leaks(docs_df, benchmark_df, index_bytes=size)
            .selectExpr("doc_id", "inline(leaks)")
            .collect()
        )
        for size in (1 << 20, 3000)
    )
    assert len(single_pass) == 78 and np.array(multi_pass) == pytest.approx(
        np.array(single_pass)
    )


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"\w+", text)


def reference_leaked_ids(text: str, items: list[list[str]]) -> list[int]:
    words, leaked_ids = reference_tokenize(text), []
    ngrams = {tuple(words[i : i + 4]) for i in range(len(words) - 3)}
    for item_id, item in enumerate(items):
        covered = np.zeros(len(item), bool)
        for i in range(len(item) - 3):
            covered[i : i + 4] |= tuple(item[i : i + 4]) in ngrams
        matched_parts = [
            part
            for part in np.split(covered, [len(item) - len(item) // 3])
            if part.mean() >= 0.6
        ]
        if len(matched_parts) == 2 or any(part.sum() >= 13 for part in matched_parts):
            leaked_ids.append(item_id)
    return leaked_ids


@pytest.mark.parametrize("index_bytes", [4 << 20, 6000])
def test_retrieval_matches_brute_force_verification(spark, index_bytes):
    items = [
        reference_tokenize(generate_prose(1000 + n, 15 + 2 * n)) for n in range(40)
    ]
    texts = []
    for n, item in enumerate(items):
        answer = item[-(len(item) // 3) :]
        chunks = [item[i : i + 5] for i in range(0, len(item), 5)]
        for fragments in (
            [answer],
            [answer[:13]],
            [answer[:12]],
            [answer[:7], answer[7:]],
            chunks,
        ):
            texts.append(
                " ".join(
                    f"{generate_prose(n, 400)} {' '.join(fragment)}"
                    for fragment in fragments
                )
            )
    expected = {
        doc_id: ids
        for doc_id, text in enumerate(texts)
        if (ids := reference_leaked_ids(text, items))
    }
    assert all(expected[5 * n] == [n] for n in range(12, 40))
    benchmark_df = make_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    actual = find_leaked_ids(
        make_df(spark, list(enumerate(texts))), benchmark_df, index_bytes=index_bytes
    )
    assert len(actual) == len(expected) and actual == expected


def test_answer_match_is_required_only_for_short_questions(spark):
    # The questions and answers are synthetic.
    short_question = "Which river runs past the old mill of Karitu?"
    long_question = generate_prose(1, 30)
    benchmark_df = make_df(
        spark,
        [
            (1, short_question, "The slow brown Lensa"),
            (2, long_question, "Seven and a half"),
        ],
        ITEMS_SCHEMA,
    )
    docs_df = make_df(
        spark,
        [
            (1, short_question),
            (2, f"{short_question} Answer: the slow brown Lensa."),
            (3, long_question),
            (4, "seven and a half"),
        ],
    )
    leaks_df = (
        with_leaks(docs_df, benchmark_df, answer_col="answer")
        .selectExpr("doc_id", "inline(leaks)")
        .drop("bm25")
    )
    assert leaks_df.collect() == [(2, 1, 1.0, 1.0), (3, 2, 1.0, 0.0)]


@pytest.mark.parametrize("index_bytes", [4 << 20, 100])
def test_handles_edge_case_rows_in_documents_and_benchmark(
    spark, odd_docs, index_bytes
):
    item = generate_prose(7, 30)
    benchmark_df = make_df(
        spark, [(1, None), (2, ""), (3, "ka"), (None, item), (None, item)], ITEMS_SCHEMA
    )
    assert find_leaked_ids(odd_docs, benchmark_df, index_bytes=index_bytes) == {
        5: [3],
        7: [None],
        8: [None],
    }
    clean_df = drop_contaminated(odd_docs, benchmark_df, index_bytes=index_bytes)
    assert (
        clean_df.columns == odd_docs.columns
        and clean_df.count() == odd_docs.count() - 4
    )


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert (
        find_leaked_ids(no_docs, make_df(spark, [(1, generate_prose(1))], ITEMS_SCHEMA))
        == {}
    )
    assert (
        find_leaked_ids(odd_docs, make_df(spark, [], ITEMS_SCHEMA))
        == find_leaked_ids(odd_docs, make_df(spark, [(1, "?")], ITEMS_SCHEMA))
        == {}
    )
