"""Test the presence kernel against a set-based n-gram reference, and language accuracy on unseen texts."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from carereach.llm.language import (
    Landmarks,
    LanguageModel,
    fit_language_model,
    split_passages,
    with_language,
)
from tests.llm.made_up import SYLLABLES, make_df, generate_prose


def reference_kernel(*texts: str) -> float:
    normalized_texts = [
        "".join(f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())).encode()
        for text in texts
    ]
    a, b = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in normalized_texts
    )
    return len(a & b) / math.sqrt(max(len(a), 1) * max(len(b), 1))


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"north": 400, "south": 40, "east": 40}
    rows = [
        (n, generate_prose(n, 10 + n % 90, lang), lang)
        for lang, n_docs in doc_counts.items()
        for n in range(n_docs)
    ]
    return fit_language_model(make_df(spark, rows), n_landmarks=30, max_rows=150)


def test_kernel_and_primal_scores_match_reference():
    landmark_texts = [
        generate_prose(n, 20, lang) for lang in SYLLABLES for n in range(3)
    ]
    query_texts = ["Karí, 12 жи!", "", generate_prose(5, 40), "a"]
    landmarks = Landmarks.of(split_passages(pa.array(landmark_texts)).texts)
    batch = split_passages(pa.array(query_texts)).texts
    expected = np.array(
        [
            [reference_kernel(text, landmark) for landmark in landmark_texts]
            for text in query_texts
        ]
    )
    assert landmarks.kernel(batch) == pytest.approx(expected)
    coefficients = np.random.default_rng(0).standard_normal((9, 2))
    primal_model = LanguageModel(
        ["x", "y"], landmarks.vocabulary, landmarks.multiplied_out(coefficients)
    )
    assert primal_model.responses(batch) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_predicts_language_of_short_and_long_unseen_texts(spark, model):
    rows = [
        (n, generate_prose(1000 + n, 4 + n * n, lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    assert (
        with_language(make_df(spark, rows), model)
        .filter("lang_pred = lang AND score BETWEEN 0.5 AND 1")
        .count()
        == 90
    )


def test_prediction_uses_full_text_not_prefix(spark, model):
    text = f"{generate_prose(1, 4000, 'south')} {generate_prose(1, 5000, 'east')}"
    assert (
        with_language(make_df(spark, [(1, text)]), model).first()["lang_pred"] == "east"
    )


def test_fit_and_predict_handle_edge_case_rows(odd_docs):
    rows = with_language(odd_docs, fit_language_model(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] == (row["lang"] or "north")
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_handles_empty_input(odd_docs, no_docs):
    empty_model = fit_language_model(no_docs)
    assert with_language(no_docs, empty_model).collect() == []
    assert {
        row["lang_pred"] for row in with_language(odd_docs, empty_model).collect()
    } == {"und"}
