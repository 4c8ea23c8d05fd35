"""Test the subsequence kernel against its definition, and toxicity detection on synthetic text with mild insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from carereach.llm.subsequence_kernel import Nystroem, Strings
from carereach.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.made_up import LONG_TEXT, make_df, generate_prose

EXAMPLES_SCHEMA = pa.schema({"text": pa.string(), "toxic": pa.int32()})
INSULTS = ["nincompoop", "dimwit", "blockhead", "numbskull"]


def make_strings(words: list[str]) -> Strings:
    lengths = np.array([len(word.encode()) for word in words])
    return Strings(
        np.frombuffer("".join(words).encode(), np.uint8),
        lengths.cumsum() - lengths,
        lengths,
    )


def reference_kernel(left: str, right: str, decay: float) -> float:
    def subsequence_weights(word: str) -> Counter:
        symbols, weights = f" {word} ".encode(), Counter()
        for i, j, k in combinations(range(len(symbols)), 3):
            weights[symbols[i], symbols[j], symbols[k]] += decay ** (k - i - 2)
        return weights

    a = subsequence_weights(left)
    b = subsequence_weights(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def generate_toxic_text(seed: int, insult: str, n_words: int = 10) -> str:
    words = generate_prose(seed, n_words).split()
    words.insert(random.Random(seed).randrange(n_words), insult)
    return " ".join(words)


def predict_toxicity(spark, model, texts: list[str]) -> list[int]:
    return [
        row["predicted"]
        for row in with_toxicity(
            make_df(spark, [(t,) for t in texts], EXAMPLES_SCHEMA), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    sentences = [(generate_toxic_text(n, INSULTS[n % 4]), 1) for n in range(120)] + [
        (generate_prose(-n, 10), 0) for n in range(300)
    ]
    return fit_toxicity_model(
        make_df(
            spark, [*sentences, (None, 1), ("", 0), ("dimwit", None)], EXAMPLES_SCHEMA
        )
    )


def test_kernel_features_and_kernel_sum_match_reference():
    landmarks = ["dimwit", "banana", "ñu", "a"]
    queries = ["dixmwit", "bandana", "año", "zzz", "a"]
    nystroem = Nystroem(make_strings(landmarks), 0.6)
    expected = np.array(
        [
            [reference_kernel(word, landmark, 0.6) for landmark in landmarks]
            for word in queries
        ]
    )
    assert nystroem.kernel(make_strings(queries)) == pytest.approx(expected, abs=1e-5)
    features = nystroem.features(make_strings(queries))
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    assert features @ nystroem.features(make_strings(landmarks)).T == pytest.approx(
        expected, abs=1e-5
    )
    assert nystroem.kernel_sum(weights)(make_strings(queries)) == pytest.approx(
        features @ weights, abs=1e-5
    )


def test_unseen_sentences_are_classified_correctly(spark, model):
    texts = [generate_toxic_text(n, INSULTS[n % 4]) for n in range(500, 600)] + [
        generate_prose(n, 200) for n in range(600, 700)
    ]
    assert predict_toxicity(spark, model, texts) == [1] * 100 + [0] * 100


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "d i m w i t",
        "B.L.O.C.K.H.E.A.D",
        "numb​skull",
        "nincxompoop",
        "blockheaad",
        "d1mw1t",
    ]
    assert predict_toxicity(
        spark, model, [generate_toxic_text(1, insult) for insult in obfuscated]
    ) == [1] * len(obfuscated)


def test_detects_insult_split_by_space_at_any_position(spark, model):
    split_insults = [
        f"{insult[:i]} {insult[i:]}"
        for insult in INSULTS
        for i in range(1, len(insult))
    ]
    assert predict_toxicity(
        spark, model, [generate_toxic_text(1, insult) for insult in split_insults]
    ) == [1] * len(split_insults)


def test_does_not_merge_ordinary_words_or_adjacent_sentences(spark):
    sentences = [(generate_toxic_text(n, INSULTS[n % 4]), 1) for n in range(120)]
    sentences += [
        (generate_toxic_text(-n, ("block", "head")[n % 2]), 0) for n in range(1, 300)
    ]
    fitted_model = fit_toxicity_model(make_df(spark, sentences, EXAMPLES_SCHEMA))
    assert predict_toxicity(
        spark, fitted_model, ["block head", "bloc khead", "bloc. Khead"]
    ) == [0, 1, 0]


def test_detects_insult_at_end_of_very_long_text(spark, model):
    assert predict_toxicity(
        spark, model, [LONG_TEXT, f"{LONG_TEXT} dimwit", "ka" * 50_000]
    ) == [0, 1, 0]


def test_infers_sentence_labels_from_document_labels_despite_near_duplicates(spark):
    docs = [(generate_toxic_text(n, INSULTS[n % 4], 200), 1) for n in range(60)] + [
        (generate_prose(-n, 200), 0) for n in range(200)
    ]
    docs += [(f"{docs[0][0]}. Quite harmless. {'x' * n}", 1) for n in range(60)]
    fitted_model = fit_toxicity_model(make_df(spark, docs, EXAMPLES_SCHEMA))
    assert predict_toxicity(
        spark, fitted_model, [*INSULTS, "Quite harmless.", generate_prose(0, 200)]
    ) == [1, 1, 1, 1, 0, 0]


def test_edge_case_rows_are_non_toxic_and_blank_texts_score_zero(odd_docs, model):
    rows = with_toxicity(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and {row["predicted"] for row in rows} == {0}
    assert {
        row["score"]
        for row in with_toxicity(odd_docs.filter("doc_id < 4"), model).collect()
    } == {0}


def test_scores_are_zero_when_training_data_lacks_a_class(odd_docs, no_docs):
    for examples in (odd_docs, no_docs):
        fitted_model = fit_toxicity_model(examples.withColumn("toxic", lit(1)))
        assert {
            row["score"] for row in with_toxicity(odd_docs, fitted_model).collect()
        } == {0}
    assert with_toxicity(no_docs, fitted_model).collect() == []
