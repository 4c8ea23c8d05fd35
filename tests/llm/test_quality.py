"""Test co-training on a synthetic corpus with very few labels."""

import pyarrow as pa
import pytest

from carereach.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from carereach.llm.quality_views import content_view, encode_features, metadata_view
from tests.llm.made_up import make_df, generate_prose

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def generate_text(n: int) -> str:
    """Return prose for even ``n`` and deliberately corrupted single-line text for odd ``n``."""
    text = generate_prose(n, 60 + n % 200)
    if n % 2 == 0:
        return text
    if n % 4 == 1:
        return "!! ".join(text.upper().split())
    return " ".join(
        f"{word.upper()}!!" if i % 4 == 0 else f"{word}00"
        for i, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(
        spark,
        [
            (n, generate_text(n), "north", "farm" if n % 2 else "press")
            for n in range(800)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Labels for clean texts and the first corruption type; the second type is never labelled."""
    return make_df(
        spark, [(n, 1 - n % 2) for n in range(0, 800, 7) if n % 4 != 3], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, CoTrainingConfig(rounds=2, per_round=100))


def test_unlabelled_documents_are_classified_correctly(docs, model):
    rows = with_quality(docs, model).collect()
    assert sum(row["keep"] == (row["doc_id"] % 2 == 0) for row in rows) >= 0.99 * len(
        rows
    )
    assert all(0 < count <= 400 for count in model.n_pseudo_labels)


def test_content_view_learns_unlabelled_corruption_type_from_metadata_view(
    docs, labels, model
):
    def count_detected(fitted_model) -> int:
        return (
            with_quality(docs.filter("doc_id % 4 = 3"), fitted_model)
            .filter("content_score < 0.1")
            .count()
        )

    assert (
        count_detected(fit_quality_model(docs, labels, CoTrainingConfig(rounds=0))) < 20
    )
    assert count_detected(model) == 200


def test_features_are_batch_independent_and_views_are_separate():
    origin = pa.array([1, 1, 2])
    texts = pa.array(["OTHER 1!", generate_prose(1), generate_prose(1)])
    features = encode_features(texts, origin)
    assert (encode_features(texts[1:2], origin[1:2]) == features[1]).all()
    assert (content_view(features)[1] == content_view(features)[2]).all()
    assert (metadata_view(features)[1] != metadata_view(features)[2]).any()


def test_edge_case_rows_are_scored_and_blank_texts_rejected(odd_docs, model):
    rows = with_quality(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert {row["score"] for row in rows if not (row["text"] or "").strip()} == {0}
    filtered_df = drop_low_quality(odd_docs, model)
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.filter("doc_id IN (6, 7, 8)").count() == 4
    )


def test_non_blank_texts_get_neutral_score_without_usable_labels(spark, odd_docs):
    unusable_labels = make_df(
        spark,
        [(1, 0), (2, 0), (4, 0), (4, 1), (5, None), (None, 0), (7, 1), (7, 1), (8, 1)],
        LABELS_SCHEMA,
    )
    scores = {
        row["score"]
        for row in with_quality(
            odd_docs, fit_quality_model(odd_docs, unusable_labels)
        ).collect()
    }
    assert scores == {0, 0.5}


def test_training_handles_edge_case_rows(spark, odd_docs):
    fitted_model = fit_quality_model(
        odd_docs,
        make_df(spark, [(4, 0), (5, 0), (7, 1), (8, 1)], LABELS_SCHEMA),
        CoTrainingConfig(rounds=1),
    )
    assert (
        len(fitted_model.classifiers) == 2
        and drop_low_quality(odd_docs, fitted_model).filter("doc_id = 7").count() == 2
    )


def test_empty_tables(spark, no_docs):
    assert (
        with_quality(
            no_docs, fit_quality_model(no_docs, make_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
