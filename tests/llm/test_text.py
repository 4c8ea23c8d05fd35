"""Test batch tokenisation against plain Python and check the size limits of training samples."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from carereach.llm.frames import sample_texts, sample_labelled_docs
from carereach.llm.text import map_text_batches, make_shingles, split_words
from tests.llm.made_up import make_df, generate_prose

batches = st.lists(st.text("aB É\t\n\x00😀.", max_size=40), min_size=1, max_size=6)


@given(batches)
def test_split_words_matches_python_split(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        (doc_idx, words.data[start:end].tobytes())
        for doc_idx, start, end in zip(words.owners(), words.starts, words.ends)
    ]
    assert actual == [
        (n, word)
        for n, text in enumerate(texts)
        for word in text.encode().lower().split()
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "x" * 16 + "a", "x" * 16 + "b"]), max_size=7
        ),
        min_size=1,
    )
)
def test_shingle_hashes_are_equal_iff_words_are_equal(token_lists):
    words = split_words(pa.array([" ".join(tokens) for tokens in token_lists]))
    hashes = make_shingles(words.bounds, 3).hashes(words.hashes()).tolist()
    shingles = [
        tuple(tokens[n : n + 3])
        for tokens in token_lists
        if tokens
        for n in range(max(len(tokens) - 2, 1))
    ]
    assert len(hashes) == len(shingles)
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_invalid_utf8_is_replaced_before_python_udf(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(
            map_text_batches(lambda texts: texts, "string", col("text"))
        ).first()[0]
        == "a�b"
    )


def test_sample_respects_limits_and_is_not_dominated_by_hot_label_or_duplicates(spark):
    rows = [(n, generate_prose(n if n % 3 else 0, 20), "common") for n in range(600)]
    rows += [(n, generate_prose(n, 20), "rare") for n in range(5)] + [
        (0, "x" * 9000, "rare"),
        (1, None, "rare"),
        (2, "x", None),
    ]
    sample = sample_texts(
        make_df(spark, rows), col("text"), col("lang"), 40, 16_000
    ).to_pandas()
    counts = sample["label"].value_counts()
    assert counts["rare"] == 5 and 10 <= counts["common"] <= 20
    assert not sample.duplicated(["text", "label"]).any()


def test_labels_are_sampled_only_for_existing_documents(spark, odd_docs):
    labels = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id = 1, NULL, id = 2) AS label"
    )
    sampled_rows = (
        sample_labelled_docs(odd_docs, labels, "doc_id", "label", per_label=10)
        .select("doc_id", "label")
        .collect()
    )
    assert sorted(sampled_rows) == [(n, n == 2) for n in (2, 3, 4, 5, 6, 7, 7, 8, 9, 9)]
