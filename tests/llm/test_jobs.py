"""Test the jobs on sample data using held-out accuracy and reference implementations, and test each pipeline stage."""

import re
import zlib
from html import unescape

import pandas as pd
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from carereach.llm import jobs
from carereach.llm.__main__ import main
from carereach.llm.quality import fit_quality_model, with_quality
from tests.llm.made_up import make_df
from tests.llm.test_sharding import reference_shards
from tests.llm.test_simhash import brute_force_near_pairs, plain_simhash


@pytest.fixture(scope="module")
def docs(sample_data) -> pd.DataFrame:
    labels = pd.read_parquet(f"{sample_data}/labels.parquet")
    items = pd.read_parquet(f"{sample_data}/benchmark.parquet")["text"]
    labelled_docs = (
        pd.read_parquet(f"{sample_data}/documents.parquet")
        .merge(labels, how="left")
        .set_index("doc_id")
    )
    return labelled_docs.assign(
        leaked=[any(item in text for item in items) for text in labelled_docs["text"]]
    ).sort_index()


def join_result(docs: pd.DataFrame, result_df) -> pd.DataFrame:
    result_pdf = result_df.toPandas().set_index("doc_id")
    assert sorted(result_pdf.index) == list(docs.index)
    return docs.join(result_pdf, rsuffix="_result")


def assign_folds(docs: pd.DataFrame, n_folds: int) -> pd.Series:
    return pd.Series(
        [zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in docs.index],
        docs.index,
    )


def test_held_out_language_accuracy(spark, sample_data, docs):
    rows = join_result(docs, jobs.document_languages(spark, sample_data))
    assert rows["held_out"].equals(assign_folds(docs, 4) == 2)
    assert (rows["lang_pred"] == rows["lang"])[rows["held_out"]].mean() > 0.98


def test_held_out_toxicity_accuracy(spark, sample_data, docs):
    rows = join_result(docs, jobs.toxicity_scores(spark, sample_data))
    assert rows["held_out"].equals(assign_folds(docs, 5) == 0)
    positive_rate_by_label = rows[rows["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.6


def test_held_out_quality_accuracy(spark, sample_data, docs):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, sample_data, name)
        for name in ("documents", "labels")
    )
    rows = join_result(
        docs,
        with_quality(
            docs_df, fit_quality_model(docs_df, labels_df.where(jobs.in_fold(0, 2)))
        ),
    )
    keep_rate_by_label = (
        rows[assign_folds(docs, 2) == 1].groupby("quality")["keep"].mean()
    )
    assert keep_rate_by_label[0] < 0.15 and keep_rate_by_label[1] > 0.98


def test_reports_all_verbatim_leaks_with_at_most_one_false_positive(
    spark, sample_data, docs
):
    rows = join_result(docs, jobs.benchmark_leaks(spark, sample_data))
    assert (
        rows["contaminated"][rows["leaked"]].all()
        and 0 < rows["contaminated"].sum() <= rows["leaked"].sum() + 1
    )


def test_shard_manifest_matches_reference(spark, sample_data, docs):
    rows = join_result(docs, jobs.shard_manifest(spark, sample_data))
    assert list(zip(rows["shard"], rows["slot"])) == reference_shards(
        [len(t.encode()) + 1 for t in rows["text"]], 8
    )
    assert list(rows["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in rows["text"]
    ]


def test_page_texts_match_article_content(spark, sample_data):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<p>|<h1>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks),
            )
        )

    pages = pd.read_parquet(f"{sample_data}/pages.parquet")
    extracted = dict(
        jobs.page_texts(spark, sample_data).select("page_id", "text").collect()
    )
    assert extracted == dict(zip(pages["page_id"], map(extract_article, pages["html"])))


def test_pipeline_applies_every_stage(spark, sample_data, docs, tmp_path):
    shards = (
        corpus_pipeline.run(spark, sample_data, str(tmp_path))
        .orderBy("shard", "slot")
        .toPandas()
    )
    stage_outputs = [
        pd.read_parquet(tmp_path / "corpus" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(output.columns) == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )
    filtered, deduplicated, decontaminated, mixed = (
        docs.loc[output["doc_id"]] for output in stage_outputs
    )

    assert (filtered["quality"] == 0).sum() <= 2 and (
        filtered["quality"] == 1
    ).sum() >= 0.99 * (docs["quality"] == 1).sum()
    fingerprints = filtered["text"].map(plain_simhash).astype(object)
    assert brute_force_near_pairs(fingerprints[deduplicated.index], 3) == []
    for dropped_id in filtered.index.difference(deduplicated.index):
        assert any(
            (fingerprints[dropped_id] ^ other).bit_count() <= 3
            for other in fingerprints.drop(dropped_id)
        )
    assert deduplicated["leaked"].any() and set(decontaminated.index) == set(
        deduplicated.index[~deduplicated["leaked"]]
    )
    assert set(mixed.index) <= set(decontaminated.index) and len(mixed) > 0.9 * len(
        decontaminated
    )
    assert list(shards["doc_id"]) == list(mixed.index)
    assert list(zip(shards["shard"], shards["slot"])) == reference_shards(
        list(shards["size"]), 8
    )
    assert (
        shards.groupby("shard")["source"].nunique() == docs["source"].nunique()
    ).all()


def test_pipeline_resumes_only_from_completed_stage(spark, small_data, tmp_path):
    argv = [small_data, str(tmp_path), "--first-stage", "sharding"]
    mixing_dir = tmp_path / "corpus" / "mixing"
    mixing_dir.mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        corpus_pipeline.main(argv)
    with pytest.raises(ValueError, match="first stage"):
        corpus_pipeline.run(spark, small_data, str(tmp_path), "polishing")

    make_df(spark, [(n, "text") for n in (5, 3, 9)]).coalesce(1).write.parquet(
        str(mixing_dir), mode="append"
    )
    corpus_pipeline.main(argv)
    assert list(
        pd.read_parquet(mixing_dir.with_name("sharding")).sort_values("shard")["doc_id"]
    ) == [5, 3, 9]
    assert sorted(stage_dir.name for stage_dir in mixing_dir.parent.iterdir()) == [
        "mixing",
        "sharding",
    ]


def test_cli_writes_job_output_and_preserves_earlier_results(
    spark, small_data, tmp_path
):
    for job in ("document_fingerprints", "chat_examples"):
        main([job, small_data, str(tmp_path)])
    fingerprints = pd.read_parquet(tmp_path / "results" / "document_fingerprints")
    assert sorted(fingerprints["doc_id"]) == sorted(
        pd.read_parquet(f"{small_data}/documents.parquet")["doc_id"]
    )
    assert set(fingerprints["fingerprint"].map(len)) == {128}
    examples = pd.read_parquet(tmp_path / "results" / "chat_examples").set_index(
        "conv_id"
    )
    turns = pd.read_parquet(f"{small_data}/conversations.parquet")
    assert (
        examples["formatted"].str.count("<turn>").to_dict()
        == turns["conv_id"].value_counts().to_dict()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, small_data, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, small_data)
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    assert {row[0] for row in result_df.select(col("`a.b`")).collect()} == {"extra"}
    assert stage(spark, no_docs, small_data).collect() == []
