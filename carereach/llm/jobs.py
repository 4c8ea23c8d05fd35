"""Jobs that run each operator over a full table in a corpus directory, where tables are stored as `<name>.parquet`.

Input tables and their columns:

- `documents`: doc_id, text, lang, source
- `labels`: doc_id, quality, toxic (for a subset of the documents)
- `benchmark`: item_id, text
- `pages`: page_id, url, html
- `conversations`: conv_id, turn, role, text
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from carereach.llm.chat import ChatFormat, format_conversations
from carereach.llm.decontamination import with_leaks
from carereach.llm.extraction import fit_block_labeller, with_main_text
from carereach.llm.frames import sample_labelled_docs
from carereach.llm.language import fit_language_model, with_language
from carereach.llm.minhash import with_fingerprints
from carereach.llm.mixing import schedule_sources
from carereach.llm.quality import fit_quality_model, with_quality
from carereach.llm.sharding import assign_shards, stored_size
from carereach.llm.simhash import near_duplicate_groups
from carereach.llm.toxicity import TrainingConfig, fit_toxicity_model, with_toxicity
from carereach.session import apply_default_settings
from carereach.sources.tables import table_path

# Spark's default Arrow batch of 10,000 rows can be very large when each row is a whole document.
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, and cap the Arrow batch size unless the caller has already set it."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    return apply_default_settings(spark).read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in `fold`, using the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compact MinHash fingerprint per document, for estimating Jaccard similarity."""
    return with_fingerprints(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_leaks(docs, benchmark).select("doc_id", "contaminated", "leaks")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to eight shards of nearly equal byte size, with a checksum per document.

    `law` is the balancing strategy. With `bytes`, adding a shard moves every boundary, so `grown_shard` is null.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", stored_size(col("text")).alias("size"), checksum)
    return assign_shards(sizes, size=col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mixed stream that throttles overrepresented sources."""
    return schedule_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on labelled and unlabelled documents, then score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", "score", "keep", "content_score", "metadata_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one fold in five for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out, config = in_fold(0, 5), TrainingConfig()
    examples = sample_labelled_docs(
        docs, labels.filter(~held_out), "doc_id", "toxic", per_label=config.max_rows
    )
    scored = with_toxicity(docs, fit_toxicity_model(examples, config))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_sentences"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fold in four for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Convert each conversation to token ids, with a loss mask that selects the assistant's tokens."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, ChatFormat.from_file(tokenizer_path))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )
