"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a Spark session, the previous stage's output, and the corpus directory containing the `labels`
and `benchmark` tables. All stages pass the input columns through unchanged, regardless of their names, and
return an empty DataFrame for empty input.

Usage: `python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR [--first-stage STAGE]`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carereach.llm.decontamination import drop_contaminated
from carereach.llm.jobs import read_corpus_table
from carereach.llm.mixing import mix_sources
from carereach.llm.quality import drop_low_quality, fit_quality_model
from carereach.llm.sharding import assign_shards, storage_order_keys
from carereach.llm.simhash import drop_near_duplicates
from carereach.session import build_session
from carereach.sources.outputs import Outputs


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train the quality classifier on `docs` and drop the documents it rejects, including null and blank texts."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and SimHash near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all sources, including null, at their target weights; drop the remainder once one is exhausted."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into eight shards of equal byte size, adding or replacing `size`, `shard` and `slot`.

    Storage order is preserved, so each shard retains the mixture weights. Documents that are not read
    directly from Parquet are ordered by ID.
    """
    return assign_shards(docs, order=[*storage_order_keys(docs), "doc_id"])


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    first_stage: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`. Each result is written to `corpus/<stage>` and read back by the next stage.

    `output_dir` defaults to a new directory under the cluster's shared directory. After an interruption or a
    benchmark change, set `first_stage` to resume from the preceding stage's output in `output_dir`.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_names = [name for name, _ in STAGES]
    if first_stage not in (None, *stage_names):
        raise ValueError(f"The first stage must be one of {stage_names}.")
    start_index = stage_names.index(first_stage) if first_stage else 0
    if start_index:
        previous_output = f"corpus/{stage_names[start_index - 1]}"
        if not outputs.has(f"{previous_output}/_SUCCESS"):
            raise FileNotFoundError(
                f"{outputs.path(previous_output)} is missing or unfinished. Begin at an earlier stage."
            )
        docs = spark.read.parquet(outputs.path(previous_output))
    for name, stage in STAGES[start_index:]:
        docs = outputs.write_parquet(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the pipeline and print the size of each shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="folder in which each stage is stored, as corpus/<stage>"
    )
    parser.add_argument(
        "--first-stage",
        choices=dict(STAGES),
        help="reuse what the stages before it have stored",
    )
    args = parser.parse_args(argv)
    sharded_df = run(
        build_session(), args.corpus_dir, args.output_dir, args.first_stage
    )
    sharded_df.groupBy("shard").agg({"slot": "count", "size": "sum"}).orderBy(
        "shard"
    ).show()


if __name__ == "__main__":
    main()
