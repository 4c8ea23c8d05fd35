"""Run one operator on a corpus directory: `python -m carereach.llm JOB CORPUS_DIR OUTPUT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from carereach.llm import jobs
from carereach.session import build_session
from carereach.sources.outputs import Outputs

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.document_fingerprints,
    jobs.simhash_groups,
    jobs.benchmark_leaks,
    jobs.source_schedule,
    jobs.shard_manifest,
    jobs.chat_examples,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carereach.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the corpus tables")
        subparser.add_argument(
            "output_dir",
            help=f"the result goes to results/{job.__name__} in this folder",
        )
        if job is jobs.chat_examples:
            subparser.add_argument(
                "--tokenizer-path",
                help="a tiktoken rank file; by default one in TOKENIZER_DIR",
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_store = Outputs(build_session(), options.pop("output_dir"))
    output_store.write_parquet(
        job(output_store.spark, **options), f"results/{job.__name__}"
    ).show()


if __name__ == "__main__":
    main()
