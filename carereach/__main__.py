"""Run a job from the command line: `python -m carereach JOB DATA_DIR OUTPUT_DIR`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

from carereach.jobs import get_all_jobs
from carereach.operators.scoring import WEIGHTINGS, Weights
from carereach.plans.runs import Run
from carereach.session import build_session
from carereach.sources.outputs import Outputs


def _parse_weighting(text: str) -> tuple[str, Weights]:
    name, _, weights = text.partition("=")
    if not name.isidentifier():
        raise ValueError(text)
    return name, Weights(*map(float, weights.split(",")))


def _iter_job_parameters(func: Callable) -> Iterator[inspect.Parameter]:
    for parameter in inspect.signature(func).parameters.values():
        yield from (
            _iter_job_parameters(Run)
            if isinstance(parameter.default, Run)
            else [parameter]
        )


def _filter_kwargs(func: Callable, options: Mapping[str, object]) -> dict[str, object]:
    return {
        key: value
        for key, value in options.items()
        if key in inspect.signature(func).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, exposing its numeric and string parameters and its weightings as options."""
    parser = argparse.ArgumentParser(
        prog="carereach", description="Score access to emergency care on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in get_all_jobs().items():
        description = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables and files"
        )
        subparser.add_argument(
            "output_dir",
            help=f"folder for all outputs; the result goes to results/{name}",
        )
        for param in _iter_job_parameters(job_func):
            if param.default is WEIGHTINGS:
                metavar = "NAME=SUPPLY,ACTIVITY,ACCESS"
                help_text = f"add a weighting, or replace one of {list(WEIGHTINGS)}"
                subparser.add_argument(
                    "--weights",
                    type=_parse_weighting,
                    action="append",
                    metavar=metavar,
                    help=help_text,
                )
            elif isinstance(param.default, int | float | str):
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=param.annotation,
                    default=param.default,
                    help="default: %(default)r",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    job_func = get_all_jobs()[name]
    options["weightings"] = {**WEIGHTINGS, **dict(options.pop("weights", None) or ())}
    options["run"] = Run(**_filter_kwargs(Run, options))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("carereach").setLevel(logging.INFO)
    output_store = Outputs(build_session(), options["output_dir"])
    try:
        result_df = job_func(output_store.spark, **_filter_kwargs(job_func, options))
    except FileNotFoundError as exc:
        raise SystemExit(f"carereach: {exc}") from None
    output_store.write_parquet(result_df, f"results/{name}").show()


if __name__ == "__main__":
    main()
