"""Job registry for the command-line interface."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from carereach import plans, streaming

Job = Callable[..., DataFrame]
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a job. Jobs take a SparkSession and a data directory, plus `output_dir` if they write outputs."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
