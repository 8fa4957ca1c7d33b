"""Job registry. Public functions are discovered as jobs based on their package and signature."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from vitalgrid import plans, streaming

Job = Callable[..., DataFrame]


def get_batch_jobs() -> dict[str, Job]:
    """Return the jobs in `plans` by name. Each takes a SparkSession and the data location."""
    return _discover_jobs(plans)


def get_streaming_jobs() -> dict[str, Job]:
    """Return the jobs in `streaming` by name. Each takes a stream and the static data location."""
    return _discover_jobs(streaming)


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _discover_jobs(package: ModuleType) -> dict[str, Job]:
    jobs = {}
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and parameters(member)[1:2] == ["data"]
            ):
                jobs[name] = member
    return jobs
