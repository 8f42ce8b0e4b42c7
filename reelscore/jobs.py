"""Registry of the jobs discovered in the batch and streaming packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache

from pyspark.sql import DataFrame

from reelscore import plans, streaming
from reelscore.streaming.job import StreamJob

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return batch jobs by name: public functions whose first parameters are ``spark, data_dir``, except ``read_*``."""
    return {
        member.__name__: member
        for member in filter(inspect.isfunction, _discover_definitions())
        if not member.__name__.startswith(("_", "read_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


@cache
def all_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming job classes, keyed by job name."""
    classes = filter(inspect.isclass, _discover_definitions())
    return {
        job.name: job
        for job in classes
        if issubclass(job, StreamJob) and not inspect.isabstract(job)
    }


def _discover_definitions() -> Iterator[object]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            yield from (
                member
                for member in members
                if getattr(member, "__module__", None) == module_info.name
            )
