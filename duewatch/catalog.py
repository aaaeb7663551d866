"""Discover the package's jobs: public functions whose first parameters are ``(spark, tables_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from duewatch.streaming.job import StreamingJob

JOB_PACKAGES = ("plans", "audits", "analytics", "learning", "streaming", "steps")

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in ``JOB_PACKAGES`` order."""
    return {
        function.__name__: function
        for function in _discover_definitions(inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }


def discover_streaming_jobs() -> dict[str, type[StreamingJob]]:
    """Return the concrete ``StreamingJob`` subclasses, keyed by job name."""
    return {
        job_class.name: job_class
        for job_class in _discover_definitions(inspect.isclass)
        if issubclass(job_class, StreamingJob) and not inspect.isabstract(job_class)
    }


def _discover_definitions(predicate: Callable[[object], bool]) -> Iterator:
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"duewatch.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for obj in vars(importlib.import_module(module_info.name)).values():
                if predicate(obj) and obj.__module__ == module_info.name:
                    yield obj
