"""Discovery of jobs that can be run by name.

A job is a public function that takes a Spark session and the sources and returns a DataFrame. Any
additional parameters must have defaults, and the first line of its docstring is its summary.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from slipwatch import models, plans, reports, steps, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, with the main jobs first and the tracing jobs last."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, reports, streaming, models, steps)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
