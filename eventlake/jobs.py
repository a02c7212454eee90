"""Job discovery: a job is any function under ``plans`` that takes ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlake import plans


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if function.__module__ == module.__name__ and leading_params == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def summary(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]
