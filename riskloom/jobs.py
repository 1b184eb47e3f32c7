"""The catalogue of jobs: every public function of a module in ``riskloom.plans``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom import plans


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that a module defines, by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs by name, grouped by module. Each takes a session and the folder of the tables."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not info.ispkg:
            jobs |= get_module_jobs(import_module(info.name))
    return jobs
