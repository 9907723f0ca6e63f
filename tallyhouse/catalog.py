"""Discovery of the jobs and reports that can be run by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("ingest", "jobs", "quality", "reports", "models", "streaming")


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take `(spark, source_dir, ...)`, keyed by name, in `PACKAGES` order."""
    entry_points = {}
    for package in (import_module(f"tallyhouse.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_public = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if is_public and list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    entry_points[name] = member
    return entry_points
