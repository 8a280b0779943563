"""Discover the library's jobs and load the reference SQL that defines their expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("tripline.plans", "tripline.streaming", "tripline.models")
_SQL_PACKAGES = ("tripline.sources", *_JOB_PACKAGES)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and [*inspect.signature(function).parameters][
                    :2
                ] == ["spark", "data_dir"]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def sql_statements() -> dict[str, str]:
    """Return the packaged DuckDB reference queries, keyed by file stem, with ``{{name}}`` placeholders expanded.

    The queries define each job's expected output, and the tests validate the jobs against them. They
    expect each table to be registered as a view with the same name, and favor readability over performance.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"{{(\w+)}}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
