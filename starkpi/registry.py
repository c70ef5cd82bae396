"""Job discovery and lookup of each job's equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = [
    "plans.reports",
    "plans.dashboard",
    "plans.quality",
    "plans.preparation",
    "plans.loading",
    "plans.maintenance",
    "plans.customers",
    "plans.agents",
    "plans.products",
    "plans.models",
    "streaming",
]


def discover_jobs() -> dict[str, Job]:
    """Return all entry points by name: the public functions of each package's `jobs` module."""
    modules = [import_module(f"starkpi.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with its default settings, or None if there is none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
