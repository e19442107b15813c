"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "ingest",
    "plans",
    "sources",
    "storage",
    "audits",
    "analytics",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in a ``jobs`` module that takes ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(f"adtally.{package}.jobs") for package in _JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters)[1:2] == ["data_dir"]
    }
