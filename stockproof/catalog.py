"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "audit",
    "plans",
    "sources",
    "consistency",
    "stock",
    "tuning",
    "triage",
    "repair",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name. Each takes a session and a source directory, and may accept ``cfg`` and ``output``."""
    modules = [import_module(f"stockproof.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
