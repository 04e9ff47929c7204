"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "sources",
    "warehouse",
    "plans",
    "quality",
    "dashboards",
    "insights",
    "identity",
    "incremental",
    "history",
    "ml",
    "monitoring",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every area's ``queries`` module; each takes a session and a directory."""
    modules = (import_module(f"holdfast.{area}.queries") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
