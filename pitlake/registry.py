"""The lake's queries by name: the public functions of its ``queries`` modules."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitlake import jobs, plans, streaming


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Each takes a session and a folder of tables."""
    return {
        name: member
        for package in (jobs, plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module.name
        and name[0] != "_"
    }
