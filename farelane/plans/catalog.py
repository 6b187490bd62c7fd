"""Discovery of named queries: the public functions in each subject area's ``queries`` module."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame

from farelane import plans, streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and a folder of raw tables."""
    queries = {}
    modules_by_package = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    for module in chain.from_iterable(modules_by_package):
        if module.name.endswith(".queries"):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and name[0] != "_"
                ):
                    queries[name] = member
    return queries
