"""Query registry, built from the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from assaylake.analytics import queries as analytics
from assaylake.loads import queries as loads
from assaylake.models import queries as models
from assaylake.plans import queries as plans
from assaylake.quality import queries as quality
from assaylake.streaming import queries as streaming

# A query takes a SparkSession and the directory of input tables.
Query = Callable[[SparkSession, str], DataFrame]


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the functions defined in ``modules`` whose names have no leading underscore, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return public_functions(plans, loads, quality, analytics, streaming, models)


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
