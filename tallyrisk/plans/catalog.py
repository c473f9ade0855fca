"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.plans import (
    amounts,
    audit,
    deliveries,
    exploration,
    features,
    modelling,
    monitoring,
    scoring,
    steps,
    streams,
    text,
    training_sets,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    training_sets,
    audit,
    amounts,
    deliveries,
    features,
    text,
    exploration,
    modelling,
    scoring,
    monitoring,
    streams,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
