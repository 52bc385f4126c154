"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from modelframe.jobs import (
    agents,
    call_log,
    classification,
    evaluation,
    extraction,
    indexing,
    search,
    translation,
)

_MODULES = (
    extraction,
    call_log,
    indexing,
    search,
    classification,
    translation,
    agents,
    evaluation,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
