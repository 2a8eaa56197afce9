"""Job registry for the command-line interface."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from barflow.plans import (
    audit,
    diagnostics,
    event_studies,
    feature_tables,
    files,
    ingestion,
    learning,
    preprocessing,
    refresh,
    releases,
    research,
    streams,
    trade_review,
)

Job = Callable[..., DataFrame]

_MODULES = (
    refresh,
    ingestion,
    preprocessing,
    audit,
    files,
    diagnostics,
    releases,
    feature_tables,
    event_studies,
    research,
    trade_review,
    learning,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
