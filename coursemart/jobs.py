"""Registry of the jobs that run on a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coursemart.analytics import reports
from coursemart.models import behaviour, completion, forecast, offers, segments
from coursemart.plans import (
    auditing,
    backlog,
    cleaning,
    daily,
    files,
    lineage,
    loading,
    lookups,
    quarantine,
    reloading,
    repairs,
)
from coursemart.streaming import engagement, incremental, intake, sales

_JOB_MODULES = (
    *(daily, backlog, quarantine, reloading, lineage),
    *(loading, files, cleaning, lookups, auditing, repairs),
    *(incremental, intake, engagement, sales),
    *(reports, segments, behaviour, offers, forecast, completion),
)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
