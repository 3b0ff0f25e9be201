"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from creditlake.plans import (
    checks,
    gated_release,
    history,
    history_refresh,
    landing,
    lending,
    loan_scoring,
    marts,
    models,
    monitoring,
    profiles,
    refresh,
    silver,
)

# Listed in pipeline order.
JOB_MODULES = (
    landing,
    profiles,
    checks,
    gated_release,
    silver,
    history,
    lending,
    marts,
    refresh,
    history_refresh,
    models,
    loan_scoring,
    monitoring,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `(spark, tables_dir)`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }
