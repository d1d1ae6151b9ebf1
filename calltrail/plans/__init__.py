"""Ready-to-run plans that bind a job or report to the tables in a data directory.

A plan is a function that takes `(spark, data_dir)` and returns a DataFrame. Plans that write
output also take a `target`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from calltrail.plans import (
    clients,
    governance,
    health,
    live,
    publishing,
    searches,
    upkeep,
)

_PLAN_MODULES = (publishing, searches, upkeep, health, governance, clients, live)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in module order."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
