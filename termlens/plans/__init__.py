"""Ready-made analyses of a review warehouse (see `termlens.sources.tables`).

A plan is a function of a session and the warehouse folder that returns a DataFrame. A plan that
stores tables on the way takes the folder for them as `store`; without one it uses a scratch folder
that lasts as long as the application. Beside each module, `<module>_sql` states the same results
in DuckDB's SQL for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termlens.plans import (
    evidence,
    file_jobs,
    ingest,
    measures,
    models,
    regrouping,
    selection,
    sketches,
    streams,
    structure,
    upkeep,
    vocabulary,
)

_MODULES = (
    file_jobs,
    ingest,
    vocabulary,
    selection,
    measures,
    regrouping,
    evidence,
    structure,
    sketches,
    upkeep,
    streams,
    models,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Every plan by its name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
