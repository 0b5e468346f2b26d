"""Registry of entry points by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sunledger.queries import (
    audits,
    intake,
    jobs,
    kpis,
    losses,
    models,
    streams,
    validation,
)

Query = Callable[..., DataFrame]


def _discover_entry_points(*modules) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


# Queries are read-only.
QUERIES = _discover_entry_points(intake, audits, validation, kpis, losses, models)
# Jobs write tables and also take an ``output_dir``.
JOBS = _discover_entry_points(jobs, streams)
