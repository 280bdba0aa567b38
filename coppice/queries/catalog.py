"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coppice.queries import (
    archive,
    deployment,
    encoding,
    files,
    live_models,
    predictions,
    profile,
    quality,
    run_records,
    searches,
    splits,
    streams,
    studies,
    trees,
    validation,
)

MODULES = (
    files,
    quality,
    profile,
    splits,
    encoding,
    trees,
    validation,
    studies,
    deployment,
    live_models,
    archive,
    predictions,
    searches,
    run_records,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
