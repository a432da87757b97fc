"""Registry of all jobs by name, in pipeline order. Used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    accuracy,
    challengers,
    covariate,
    daily_runs,
    datasets,
    demand,
    end_to_end,
    feeds,
    hierarchy,
    ingestion,
    monitoring,
    planning,
    publishing,
    refinement,
    series,
    univariate,
)
from shelfcast.streaming import jobs as streaming

_JOB_MODULES = (
    ingestion,
    datasets,
    series,
    univariate,
    daily_runs,
    covariate,
    planning,
    end_to_end,
    challengers,
    hierarchy,
    feeds,
    accuracy,
    refinement,
    monitoring,
    demand,
    publishing,
    streaming,
)


def _is_job(name: str, member: object) -> bool:
    """Return whether the member is a public function whose first parameters are (spark, data_dir, settings)."""
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:3] == [
        "spark",
        "data_dir",
        "settings",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(name, member)
}
