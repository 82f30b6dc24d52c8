"""Job registry. A job is a public function whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickwright.plans import (
    advisor,
    analyser,
    archivist,
    audits,
    consumer,
    markets,
    publisher,
    research,
)
from tickwright.streaming import deliveries, feed, notices, prices, quotes

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


BATCH_JOBS = discover_jobs(
    publisher, consumer, archivist, analyser, advisor, audits, markets, research
)
STREAMING_JOBS = discover_jobs(deliveries, quotes, prices, feed, notices)
JOBS = BATCH_JOBS | STREAMING_JOBS
