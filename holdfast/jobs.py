"""Job registry. A job is a public function in a job module whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.plans import (
    backtest,
    cleaning,
    daily,
    dashboard,
    dependence,
    evaluation,
    features,
    intake,
    neighbours,
    profiling,
    runs,
    search,
    training,
)
from holdfast.streaming import arrivals, monitoring

Job = Callable[..., DataFrame]

_MODULES = (
    daily,
    intake,
    profiling,
    dependence,
    dashboard,
    cleaning,
    features,
    training,
    backtest,
    neighbours,
    search,
    evaluation,
    runs,
    arrivals,
    monitoring,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in discover_jobs(module).items()
}
