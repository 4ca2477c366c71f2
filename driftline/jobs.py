"""Registry of runnable jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from driftline.plans import (
    backtests,
    band_studies,
    blend_studies,
    crossover_studies,
    daily_run,
    forecasts,
    indicators,
    liquidity_studies,
    loading,
    monitoring,
    panels,
    positions,
    responses,
    spot_studies,
    symbol_studies,
    tables,
)
from driftline.streaming import crossovers, spot_bars, updates

_JOB_MODULES = (
    tables,
    responses,
    loading,
    monitoring,
    daily_run,
    panels,
    indicators,
    forecasts,
    positions,
    crossover_studies,
    band_studies,
    blend_studies,
    liquidity_studies,
    symbol_studies,
    backtests,
    spot_studies,
    updates,
    crossovers,
    spot_bars,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions with the signature ``job(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
