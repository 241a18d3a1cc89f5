"""Report discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftgate.queries import (
    curation,
    diagnosis,
    estimates,
    history,
    integrity,
    models,
    releases,
    runs,
    sites,
    streams,
    suites,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORT_MODULES = (
    runs,
    releases,
    suites,
    sites,
    history,
    diagnosis,
    integrity,
    curation,
    streams,
    estimates,
    models,
)


def discover_reports() -> dict[str, Report]:
    """Return the public ``(spark, data, ...)`` functions of each report module, keyed by name."""
    return {
        name: member
        for module in REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    }
