"""Shared helpers for loading report inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from driftgate.operators.catalog import snapshot_series
from driftgate.operators.comparison import Comparison
from driftgate.operators.events import ExtraColumns
from driftgate.plans.reading import compare_releases, read_events
from driftgate.plans.review import gate_registry
from driftgate.profiles import EVENT_TABLES, Table
from driftgate.sources.base import Source
from driftgate.sources.stacked import StackedSource

Data = str | Source

# Default report timestamp, fixed so that reports are reproducible.
REPORT_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def open_source(spark: SparkSession, data: Data) -> Source:
    """Open a path as a ``StackedSource``, or return an existing ``Source`` unchanged."""
    return data if isinstance(data, Source) else StackedSource(spark, data)


def load_gated_registry(spark: SparkSession, data: Data) -> tuple[Source, DataFrame]:
    """Return the source and its registry with the release gate applied."""
    source = open_source(spark, data)
    return source, gate_registry(source, source.registry())


def load_events(
    spark: SparkSession, data: Data, tables: Sequence[Table] = EVENT_TABLES
) -> DataFrame:
    """Return the events for all targets and releases."""
    return read_events(open_source(spark, data), tables)


def load_history(
    spark: SparkSession, data: Data, tables: Sequence[Table] = EVENT_TABLES
) -> tuple[DataFrame, DataFrame]:
    """Return the catalog's snapshot series and the events for all targets and releases."""
    source = open_source(spark, data)
    return snapshot_series(source.catalog(), tables), read_events(source, tables)


def load_comparison(
    spark: SparkSession,
    data: Data,
    tables: Sequence[Table] = EVENT_TABLES,
    extra: ExtraColumns | None = None,
) -> Comparison:
    """Return a comparison of each release under review with its baseline."""
    return compare_releases(*load_gated_registry(spark, data), tables, extra)
