"""Reports over all retained releases, independent of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.operators import history
from driftgate.operators.catalog import snapshot_series
from driftgate.plans.reading import read_tables
from driftgate.profiles import DATED_TABLES, EVENT_TABLES, KEYED_TABLES
from driftgate.queries.inputs import Data, load_history, open_source


def volume_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return row and patient counts per release, with deltas from the previous release."""
    return history.volume_history(*load_history(spark, data))


def duplicate_rate_history(spark: SparkSession, data: Data) -> DataFrame:
    """Compute duplicate rates per release and identify which release introduced the duplicates."""
    return history.duplicate_rate_history(*load_history(spark, data, KEYED_TABLES))


def freshness_history(spark: SparkSession, data: Data) -> DataFrame:
    """Report each release's date lag, how far its dates advanced, and how long they were stale."""
    return history.freshness_history(*load_history(spark, data, DATED_TABLES))


def threshold_backtest(spark: SparkSession, data: Data) -> DataFrame:
    """Count the volume alerts that past releases would have raised at other thresholds."""
    return history.threshold_backtest(volume_history(spark, data))


def null_rate_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Track the null rate of every column, since null keys and dates distort all checks."""
    source = open_source(spark, data)
    series_df = snapshot_series(source.catalog(), EVENT_TABLES)
    return history.null_rate_drift(series_df, read_tables(source, EVENT_TABLES))


def code_mix_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Measure drift in the code distribution, which stable row counts can hide."""
    return history.code_mix_drift(*load_history(spark, data))
