"""Alert rules applied to the results of a site's own checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import TARGET_KEY
from driftgate.operators.alerts import delta_alerts, duplicate_alerts, freshness_pairs
from driftgate.queries.inputs import Data, open_source

_CELL_ALERT_COLUMNS = [
    "row_id",
    "cell_no",
    "run_id",
    *TARGET_KEY,
    "pct",
    "table_name",
    "alert_type",
    "message",
]


def _read_site_rows(spark: SparkSession, data: Data) -> DataFrame:
    return open_source(spark, data).table("site_check_rows")


def site_freshness_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Pair each run's labelled dates, regardless of format, and flag those that did not advance."""
    return freshness_pairs(_read_site_rows(spark, data), ["run_id", *TARGET_KEY]).drop(
        "row_id"
    )


def site_duplicate_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Alert on each duplicate percentage above 0, inferring the table from the metric name."""
    return duplicate_alerts(_read_site_rows(spark, data)).selectExpr(
        *_CELL_ALERT_COLUMNS
    )


def site_delta_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Alert on each row or patient delta that exceeds the threshold, skipping invalid values."""
    return delta_alerts(_read_site_rows(spark, data)).selectExpr(*_CELL_ALERT_COLUMNS)
