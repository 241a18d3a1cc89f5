"""Approximate reports that provide low-cost estimates before running the exact checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.operators import estimates
from driftgate.profiles import KEYED_TABLES
from driftgate.queries.inputs import Data, load_events, load_history
from driftgate.session import new_work_folder
from driftgate.sources.stored import StoredTable


def approx_patient_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct patients per release to within 1%, and the change between releases."""
    return estimates.approx_patient_drift(*load_history(spark, data))


def approx_patient_retention(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Store a sketch per snapshot and use them to estimate patient overlap between releases."""
    sketch_table = StoredTable(spark, output or new_work_folder(spark, "sketches"))
    sketch_table.overwrite(estimates.patient_sketches(load_events(spark, data)))
    return estimates.patient_retention(sketch_table.read())


def sampled_duplicate_rate(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each snapshot's duplicate rows from a 10% sample of its business keys."""
    return estimates.sampled_duplicate_rate(load_events(spark, data, KEYED_TABLES))


def heavy_patient_values(spark: SparkSession, data: Data) -> DataFrame:
    """Find high-frequency patient IDs and token pairs that are likely placeholders."""
    return estimates.frequent_patient_values(load_events(spark, data))


def amount_quantile_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Compare quantiles of paid amounts between releases to detect repricing and unit errors."""
    return estimates.amount_quantile_drift(*load_history(spark, data))
