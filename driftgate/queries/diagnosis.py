"""Reports that explain how a release under review differs from its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.operators import drift, identity, records
from driftgate.operators.events import content_columns, named_cells
from driftgate.plans.reading import (
    compare_releases,
    get_new_snapshots,
    filter_selected_snapshots,
    read_events,
)
from driftgate.profiles import DATED_TABLES, EVENT_TABLES, KEYED_TABLES, TOKEN_TABLES
from driftgate.queries.inputs import Data, load_comparison, load_gated_registry


def silent_breaches(spark: SparkSession, data: Data) -> DataFrame:
    """Find issues alerts miss: date regressions, growth from zero, breaches hidden by rounding."""
    return drift.undetected_breaches(load_comparison(spark, data))


def patient_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Count distinct patients in releases under review by table, target, database and overall."""
    source, gated_df = load_gated_registry(spark, data)
    new_snapshots = get_new_snapshots(gated_df, EVENT_TABLES)
    events_df = read_events(source, EVENT_TABLES, new_snapshots)
    return drift.patient_rollup(filter_selected_snapshots(events_df, new_snapshots))


def patient_churn(spark: SparkSession, data: Data) -> DataFrame:
    """Break down each table's net patient change into retained, added and lost patients."""
    return drift.patient_churn(load_comparison(spark, data))


def linked_patient_churn(spark: SparkSession, data: Data) -> DataFrame:
    """Distinguish actual patient churn from token changes."""
    source, gated_df = load_gated_registry(spark, data)
    linked_tokens = identity.link_token_pairs(read_events(source, TOKEN_TABLES))
    return identity.linked_patient_churn(
        compare_releases(source, gated_df, TOKEN_TABLES), linked_tokens
    )


def top_patient_movers(spark: SparkSession, data: Data) -> DataFrame:
    """List the ten patients with the largest row count change in each table."""
    return drift.top_patient_movers(load_comparison(spark, data))


def monthly_volume_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Compare volume by business month to separate recent growth from lost or restated history."""
    return drift.monthly_volume_drift(load_comparison(spark, data, DATED_TABLES))


def feed_volume_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Break down each table's row count change by feed and detect stale feeds."""
    return drift.feed_volume_drift(load_comparison(spark, data))


def drift_slices(spark: SparkSession, data: Data) -> DataFrame:
    """Find the ten feed, code and year slices that best explain each table's row count change."""
    return drift.drift_slices(load_comparison(spark, data, DATED_TABLES))


def record_diff(spark: SparkSession, data: Data) -> DataFrame:
    """List the records that a release added, removed or restated."""
    return records.record_diff(
        load_comparison(spark, data, KEYED_TABLES, content_columns)
    )


def restated_columns(spark: SparkSession, data: Data) -> DataFrame:
    """Report which columns changed in records present in both a release and its baseline."""
    return records.restated_columns(
        load_comparison(spark, data, KEYED_TABLES, named_cells)
    )


def claim_runout(spark: SparkSession, data: Data) -> DataFrame:
    """Report the arrival lag of new claims to show which recent months are still incomplete."""
    tables = [table for table in KEYED_TABLES if table.dates]
    return records.claim_runout(load_comparison(spark, data, tables))


def duplicate_causes(spark: SparkSession, data: Data) -> DataFrame:
    """Report the causes of a duplicate alert and whether they were present in the baseline."""
    return records.duplicate_causes(
        load_comparison(spark, data, KEYED_TABLES, content_columns)
    )
