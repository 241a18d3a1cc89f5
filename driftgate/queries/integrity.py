"""Data integrity reports within a snapshot and across the tables of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import BUSINESS_KEY, SNAPSHOT_KEY
from driftgate.operators import identity, integrity, metrics, records
from driftgate.operators.spans import count_span_anomalies
from driftgate.plans.reading import read_events, read_tables
from driftgate.profiles import (
    DATED_TABLES,
    EVENT_TABLES,
    KEYED_TABLES,
    MEDICAL_HEADERS,
    MEDICAL_SERVICE_LINES,
    TOKEN_TABLES,
)
from driftgate.queries.inputs import Data, load_events, open_source


def duplicate_keys(spark: SparkSession, data: Data) -> DataFrame:
    """List every business key that occurs more than once within a snapshot."""
    events_df = load_events(spark, data, KEYED_TABLES)
    return metrics.duplicate_keys(events_df, [*SNAPSHOT_KEY, *BUSINESS_KEY])


def rekeyed_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Find claims resubmitted under a new ID, which key-based checks cannot detect."""
    tables = [table for table in KEYED_TABLES if table.dates]
    return records.rekeyed_duplicates(load_events(spark, data, tables))


def shared_event_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Find event IDs assigned to multiple patients, which the duplicate check does not flag."""
    return records.shared_event_ids(load_events(spark, data, KEYED_TABLES))


def orphan_references(spark: SparkSession, data: Data) -> DataFrame:
    """Count claims whose patient or provider is missing from the same release's rosters."""
    source = open_source(spark, data)
    rosters_df = source.read(list(integrity.ROSTERS))
    return integrity.orphan_references(read_events(source, EVENT_TABLES), rosters_df)


def header_line_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """List claims with a missing header, missing lines or mismatched amounts."""
    table_dfs = read_tables(
        open_source(spark, data), [MEDICAL_HEADERS, MEDICAL_SERVICE_LINES]
    )
    return integrity.header_line_reconciliation(*table_dfs.values())


def events_outside_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Count claims outside the patient's enrolment, a sign that tables are out of sync."""
    source = open_source(spark, data)
    spans_df = source.read(integrity.COVERAGE_TABLES)
    return integrity.events_outside_coverage(
        read_events(source, DATED_TABLES), spans_df
    )


def coverage_span_faults(spark: SparkSession, data: Data) -> DataFrame:
    """Count coverage gaps and reversed, duplicate and overlapping spans per snapshot."""
    return count_span_anomalies(
        open_source(spark, data).read(integrity.COVERAGE_TABLES)
    )


def events_after_death(spark: SparkSession, data: Data) -> DataFrame:
    """Find patients with claims after their recorded death, a sign of record linkage errors."""
    source = open_source(spark, data)
    tables = [table for table in DATED_TABLES if table not in TOKEN_TABLES]
    deaths_df = source.read(integrity.DEATH_TABLES)
    return integrity.events_after_death(read_events(source, tables), deaths_df)


def token_identity_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group token pairs that share a token into identities, across all targets and releases."""
    linked_df = identity.link_token_pairs(load_events(spark, data, TOKEN_TABLES))
    return identity.with_group_sizes(linked_df)
