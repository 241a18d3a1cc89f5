"""The three standard checks: volume, duplicates and freshness.

The snapshots of all targets and tables are measured together, so the number of shuffles does not
grow with the registry. The reports are then built from one row of metrics per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftgate.checkbook import DUPLICATES, FRESHNESS, VOLUME
from driftgate.columns import SERIES_KEY, SNAPSHOT_KEY, TARGET_KEY
from driftgate.functions.dates import business_date_sql
from driftgate.functions.numbers import change_pct
from driftgate.functions.text import quote_name, quote_text
from driftgate.operators.frames import (
    aggregate,
    get_column_types,
    get_typed_aliases,
    alias_by_type,
)
from driftgate.operators.metrics import (
    count_distinct_entities,
    count_duplicates,
    has_entity_sql,
    with_duplicate_percentage,
)
from driftgate.profiles import Table

VOLUME_MEASURES = [
    "row_count",
    "row_delta",
    "row_delta_pct",
    "patient_count",
    "patient_delta",
    "patient_delta_pct",
]
SCORECARD_MEASURES = ["duplicate_rows", "total_rows", "duplicate_percentage"]

# Count expressions for the reports. An empty snapshot has no metrics, so its counts default to 0.
_ROW_COUNT_SQL = "coalesce(row_count, 0)"
_ENTITY_COUNT_SQL = "if(spec.counts_entities, coalesce(patient_count, 0), NULL)"
_DUPLICATE_ROWS_SQL = (
    "if(duplicate_rows > 0, duplicate_rows, if(spec.null_when_clean, NULL, 0))"
)


def select_check_columns(
    rows: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Select the check inputs from unioned snapshots, using aliases common to all tables.

    Values keep their data types, so snapshots with different column types can be unioned afterwards.
    """
    types = get_column_types(rows)
    entity = table.entity
    key = table.key
    return rows.selectExpr(
        *SNAPSHOT_KEY,
        *extra_columns,
        *alias_by_type(
            "entity_", ((quote_name(name), types[name.lower()]) for name in entity)
        ),
        *alias_by_type(
            "key_", ((quote_name(name), types[name.lower()]) for name in key)
        ),
        f"{has_entity_sql(entity)} AS has_entity",
        f"{business_date_sql(table.dates, types)} AS business_date",
    )


def measure_volume(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, entity count and latest date from ``select_check_columns`` output."""
    entity_columns = get_typed_aliases(rows, "entity_")
    return count_distinct_entities(
        rows, entity_columns, by, "has_entity", {"max_date": "business_date"}
    )


def measure_freshness(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute only the latest business date, which shuffles very little data."""
    return aggregate(rows, by, "max(business_date) AS max_date")


def measure_duplicates(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows with a duplicate business key in ``select_check_columns`` output."""
    return count_duplicates(rows, get_typed_aliases(rows, "key_"), by)


def with_deltas(counts_df: DataFrame) -> DataFrame:
    """Add absolute and percentage deltas relative to ``previous_rows`` and ``previous_patients``."""
    return counts_df.selectExpr(
        "*",
        "row_count - previous_rows AS row_delta",
        "patient_count - previous_patients AS patient_delta",
    ).withColumns(
        {
            "row_delta_pct": change_pct("row_count", "previous_rows"),
            "patient_delta_pct": change_pct("patient_count", "previous_patients"),
        }
    )


def volume_report(metrics: DataFrame) -> DataFrame:
    """Report counts for both versions of each table, with the deltas on the 'new' row.

    ``position`` is the row number within a target, ordered by table and then version.
    """
    counts_df = metrics.filter(VOLUME).selectExpr(
        *SERIES_KEY,
        "version",
        f"{_ROW_COUNT_SQL} AS row_count",
        f"{_ENTITY_COUNT_SQL} AS patient_count",
    )
    window_sql = (
        f"OVER (PARTITION BY {', '.join(TARGET_KEY)} ORDER BY table_name, version)"
    )
    paired_df = counts_df.selectExpr(
        "*",
        f"if(version = 'new', lead(row_count) {window_sql}, NULL) AS previous_rows",
        f"if(version = 'new', lead(patient_count) {window_sql}, NULL) AS previous_patients",
        f"row_number() {window_sql} AS position",
    )
    return with_deltas(paired_df).selectExpr(
        *SERIES_KEY, "version", *VOLUME_MEASURES, "position"
    )


def duplicate_report(metrics: DataFrame) -> DataFrame:
    """Report the duplicates in each keyed table's new snapshot, one row per table."""
    counts_df = metrics.filter(DUPLICATES).selectExpr(
        *SERIES_KEY,
        "spec.prefix",
        "coalesce(total_rows, 0) AS total_rows",
        f"{_DUPLICATE_ROWS_SQL} AS duplicate_rows",
    )
    return with_duplicate_percentage(counts_df)


def duplicate_scorecard(metrics: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Pivot ``duplicate_report`` to one row per target, with three columns for each prefix."""
    pivot_exprs = [
        f"max({name}) FILTER (WHERE prefix = {quote_text(prefix)}) "
        f"AS {quote_name(f'{prefix}_{name}')}"
        for prefix in prefixes
        for name in SCORECARD_MEASURES
    ]
    report_df = duplicate_report(metrics)
    return (
        aggregate(report_df, TARGET_KEY, *pivot_exprs)
        if pivot_exprs
        else report_df.select(*TARGET_KEY)
    )


def freshness_report(metrics: DataFrame) -> DataFrame:
    """Report the latest business date for both versions of each dated table, by test label."""
    return metrics.filter(FRESHNESS).selectExpr(
        *TARGET_KEY, "spec.test", "string(max_date) AS result"
    )


def table_overview(metrics: DataFrame) -> DataFrame:
    """Summarise the results of all three checks in one row per table."""

    def max_for_version_sql(version: str, value_sql: str) -> str:
        return f"max({value_sql}) FILTER (WHERE version = '{version}')"

    pivoted_df = aggregate(
        metrics,
        SERIES_KEY,
        f"{max_for_version_sql('new', _ROW_COUNT_SQL)} AS row_count",
        f"{max_for_version_sql('previous', _ROW_COUNT_SQL)} AS previous_rows",
        f"{max_for_version_sql('new', _ENTITY_COUNT_SQL)} AS patient_count",
        f"{max_for_version_sql('previous', _ENTITY_COUNT_SQL)} AS previous_patients",
        f"{max_for_version_sql('new', 'max_date')} AS new_date",
        f"{max_for_version_sql('previous', 'max_date')} AS previous_date",
        f"max({_DUPLICATE_ROWS_SQL}) FILTER (WHERE {DUPLICATES}) AS duplicate_rows",
        "max(total_rows) AS total_rows",
    )
    return with_duplicate_percentage(with_deltas(pivoted_df)).selectExpr(
        *SERIES_KEY,
        "row_count",
        "row_delta_pct",
        "patient_count AS entity_count",
        "patient_delta_pct AS entity_delta_pct",
        "duplicate_rows",
        "duplicate_percentage",
        "new_date",
        "previous_date",
    )
