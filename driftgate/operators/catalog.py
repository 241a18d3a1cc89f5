"""Table catalog queries: snapshot listing, snapshot ordering and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftgate.columns import SERIES_KEY, SNAPSHOT_KEY, TARGET_KEY
from driftgate.functions.text import is_in_sql
from driftgate.profiles import Table

CATALOG_SCHEMA = (
    "db_name string, schema_name string, object_name string, "
    "column_names array<string>, created_at timestamp"
)

# Location of the release log in each database.
LOG_SCHEMA_NAME = "INTERNAL"
LOG_OBJECT_NAME = "COHORT_METADATA"

# The window that orders the snapshots of one target and table from oldest to newest.
SERIES_WINDOW_SQL = (
    f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY created_at, suffix)"
)


def list_release_logs(catalog: DataFrame) -> DataFrame:
    """Return the ``db_name`` of each database that has a release log."""
    is_log = f"schema_name = '{LOG_SCHEMA_NAME}' AND object_name = '{LOG_OBJECT_NAME}'"
    return catalog.filter(is_log).select("db_name")


def list_catalog_snapshots(
    catalog: DataFrame, tables: Sequence[Table] | None = None
) -> DataFrame:
    """Split object names at their last underscore into ``table_name`` and ``suffix``.

    Objects whose names do not split into two parts are not snapshots and are excluded. If
    ``tables`` is given, only snapshots of those tables are returned.
    """
    parsed_df = catalog.selectExpr(
        "*", "substring_index(object_name, '_', -1) AS suffix"
    ).selectExpr(
        *TARGET_KEY,
        "left(object_name, length(object_name) - length(suffix) - 1) AS table_name",
        "suffix",
        "column_names",
        "created_at",
    )
    table_filter = (
        "true" if tables is None else is_in_sql("table_name", (t.name for t in tables))
    )
    return parsed_df.filter(f"table_name != '' AND suffix != '' AND {table_filter}")


def snapshot_series(
    catalog: DataFrame, tables: Sequence[Table] | None = None
) -> DataFrame:
    """Return each catalog snapshot with its ``position``, ``previous_suffix`` and ``is_last``."""
    return list_catalog_snapshots(catalog, tables).selectExpr(
        *SNAPSHOT_KEY,
        "created_at",
        f"row_number() {SERIES_WINDOW_SQL} AS position",
        f"lag(suffix) {SERIES_WINDOW_SQL} AS previous_suffix",
        f"lead(suffix) {SERIES_WINDOW_SQL} IS NULL AS is_last",
    )


def schema_drift(catalog: DataFrame) -> DataFrame:
    """List the columns that each snapshot added or dropped relative to the previous snapshot."""
    schemas_df = list_catalog_snapshots(catalog).selectExpr(
        *SNAPSHOT_KEY,
        f"lag(suffix) {SERIES_WINDOW_SQL} AS previous_suffix",
        "column_names AS later",
        f"lag(column_names) {SERIES_WINDOW_SQL} AS earlier",
    )
    column_diff_sql = (
        "explode(concat(array_except(later, earlier), array_except(earlier, later)))"
    )
    return (
        schemas_df.selectExpr("*", f"{column_diff_sql} AS column_name")
        .filter("column_name IS NOT NULL")
        .selectExpr(
            *SNAPSHOT_KEY,
            "column_name",
            "previous_suffix",
            "if(array_contains(later, column_name), 'added', 'dropped') AS change",
        )
    )
