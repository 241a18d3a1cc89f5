"""A persisted table of per-snapshot metrics that avoids recomputing baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS, SNAPSHOT_KEY
from driftgate.functions.keys import SNAPSHOT_ID, with_snapshot_id
from driftgate.functions.text import is_in_sql
from driftgate.operators.frames import MaterializedFrame, pin
from driftgate.operators.metrics import (
    count_distinct_entities,
    count_duplicates,
    row_count,
)
from driftgate.plans.reading import filter_selected_snapshots
from driftgate.sources.stored import StoredTable

_SCHEMA = (
    "db_name string, schema_name string, table_name string, suffix string, "
    "row_count bigint, patient_count bigint, duplicate_rows bigint, max_date date"
)


def snapshot_metrics(snapshots_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute event metrics per snapshot. ``duplicate_rows`` is null for tables without a key."""
    events_df = with_snapshot_id(events_df)
    max_columns = {"max_date": "business_date"}
    volume_df = count_distinct_entities(
        events_df, PATIENT_COLUMNS, SNAPSHOT_ID, "has_patient", max_columns
    )
    duplicates_df = count_duplicates(
        events_df.filter("is_keyed"), BUSINESS_KEY, SNAPSHOT_ID
    )
    return (
        with_snapshot_id(snapshots_df)
        .join(volume_df.join(duplicates_df, SNAPSHOT_ID, "left"), SNAPSHOT_ID)
        .selectExpr(
            *SNAPSHOT_KEY, "row_count", "patient_count", "duplicate_rows", "max_date"
        )
    )


class MetricsTable:
    """One row of metrics per snapshot, recomputed only when the snapshot's row count changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._stored = StoredTable(spark, path, schema=_SCHEMA, compact=True)

    def read(self) -> DataFrame:
        return self._stored.read()

    def update(self, events_df: DataFrame) -> DataFrame:
        """Upsert metrics for new or changed snapshots and return the full table.

        The added ``action`` column is 'inserted', 'updated' or 'kept'. Rows for dropped snapshots
        are retained.
        """
        existing_df = self.read().selectExpr(*SNAPSHOT_KEY, "row_count AS known_rows")
        changed = pin(
            row_count(events_df, SNAPSHOT_KEY)
            .join(existing_df, SNAPSHOT_KEY, "left")
            .filter("row_count IS DISTINCT FROM known_rows")
            .selectExpr(
                *SNAPSHOT_KEY, "if(known_rows IS NULL, 'inserted', 'updated') AS action"
            )
        )
        if not changed.frame.isEmpty():
            keys_df = changed.frame.selectExpr(*SNAPSHOT_KEY)
            changed_events_df = filter_selected_snapshots(
                _with_pushdown_filter(events_df, changed), changed
            )
            self._stored.replace_keys(
                snapshot_metrics(keys_df, changed_events_df), keys_df
            )
        return (
            self.read()
            .join(changed.frame, SNAPSHOT_KEY, "left")
            .fillna({"action": "kept"})
        )


def _with_pushdown_filter(
    events_df: DataFrame, snapshots: MaterializedFrame
) -> DataFrame:
    """Add a predicate that Spark can push down to skip files from other releases."""
    records = list(snapshots.records())
    return events_df.filter(
        " AND ".join(is_in_sql(c, (row[c] for row in records)) for c in SNAPSHOT_KEY)
    )
