"""Streaming volume metrics, duplicate tracking and deduplication for loading snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftgate.columns import RELEASE_KEY, TARGET_KEY
from driftgate.functions.dates import business_date_sql
from driftgate.functions.keys import as_json_sql
from driftgate.functions.numbers import exceeds_threshold
from driftgate.functions.text import quote_name
from driftgate.operators.alerts import DEFAULT_THRESHOLD
from driftgate.operators.checks import with_deltas
from driftgate.operators.frames import (
    MaterializedFrame,
    aggregate,
    get_column_types,
    union_by_name,
)
from driftgate.operators.metrics import (
    count_distinct_entities,
    has_entity_sql,
    with_duplicate_percentage,
)
from driftgate.profiles import Table
from driftgate.sources.stored import StoredTable
from driftgate.streaming.job import (
    StreamJob,
    aggregate_running_counts,
    with_running_counts,
)

_RELEASE_SCHEMA = "db_name string, schema_name string, suffix string"
_COUNT_AGGREGATES = (
    "sum(row_count) AS row_count",
    "sum(patient_count) AS patient_count",
)


def _count_increment_exprs(table: Table) -> list[str]:
    """Return SQL expressions for row and patient count increments from per-entity counts."""
    return [
        "seen - seen_before AS row_count",
        f"bigint(seen_before = 0 AND {has_entity_sql(table.entity)}) AS patient_count",
    ]


def track_snapshot_metrics(rows: DataFrame, path: str, table: Table) -> StreamJob:
    """Track each snapshot's row count, exact distinct patients, max date and last load time."""
    sink = StoredTable(
        rows.sparkSession,
        path,
        schema=f"{_RELEASE_SCHEMA}, row_count bigint, patient_count bigint, max_date date, "
        "last_loaded_at timestamp",
    )
    patient_key = [*RELEASE_KEY, *table.entity]
    max_exprs = ("max(max_date) AS max_date", "max(last_loaded_at) AS last_loaded_at")
    patient_dates = rows.selectExpr(
        *patient_key,
        f"{business_date_sql(table.dates, get_column_types(rows))} AS max_date",
        "loaded_at AS last_loaded_at",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = aggregate_running_counts(
            batch, patient_key, *max_exprs
        ).selectExpr("*", *_count_increment_exprs(table))
        totals = aggregate(
            union_by_name([sink.read(), increments]),
            RELEASE_KEY,
            *_COUNT_AGGREGATES,
            *max_exprs,
        )
        sink.overwrite(totals, batch_id)

    return StreamJob(
        with_running_counts(patient_dates, patient_key), sink, process_batch
    )


def track_duplicate_rate(rows: DataFrame, path: str, table: Table) -> StreamJob:
    """Track each snapshot's duplicate rate and ``alert`` flag, however late duplicates arrive."""
    sink = StoredTable(
        rows.sparkSession,
        path,
        schema=f"{_RELEASE_SCHEMA}, total_rows bigint, duplicate_keys bigint, "
        "duplicate_rows bigint, duplicate_percentage double, alert boolean",
    )
    key = [*RELEASE_KEY, *table.key]
    increment_exprs = {
        "total_rows": "seen - seen_before",
        "duplicate_keys": "bigint(seen > 1 AND seen_before <= 1)",
        "duplicate_rows": "if(seen > 1, seen, 0) - if(seen_before > 1, seen_before, 0)",
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = aggregate_running_counts(batch, key).selectExpr(
            *RELEASE_KEY,
            *(f"{expr} AS {name}" for name, expr in increment_exprs.items()),
        )
        sum_exprs = (f"sum({name}) AS {name}" for name in increment_exprs)
        rates = with_duplicate_percentage(
            aggregate(union_by_name([sink.read(), increments]), RELEASE_KEY, *sum_exprs)
        )
        sink.overwrite(
            rates.selectExpr("*", "duplicate_percentage > 0 AS alert"), batch_id
        )

    return StreamJob(
        with_running_counts(rows.selectExpr(*key), key), sink, process_batch
    )


def load_without_resends(rows: DataFrame, path: str) -> StreamJob:
    """Deduplicate on all columns except ``loaded_at`` and append each row's first occurrence.

    The state stores a SHA-256 hash of each distinct row instead of the full row.
    """
    sink = StoredTable(rows.sparkSession, path, schema=rows.schema)
    dedup_columns = [name for name in rows.columns if name != "loaded_at"]
    value_exprs = [
        f"any_value({name}, true) AS {name}" for name in map(quote_name, dedup_columns)
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = aggregate_running_counts(
            batch, ["_digest"], *value_exprs, "min(loaded_at) AS loaded_at"
        )
        new_rows = counts.filter("seen_before = 0")
        sink.append(new_rows.selectExpr(*map(quote_name, rows.columns)), batch_id)

    hashed_rows = rows.selectExpr(
        "*", f"unhex(sha2({as_json_sql(dedup_columns)}, 256)) AS _digest"
    )
    return StreamJob(with_running_counts(hashed_rows, ["_digest"]), sink, process_batch)


def track_volume_alerts(
    rows: DataFrame,
    path: str,
    table: Table,
    loading: MaterializedFrame,
    baseline: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Compare loading releases with their baselines, raising and clearing volume alerts.

    Args:
        loading: One row per target with the ``suffix`` to monitor. Other releases are ignored.
        baseline: The rows of those targets' previous snapshots. They are counted once, when the
            job is first built; later runs reuse the stored counts.
    """
    sink = StoredTable(rows.sparkSession, path)
    patient_key = [*TARGET_KEY, *table.entity]

    def with_alert_flags(counts: DataFrame) -> DataFrame:
        return with_deltas(counts).withColumns(
            {
                f"{metric}_alert": exceeds_threshold(f"{metric}_delta_pct", threshold)
                for metric in ("row", "patient")
            }
        )

    if not sink.exists():
        baseline_counts = count_distinct_entities(
            baseline, table.entity, TARGET_KEY
        ).withColumnsRenamed(
            {"row_count": "previous_rows", "patient_count": "previous_patients"}
        )
        initial_counts = loading.frame.selectExpr(
            *TARGET_KEY, "0L AS row_count", "0L AS patient_count"
        )
        sink.overwrite(
            with_alert_flags(
                initial_counts.join(baseline_counts, TARGET_KEY, "left").fillna(0)
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = aggregate_running_counts(batch, patient_key).selectExpr(
            *TARGET_KEY, *_count_increment_exprs(table)
        )
        baseline_exprs = (
            f"max({name}) AS {name}" for name in ("previous_rows", "previous_patients")
        )
        totals = aggregate(
            union_by_name([sink.read(), increments]),
            TARGET_KEY,
            *_COUNT_AGGREGATES,
            *baseline_exprs,
        )
        sink.overwrite(with_alert_flags(totals), batch_id)

    monitored_rows = rows.join(loading.for_join(), RELEASE_KEY, "left_semi").selectExpr(
        *patient_key
    )
    return StreamJob(
        with_running_counts(monitored_rows, patient_key), sink, process_batch
    )
