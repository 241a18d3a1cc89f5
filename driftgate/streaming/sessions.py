"""Sessionization of load times, to detect when a load went idle and whether rows arrived later."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from driftgate.columns import RELEASE_KEY
from driftgate.functions.dates import business_date_sql, to_micros, time_bucket_sql
from driftgate.operators.frames import aggregate, get_column_types, union_by_name
from driftgate.profiles import Table
from driftgate.sources.stored import StoredTable
from driftgate.streaming.job import StreamJob

_SCHEMA = (
    "db_name string, schema_name string, suffix string, "
    "session_start timestamp, session_end timestamp, row_count bigint, max_date date"
)
_MERGE_AGGREGATES = (
    "min(session_start) AS session_start",
    "max(session_end) AS session_end",
    "sum(row_count) AS row_count",
    "max(max_date) AS max_date",
)


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each snapshot's sessions that overlap or are at most ``gap`` apart."""
    window_spec = f"PARTITION BY {', '.join(RELEASE_KEY)} ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_session_ids = sessions.selectExpr(
        "*",
        f"unix_micros(session_start) - unix_micros({max_previous_end}) > {to_micros(gap)} AS after_gap",
    ).selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS session")
    return aggregate(
        with_session_ids, [*RELEASE_KEY, "session"], *_MERGE_AGGREGATES
    ).drop("session")


def track_load_sessions(
    rows: DataFrame, path: str, table: Table, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain one row per load session, splitting on inactivity longer than ``gap``.

    Rows in the same time bin of width ``gap`` always share a session, so each task pre-aggregates
    its rows by bin. Only bins and stored sessions are sorted per snapshot. A late row that bridges
    two sessions merges them.
    """
    sink = StoredTable(rows.sparkSession, path, schema=_SCHEMA)
    load_events = rows.filter("loaded_at IS NOT NULL").selectExpr(
        *RELEASE_KEY,
        f"{time_bucket_sql('unix_micros(loaded_at)', gap)} AS cell",
        "loaded_at AS session_start",
        "loaded_at AS session_end",
        "1L AS row_count",
        f"{business_date_sql(table.dates, get_column_types(rows))} AS max_date",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        time_bins = aggregate(batch, [*RELEASE_KEY, "cell"], *_MERGE_AGGREGATES)
        sink.overwrite(
            merge_sessions(union_by_name([sink.read(), time_bins]), gap), batch_id
        )

    return StreamJob(load_events, sink, process_batch)
