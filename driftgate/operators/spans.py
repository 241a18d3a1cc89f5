"""Detect coverage span anomalies: reversed, duplicate and overlapping spans, and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftgate.columns import PATIENT_COLUMNS, SNAPSHOT_KEY, TOKEN_COLUMNS
from driftgate.operators.events import PATIENT_COMPLETE, SHARED_COLUMNS
from driftgate.operators.frames import aggregate, add_missing_columns

# End date used for open-ended spans, in days since the Unix epoch.
_OPEN_END_SENTINEL = 1 << 40


def count_span_anomalies(spans_df: DataFrame) -> DataFrame:
    """Count anomalies in patient coverage spans per snapshot. Start and end dates are inclusive.

    ``reversed_rows`` end before they start, and ``unchecked_rows`` lack a patient or a start. Among
    the rest, ``repeated_rows`` share patient and dates with another row, ``overlapping_spans``
    share a day with another span, and ``gaps`` are runs of uncovered days between covered ones.

    Uses a sweep line instead of a self-join. Spans are aggregated to one row per patient and start
    date, so even the placeholder patient's window is bounded by the number of distinct dates.
    """
    fault_sql = f"""CASE WHEN end_date < start_date THEN 'reversed'
                     WHEN start_date IS NULL OR NOT {PATIENT_COMPLETE} THEN 'unchecked' END"""
    conformed_df = add_missing_columns(
        spans_df, SHARED_COLUMNS | {"start_date": "date", "end_date": "date"}
    )
    intervals_df = conformed_df.selectExpr("*", f"{fault_sql} AS _fault").selectExpr(
        *SNAPSHOT_KEY,
        "_fault AS fault",
        "if(_fault IS NULL, patient_id, NULL) AS patient_id",
        *(
            f"if(_fault IS NULL AND patient_id IS NULL, {name}, NULL) AS {name}"
            for name in TOKEN_COLUMNS
        ),
        "if(_fault IS NULL, bigint(unix_date(start_date)), NULL) AS first_day",
        f"if(_fault IS NULL, coalesce(unix_date(end_date), {_OPEN_END_SENTINEL}), NULL) AS last_day",
    )
    partition_keys = [*SNAPSHOT_KEY, "fault", *PATIENT_COLUMNS]
    spans_by_start_df = aggregate(
        aggregate(intervals_df, intervals_df.columns, "count(*) AS copies"),
        [*partition_keys, "first_day"],
        "max(last_day) AS last_day",
        "count(*) AS spans",
        "sum(copies) AS row_count",
        "sum(if(copies > 1, copies, 0)) AS repeats",
    )
    window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY first_day"
    max_previous_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    windowed_df = spans_by_start_df.selectExpr(
        "*",
        f"first_day - {max_previous_end} - 1 AS days_between",
        f"lead(first_day) OVER ({window_spec}) <= last_day AS meets_next",
    )
    overlap_condition = (
        "fault IS NULL AND (spans > 1 OR days_between < 0 OR meets_next)"
    )
    return aggregate(
        windowed_df,
        SNAPSHOT_KEY,
        "sum(row_count) AS total_rows",
        "sum(if(fault = 'reversed', row_count, 0)) AS reversed_rows",
        "sum(if(fault = 'unchecked', row_count, 0)) AS unchecked_rows",
        "sum(if(fault IS NULL, repeats, 0)) AS repeated_rows",
        f"sum(if({overlap_condition}, spans, 0)) AS overlapping_spans",
        "count_if(days_between > 0) AS gaps",
        "sum(greatest(days_between, 0)) AS gap_days",
    )
