"""Streaming matching of service lines to claim headers."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from driftgate.columns import RELEASE_KEY
from driftgate.functions.dates import to_micros, time_bucket_sql
from driftgate.operators.frames import aggregate, union_by_name
from driftgate.operators.skew import salted_lookup
from driftgate.session import checkpoint
from driftgate.sources.stored import StoredTable
from driftgate.streaming.job import NUM_BUCKETS, StreamJob

_RELEASE_SCHEMA = "db_name string, schema_name string, suffix string"
_LEDGER_SCHEMA = (
    f"{_RELEASE_SCHEMA}, encounter_key bigint, cell bigint, at bigint, bucket bigint, "
    "batch_id bigint, lines bigint"
)
_TIME_BIN_KEY = [*RELEASE_KEY, "encounter_key", "cell"]
_EVENT_TIME_KEY = [*_TIME_BIN_KEY, "at", "bucket"]
_MATCHABLE = "encounter_key IS NOT NULL AND loaded_at IS NOT NULL"


def match_lines_to_headers(
    headers: DataFrame,
    lines: DataFrame,
    path: str,
    within: timedelta = timedelta(hours=2),
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Count each snapshot's lines with and without a header loaded at most ``within`` apart.

    A stream-stream join would pair every line of a claim with every header and keep both sides in
    state. Instead, time is split into bins of width ``2 * within``, so a header's match window
    covers the end of one bin and the start of the next. The state stores only the two coverage
    bounds for each claim and bin.

    Lines with a null key or timestamp are counted as unmatched immediately. Other unmatched lines
    are tracked as pending counts in an append-only ledger: a positive delta when lines become
    pending, and a negative delta when a header matches them. Each batch reads only the ledger
    ``buckets`` that receive a header.
    """
    spark = lines.sparkSession
    sink = StoredTable(
        spark,
        path,
        schema=f"{_RELEASE_SCHEMA}, matched_lines bigint, unmatched_lines bigint",
    )
    ledger = StoredTable(
        spark, f"{path}/_waiting", ["bucket"], schema=_LEDGER_SCHEMA, compact=True
    )
    bucket_expr = (
        f"pmod(xxhash64({', '.join(_TIME_BIN_KEY)}), {int(buckets)}) AS bucket"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch.selectExpr("*", bucket_expr))
        # A batch replayed after a restart must not read its own ledger entries.
        pending = ledger.read(ledger.partitions_in(batch.filter("is_header")))
        entries = checkpoint(
            _compute_ledger_deltas(
                pending.filter(f"batch_id < {batch_id}"), batch, batch_id
            )
        )
        if not ledger.has_batch(batch_id):
            ledger.append(
                entries, batch_id, partial(_compact_ledger, batch_id=batch_id)
            )
        sink.overwrite(_update_match_counts(sink.read(), batch, entries), batch_id)

    binned_lines = _bin_lines_by_time(lines, within)
    header_windows = _header_match_windows(headers, within)
    # Include lines in the aggregation so that each batch emits the coverage of their bins.
    coverage = aggregate(
        union_by_name([header_windows, binned_lines.filter("cell IS NOT NULL")]),
        _TIME_BIN_KEY,
        "min(covered_from) AS covered_from",
        "max(covered_until) AS covered_until",
    )
    header_markers = header_windows.selectExpr(*_TIME_BIN_KEY, "true AS is_header")
    return StreamJob(
        union_by_name([binned_lines, header_markers, coverage]), sink, process_batch
    )


def _bin_lines_by_time(lines: DataFrame, within: timedelta) -> DataFrame:
    event_time_expr = f"if({_MATCHABLE}, unix_micros(loaded_at), NULL)"
    return lines.selectExpr(
        *RELEASE_KEY,
        f"if({_MATCHABLE}, encounter_key, NULL) AS encounter_key",
        f"{time_bucket_sql(event_time_expr, 2 * within)} AS cell",
        f"{event_time_expr} AS at",
        "1L AS lines",
    )


def _header_match_windows(headers: DataFrame, within: timedelta) -> DataFrame:
    start, end = (f"unix_micros(loaded_at) {sign} {to_micros(within)}" for sign in "-+")
    bounds_expr = f"""stack(2, {time_bucket_sql(start, 2 * within)}, {start}, NULL,
                        {time_bucket_sql(end, 2 * within)}, NULL, {end})"""
    return headers.filter(_MATCHABLE).selectExpr(
        *RELEASE_KEY,
        "encounter_key",
        f"{bounds_expr} AS (cell, covered_from, covered_until)",
    )


def _compute_ledger_deltas(
    pending: DataFrame, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Return a batch's change in pending line count per time bin and event time."""
    new_lines = batch.filter("at IS NOT NULL").selectExpr(
        *_EVENT_TIME_KEY, "lines AS arrived"
    )
    sum_exprs = (
        "coalesce(sum(lines), 0) AS waiting",
        "coalesce(sum(arrived), 0) AS arrived",
    )
    line_counts = aggregate(
        union_by_name([pending, new_lines]), _EVENT_TIME_KEY, *sum_exprs
    )
    coverage = batch.filter("coalesce(covered_from, covered_until) IS NOT NULL")
    coverage = coverage.select(*_TIME_BIN_KEY, "covered_from", "covered_until")
    delta_expr = (
        "if(at >= covered_from OR at <= covered_until, -waiting, arrived) AS lines"
    )
    joined = salted_lookup(line_counts, coverage, _TIME_BIN_KEY, ["at"], "left")
    return joined.selectExpr(
        *_EVENT_TIME_KEY, f"{batch_id}L AS batch_id", delta_expr
    ).filter("lines != 0")


def _compact_ledger(entries: DataFrame, batch_id: int) -> DataFrame:
    """Sum the deltas from earlier batches and drop those that net to zero."""
    relabeled = entries.withColumn("batch_id", greatest("batch_id", lit(batch_id - 1)))
    return aggregate(
        relabeled, [*_EVENT_TIME_KEY, "batch_id"], "sum(lines) AS lines"
    ).filter("lines != 0")


def _update_match_counts(
    counts: DataFrame, batch: DataFrame, entries: DataFrame
) -> DataFrame:
    partial_counts = [
        counts.selectExpr(
            *RELEASE_KEY, "matched_lines + unmatched_lines AS lines", "unmatched_lines"
        ),
        batch.selectExpr(
            *RELEASE_KEY, "lines", "if(at IS NULL, lines, 0) AS unmatched_lines"
        ),
        entries.selectExpr(*RELEASE_KEY, "lines AS unmatched_lines"),
    ]
    sum_exprs = "sum(lines) AS lines", "sum(unmatched_lines) AS unmatched_lines"
    totals = aggregate(union_by_name(partial_counts), RELEASE_KEY, *sum_exprs).filter(
        "lines > 0"
    )
    matched_expr = "lines - unmatched_lines AS matched_lines"
    return totals.selectExpr(*RELEASE_KEY, matched_expr, "unmatched_lines")
