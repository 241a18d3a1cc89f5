"""Streaming jobs that process new release log entries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from driftgate.checkbook import STANDARD_BOOK, CheckBook
from driftgate.columns import TARGET_KEY
from driftgate.functions.text import trimmed_or_empty
from driftgate.operators.alerts import ALERT_COLUMNS, DEFAULT_THRESHOLD
from driftgate.operators.frames import aggregate, pin, union_by_name, string_schema
from driftgate.operators.gate import apply_release_gate
from driftgate.operators.releases import LOG_SCHEMA, deciding_entries
from driftgate.operators.skew import top_n_per_group
from driftgate.plans.review import Review
from driftgate.sources.base import Source
from driftgate.sources.stored import StoredTable
from driftgate.streaming.job import NUM_BUCKETS, StreamJob

_WATCH_SCHEMA = (
    "db_name string, entries bigint, cohort_id string, run_start_time timestamp, status string, "
    "awaits_review boolean, previous_cohort_id string, "
    "head array<struct<run_start_time: timestamp, cohort_id: string, status: string>>, bucket long"
)
_ALERT_COLUMNS = [*TARGET_KEY, *ALERT_COLUMNS, "new_suffix", "previous_suffix"]


def watch_releases(log: DataFrame, path: str, buckets: int = NUM_BUCKETS) -> StreamJob:
    """Maintain one row per database with its latest log entry and an ``awaits_review`` flag.

    Each row stores the two latest entries in ``head``, which is enough to handle late arrivals.
    Databases are hash-partitioned into ``buckets``, which must not change across restarts. A batch
    reads and overwrites only the affected buckets.
    """
    sink = StoredTable(
        log.sparkSession, path, ["bucket"], schema=_WATCH_SCHEMA, compact=True
    )
    bucket_expr = f"pmod(xxhash64(db_name), {int(buckets)}) AS bucket"
    entries = log.selectExpr(
        "db_name",
        "1L AS entries",
        "array(struct(run_start_time, cohort_id, status)) AS head",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_partitions = sink.partitions_in(batch.selectExpr(bucket_expr))
        combined = union_by_name(
            [sink.read(affected_partitions).select(*batch.columns), batch]
        )
        candidates = combined.selectExpr("db_name", "explode(head) AS entry")
        latest_entries = aggregate(
            union_by_name(
                [
                    combined.drop("head"),
                    top_n_per_group(candidates, ["db_name"], [desc("entry")], 2),
                ]
            ),
            ["db_name"],
            "sum(entries) AS entries",
            "sort_array(collect_list(entry), false) AS head",
        )
        with_status = latest_entries.withColumn(
            "status", trimmed_or_empty(expr("head[0].status"))
        )
        state = with_status.selectExpr(
            "db_name",
            "entries",
            "head[0].cohort_id AS cohort_id",
            "head[0].run_start_time AS run_start_time",
            "status",
            "status = 'QA' AS awaits_review",
            "get(head, 1).cohort_id AS previous_cohort_id",
            "head",
            bucket_expr,
        )
        sink.replace(state, batch_id=batch_id)

    return StreamJob(entries, sink, process_batch)


def keep_alerts_current(
    log: DataFrame,
    path: str,
    source: Source,
    registry: DataFrame,
    book: CheckBook = STANDARD_BOOK,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Check a database's pending targets whenever new log entries arrive, and store their alerts.

    All of a target's alerts are replaced together, which clears those of superseded releases. Only
    the log entries that can still affect the release gate are retained.
    """
    spark = log.sparkSession
    alerts_table = StoredTable(spark, path, schema=string_schema(_ALERT_COLUMNS))
    log_table = StoredTable(spark, f"{path}/_entries", schema=LOG_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if not log_table.has_batch(batch_id):
            log_table.overwrite(
                deciding_entries(union_by_name([log_table.read(), batch])), batch_id
            )
        affected_targets = registry.join(
            batch.select("db_name").distinct(), "db_name", "left_semi"
        )
        gate_results = pin(
            apply_release_gate(
                affected_targets, log_table.read(), source.readable_logs()
            )
        )
        review = Review(source, gate_results, datetime.now(UTC), book, threshold)
        current_alerts = review.breaches.join(
            gate_results.for_join(), TARGET_KEY
        ).selectExpr(*_ALERT_COLUMNS)
        alerts_table.replace_keys(
            current_alerts, gate_results.frame.selectExpr(*TARGET_KEY), batch_id
        )

    return StreamJob(
        log.join(registry.select("db_name"), "db_name", "left_semi"),
        alerts_table,
        process_batch,
    )
