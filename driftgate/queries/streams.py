"""Streaming jobs, each run by replaying a full stored table in micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import TARGET_KEY
from driftgate.operators.comparison import Comparison
from driftgate.operators.frames import pin
from driftgate.operators.releases import LOG_SCHEMA
from driftgate.plans.reading import get_comparable_snapshots
from driftgate.profiles import (
    MEDICAL_EVENTS,
    MEDICAL_HEADERS,
    MEDICAL_SERVICE_LINES,
    PHARMACY_EVENTS,
)
from driftgate.queries.inputs import Data, load_gated_registry, open_source
from driftgate.sources.base import collect_snapshots
from driftgate.streaming import loads
from driftgate.streaming.matching import match_lines_to_headers
from driftgate.streaming.releases import keep_alerts_current, watch_releases
from driftgate.streaming.replay import replay
from driftgate.streaming.sessions import track_load_sessions

# Read schemas for each job's incoming files.
_RELEASE_SCHEMA = "db_name string, schema_name string, suffix string"
_TOKENS_SCHEMA = "patient_token_1 string, patient_token_2 string"
_LOG_HEADS_SCHEMA = (
    "db_name string, cohort_id string, status string, run_start_time timestamp"
)
_LINE_DATES_SCHEMA = (
    f"{_RELEASE_SCHEMA}, {_TOKENS_SCHEMA}, service_to date, service_from date, date_of_service date, "
    "loaded_at timestamp"
)
_HEADER_KEYS_SCHEMA = f"{_RELEASE_SCHEMA}, encounter_key bigint, {_TOKENS_SCHEMA}"
_DRUG_CLAIMS_SCHEMA = (
    f"{_RELEASE_SCHEMA}, claim_id bigint, {_TOKENS_SCHEMA}, fill_date date, feed string, provider_id bigint, "
    "code string, paid_cents bigint, loaded_at timestamp"
)
_FILL_PATIENTS_SCHEMA = f"{_RELEASE_SCHEMA}, patient_id bigint"
_SERVICE_TIMES_SCHEMA = f"{_RELEASE_SCHEMA}, service_date date, loaded_at timestamp"
_CLAIM_TIMES_SCHEMA = f"{_RELEASE_SCHEMA}, encounter_key bigint, loaded_at timestamp"


def stream_qa_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Check targets as new release log entries arrive and update their stored alerts."""
    source = open_source(spark, data)
    job = partial(keep_alerts_current, source=source, registry=source.registry())
    return replay(job, [(source.release_log(), LOG_SCHEMA)])


def stream_release_watch(spark: SparkSession, data: Data) -> DataFrame:
    """Stream the logs to track each database's latest release and whether it is pending review."""
    log_df = open_source(spark, data).release_log()
    return replay(watch_releases, [(log_df, _LOG_HEADS_SCHEMA)]).drop("head", "bucket")


def stream_snapshot_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Track row count, patient count and latest date per service-line snapshot as it loads."""
    lines_df = open_source(spark, data).table(MEDICAL_SERVICE_LINES.name)
    job = partial(loads.track_snapshot_metrics, table=MEDICAL_SERVICE_LINES)
    return replay(job, [(lines_df, _LINE_DATES_SCHEMA)])


def stream_duplicate_rate(spark: SparkSession, data: Data) -> DataFrame:
    """Track each snapshot's duplicate rate as its claim headers load."""
    headers_df = open_source(spark, data).table(MEDICAL_HEADERS.name)
    job = partial(loads.track_duplicate_rate, table=MEDICAL_HEADERS)
    return replay(job, [(headers_df, _HEADER_KEYS_SCHEMA)])


def stream_dedup_load(spark: SparkSession, data: Data) -> DataFrame:
    """Load incoming drug claims exactly once, deduplicating resubmitted claims."""
    claims_df = open_source(spark, data).table("PHARMACY")
    return replay(loads.load_without_resends, [(claims_df, _DRUG_CLAIMS_SCHEMA)]).drop(
        "loaded_at"
    )


def stream_volume_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each loading release's drug fill volume with its baseline as rows arrive."""
    source, gated_df = load_gated_registry(spark, data)
    snapshots = get_comparable_snapshots(source, gated_df, [PHARMACY_EVENTS])
    comparison = Comparison.of(
        snapshots, source.read([PHARMACY_EVENTS.name], collect_snapshots(snapshots))
    )
    job = partial(
        loads.track_volume_alerts,
        table=PHARMACY_EVENTS,
        loading=pin(snapshots.frame.filter("is_new")),
        baseline=comparison.previous_rows,
    )
    return replay(
        job, [(source.table(PHARMACY_EVENTS.name), _FILL_PATIENTS_SCHEMA)]
    ).selectExpr(
        *TARGET_KEY,
        "row_count",
        "patient_count",
        "row_delta_pct",
        "patient_delta_pct",
        "row_alert",
        "patient_alert",
    )


def stream_load_sessions(spark: SparkSession, data: Data) -> DataFrame:
    """Sessionize each snapshot's medical events by load time."""
    events_df = open_source(spark, data).table(MEDICAL_EVENTS.name)
    return replay(
        partial(track_load_sessions, table=MEDICAL_EVENTS),
        [(events_df, _SERVICE_TIMES_SCHEMA)],
    )


def stream_header_line_match(spark: SparkSession, data: Data) -> DataFrame:
    """Count service lines with and without a matching claim header loaded within two hours."""
    source = open_source(spark, data)
    tables = (MEDICAL_HEADERS, MEDICAL_SERVICE_LINES)
    return replay(
        match_lines_to_headers,
        [(source.table(t.name), _CLAIM_TIMES_SCHEMA) for t in tables],
    )
