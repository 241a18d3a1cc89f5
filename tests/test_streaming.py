"""Tests for streaming job state across micro-batches and recovery from crashes after commits."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from driftgate import StackedSource
from driftgate.operators.frames import create_local_df, pin
from driftgate.profiles import MEDICAL_EVENTS, PLAID
from driftgate.sources.stored import StoredTable
from driftgate.streaming import loads
from driftgate.streaming.job import read_parquet_stream
from driftgate.streaming.matching import match_lines_to_headers
from driftgate.streaming.releases import keep_alerts_current, watch_releases
from driftgate.streaming.sessions import track_load_sessions
from tests.support import SCHEMAS, START_TIME, WarehouseBuilder, collect_sorted_rows

RELEASE_KEY = {"db_name": "A", "schema_name": "S", "suffix": "2"}


class FileStreamInput:
    """A streaming source directory that receives test rows for one table, one Parquet file at a time."""

    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self.folder = base_dir / table
        self.schema = SCHEMAS[table]
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), from_arrow_schema(self.schema), 1
        )

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        table = pa.Table.from_pylist(
            [{**RELEASE_KEY, **row} for row in rows], self.schema
        )
        pq.write_table(table, self.folder / f"{file_index}.parquet")


def loaded_at_minute(minutes: float) -> dict:
    return {"loaded_at": START_TIME + timedelta(minutes=minutes)}


@pytest.fixture
def events(spark, tmp_path) -> FileStreamInput:
    return FileStreamInput(spark, tmp_path, "medical_events")


@pytest.fixture
def survive(tmp_path, monkeypatch):
    """Return a runner that crashes a job after every table commit and restarts it until it catches up."""
    original_commit = StoredTable._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError("stopped for the test")

    def run_with_restarts(build_job, *streams):
        for _ in range(5):
            job = build_job(*streams, str(tmp_path / "result"))
            with monkeypatch.context() as patch:
                patch.setattr(StoredTable, "_commit", commit_and_crash)
                try:
                    job.catch_up()
                except StreamingQueryException as exc:
                    assert "stopped for the test" in str(exc)
                else:
                    return job.table.read()
        raise AssertionError("the job keeps committing the same batch")

    return run_with_restarts


def test_duplicate_in_later_batch_counts_both_rows_as_duplicates(events, survive):
    build_job = partial(loads.track_duplicate_rate, table=MEDICAL_EVENTS)
    columns = ("total_rows", "duplicate_keys", "duplicate_rows", "alert")
    events.deliver({"medical_event_id": None}, {"medical_event_id": 1})
    assert collect_sorted_rows(survive(build_job, events.stream), *columns) == [
        (2, 0, 0, False)
    ]
    events.deliver({"medical_event_id": None})
    assert collect_sorted_rows(survive(build_job, events.stream), *columns) == [
        (3, 1, 2, True)
    ]


def test_patient_count_is_distinct_across_batches(events, survive):
    build_job = partial(loads.track_snapshot_metrics, table=MEDICAL_EVENTS)
    events.deliver({"patient_id": 1, **loaded_at_minute(9)}, {"patient_id": None})
    events.deliver(
        {"patient_id": 1, **loaded_at_minute(3)},
        {"patient_id": 2, "service_date": START_TIME.date()},
    )
    columns = ("row_count", "patient_count", "max_date", "last_loaded_at")
    actual = collect_sorted_rows(survive(build_job, events.stream), *columns)
    assert actual == [(4, 2, START_TIME.date(), loaded_at_minute(9)["loaded_at"])]


def test_deduplicates_resent_rows_keeping_first_arrival(events, survive):
    events.deliver({"code": "a", **loaded_at_minute(5)})
    survive(loads.load_without_resends, events.stream)
    events.deliver({"code": "a", **loaded_at_minute(0)}, {"code": "A"})
    result_df = survive(loads.load_without_resends, events.stream)
    assert collect_sorted_rows(result_df, "code", "loaded_at") == [
        ("A", None),
        ("a", loaded_at_minute(5)["loaded_at"]),
    ]


def test_volume_alert_clears_when_remaining_rows_arrive(spark, events, survive):
    key_schema = "db_name string, schema_name string, suffix string"
    build_job = partial(
        loads.track_volume_alerts,
        table=MEDICAL_EVENTS,
        loading=pin(
            create_local_df(spark, [("A", "S", "2"), ("B", "S", "2")], key_schema)
        ),
        baseline=create_local_df(
            spark, [("A", "S", "1", 7)] * 2, f"{key_schema}, patient_id bigint"
        ),
    )
    columns = ("db_name", "row_delta_pct", "row_alert", "patient_count")
    events.deliver({"patient_id": 7}, {"patient_id": 8, "suffix": "1"})
    partial_load_rows = collect_sorted_rows(survive(build_job, events.stream), *columns)
    assert partial_load_rows == [("A", -50.0, True, 1), ("B", None, False, 0)]
    events.deliver({"patient_id": 7})
    assert collect_sorted_rows(survive(build_job, events.stream), *columns)[0] == (
        "A",
        0.0,
        False,
        1,
    )


def test_late_row_merges_two_sessions(events, survive):
    build_job = partial(track_load_sessions, table=MEDICAL_EVENTS)
    events.deliver(
        loaded_at_minute(0), loaded_at_minute(60), loaded_at_minute(90.001), {}
    )
    assert collect_sorted_rows(survive(build_job, events.stream), "row_count") == [
        (1,),
        (1,),
        (1,),
    ]
    events.deliver(loaded_at_minute(30))
    assert collect_sorted_rows(survive(build_job, events.stream), "row_count") == [
        (1,),
        (3,),
    ]


def test_lines_match_headers_regardless_of_arrival_order(
    spark, tmp_path, survive, monkeypatch
):
    monkeypatch.setattr("driftgate.sources.stored.MERGED_APPENDS", 2)
    headers = FileStreamInput(spark, tmp_path, "medical_headers")
    lines = FileStreamInput(spark, tmp_path, "medical_service_lines")

    def run_and_get_match_counts():
        result_df = survive(match_lines_to_headers, headers.stream, lines.stream)
        return collect_sorted_rows(result_df, "matched_lines", "unmatched_lines")

    headers.deliver({"encounter_key": 1, **loaded_at_minute(0)})
    lines.deliver(
        *(
            {"encounter_key": 2, **loaded_at_minute(minutes)}
            for minutes in (-120, 120, 120.001)
        ),
        loaded_at_minute(0),
    )
    assert run_and_get_match_counts() == [(0, 4)]
    headers.deliver(
        {"encounter_key": 2, **loaded_at_minute(0)},
        {"encounter_key": 2, **loaded_at_minute(0)},
        loaded_at_minute(0),
    )
    lines.deliver({"encounter_key": 1, **loaded_at_minute(-120)})
    assert run_and_get_match_counts() == [(3, 2)]


def count_written_rows(base_dir: Path) -> int:
    """Count the rows in the Parquet files of every stored table version under ``base_dir``."""
    return sum(
        pq.read_metadata(path).num_rows for path in base_dir.rglob("v*/**/*.parquet")
    )


def test_small_batch_does_not_rewrite_pending_lines(spark, tmp_path):
    headers = FileStreamInput(spark, tmp_path, "medical_headers")
    lines = FileStreamInput(spark, tmp_path, "medical_service_lines")
    job = match_lines_to_headers(headers.stream, lines.stream, str(tmp_path / "result"))
    lines.deliver(
        *(
            {"encounter_key": key, **loaded_at_minute(0)}
            for key in [*range(1000), *[None] * 1000]
        )
    )
    job.catch_up()
    assert count_written_rows(tmp_path / "result/_waiting") == 1000
    lines.deliver({"encounter_key": 1, **loaded_at_minute(1)})
    headers.deliver({"encounter_key": 2, **loaded_at_minute(0)})
    job.catch_up()
    assert count_written_rows(tmp_path / "result/_waiting") == 1002
    assert collect_sorted_rows(
        job.table.read(), "matched_lines", "unmatched_lines"
    ) == [(1, 2000)]


def test_small_batch_rewrites_only_affected_database_bucket(spark, tmp_path):
    release_log = FileStreamInput(spark, tmp_path, "cohort_metadata")
    job = watch_releases(release_log.stream, str(tmp_path / "result"))
    for db_ids in (range(1000), [7]):
        release_log.deliver(*({"db_name": str(db_id)} for db_id in db_ids))
        job.catch_up()
    assert count_written_rows(tmp_path / "result") < 1100
    assert collect_sorted_rows(job.table.read().groupBy("entries").count()) == [
        (1, 999),
        (2, 1),
    ]


def test_late_release_log_entry_is_merged_in_sort_order(spark, tmp_path, survive):
    release_log = FileStreamInput(spark, tmp_path, "cohort_metadata")
    release_log.deliver(
        {"cohort_id": "c", "status": " QA", "run_start_time": START_TIME},
        {"cohort_id": "a"},
    )
    survive(watch_releases, release_log.stream)
    release_log.deliver({"cohort_id": "b"})
    columns = ("entries", "cohort_id", "awaits_review", "previous_cohort_id")
    assert collect_sorted_rows(
        survive(watch_releases, release_log.stream), *columns
    ) == [(3, "c", True, "b")]


def test_alerts_clear_when_release_is_superseded(spark, tmp_path, survive):
    warehouse = WarehouseBuilder()
    for db_name in "AB":
        warehouse.under_review(db_name, PLAID)
        warehouse.event("medical_events", db_name, "2", 1, copies=2)
    warehouse.unlist("B", "PLANS_2")
    source = StackedSource(spark, warehouse.write(tmp_path / "data"))
    build_job = partial(keep_alerts_current, source=source, registry=source.registry())
    release_log = FileStreamInput(spark, tmp_path, "cohort_metadata")

    release_log.deliver(*warehouse.rows["cohort_metadata"])
    assert collect_sorted_rows(
        survive(build_job, release_log.stream), "db_name", "new_suffix"
    ) == [("A", "2"), ("B", "2")]
    release_log.deliver(
        {"status": "LATEST", "run_start_time": START_TIME + timedelta(days=30)}
    )
    assert collect_sorted_rows(
        survive(build_job, release_log.stream), "db_name", "new_suffix"
    ) == [("B", "2")]
