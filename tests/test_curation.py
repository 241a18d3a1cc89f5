"""Tests for the jobs that write cleaned, merged or sampled data."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from driftgate import Snapshot, StackedSource
from driftgate.columns import BUSINESS_KEY, SERIES_KEY
from driftgate.failures import MissingSnapshotError
from driftgate.operators.frames import create_local_df
from driftgate.plans.curation import CurrentTable, write_deduplicated, write_validated
from driftgate.plans.metrics_table import MetricsTable
from driftgate.plans.reading import get_new_snapshots, read_selected
from driftgate.profiles import INPATIENT_EVENTS, MEDICAL_HEADERS, PHARMACY_EVENTS, PLAID
from driftgate.queries.curation import review_sample
from driftgate.queries.expected import expected_sql
from driftgate.queries.inputs import load_events, load_gated_registry
from driftgate.sources.snapshot_store import SnapshotStore
from driftgate.sources.stored import StoredTable
from tests.support import (
    START_TIME,
    WarehouseBuilder,
    run_duckdb_query,
    records,
    collect_sorted_rows,
)


def test_accepted_and_quarantined_rows_match_input_after_rerun(
    spark, hostile_dir, tmp_path
):
    source, gated_registry = load_gated_registry(spark, hostile_dir)
    snapshots = get_new_snapshots(gated_registry, [MEDICAL_HEADERS])
    for _ in range(2):
        (output,) = write_deduplicated(
            source, [MEDICAL_HEADERS], snapshots, str(tmp_path)
        )
    input_df = read_selected(source, MEDICAL_HEADERS, snapshots)
    written_df = output.accepted().unionByName(output.quarantined())
    assert collect_sorted_rows(written_df, *input_df.columns) == collect_sorted_rows(
        input_df
    )
    removed_count = sum(row["removed_rows"] for row in records(output.accepted()))
    assert removed_count == output.quarantined().count() > 0


def test_invalid_row_is_quarantined_once_with_all_reasons(spark, tmp_path):
    warehouse = WarehouseBuilder()
    invalid_dates = {
        "admit_date": date(2099, 2, 1),
        "discharge_date": date(2099, 1, 1),
        "loaded_at": START_TIME,
    }
    warehouse.event("inpatient_events", "A", "1", None, **invalid_dates)
    warehouse.event(
        "inpatient_events", "A", "1", 7, 2, patient_id=1, admit_date=START_TIME.date()
    )
    source = StackedSource(spark, warehouse.write(tmp_path / "data"))
    for _ in range(2):
        (output,) = write_validated(source, [INPATIENT_EVENTS], str(tmp_path / "out"))
    assert collect_sorted_rows(output.accepted(), "utilization_id") == [(7,), (7,)]
    assert collect_sorted_rows(output.quarantined(), "reasons") == [
        (["missing_id", "missing_patient", "future_date", "reversed_dates"],)
    ]


def test_release_merge_is_idempotent_and_scoped_to_its_targets(spark, tmp_path):
    def create_release_df(db_name, suffix, cents_by_id):
        rows = [
            (db_name, "S", suffix, event_id, None, cents)
            for event_id, cents in cents_by_id.items()
        ]
        release_key_schema = "db_name string, schema_name string, suffix string"
        event_schema = "pharmacy_event_id bigint, patient_id bigint, paid_cents bigint"
        return create_local_df(spark, rows, f"{release_key_schema}, {event_schema}")

    def collect_current_rows():
        return collect_sorted_rows(
            current_table.read(), "db_name", "pharmacy_event_id", "paid_cents", "state"
        )

    current_table = CurrentTable(spark, str(tmp_path), PHARMACY_EVENTS, ["paid_cents"])
    current_table.start_from(
        create_release_df("A", "1", {1: 5, 2: 5, 3: 5}).union(
            create_release_df("B", "1", {1: 5})
        )
    )
    second_release_df = create_release_df("A", "2", {1: 5, 2: None, None: 9})
    expected_rows = [
        ("A", None, 9, "inserted"),
        ("A", 1, 5, "unchanged"),
        ("A", 2, None, "updated"),
        ("A", 3, 5, "deleted"),
        ("B", 1, 5, "unchanged"),
    ]
    for _ in range(2):
        current_table.promote(second_release_df, second_release_df)
        assert collect_current_rows() == expected_rows

    third_release_df = create_release_df("A", "3", {2: None, 3: 5})
    with pytest.raises(PySparkException):
        current_table.promote(
            third_release_df.withColumn("paid_cents", expr("bigint(db_name)")),
            third_release_df,
        )
    assert collect_current_rows() == expected_rows
    current_table.promote(third_release_df, third_release_df)
    expected_states = ["deleted", "deleted", "unchanged", "inserted", "unchanged"]
    assert [row[-1] for row in collect_current_rows()] == expected_states


def test_metrics_are_recomputed_only_for_changed_snapshots(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for suffix, event_id in (
        ("dropped", 1),
        ("same", 1),
        ("grown", 1),
        ("grown", 2),
        ("new", 2),
    ):
        warehouse.event("pharmacy_events", "A", suffix, event_id)
    events_df = load_events(
        spark, warehouse.write(tmp_path / "data"), [PHARMACY_EVENTS]
    )
    table = MetricsTable(spark, str(tmp_path / "metrics"))
    table.update(events_df.filter("event_id = 1"))
    initial_rows = collect_sorted_rows(table.read())

    updated_events_df = events_df.filter("suffix != 'dropped'")
    with pytest.raises(PySparkException):
        table.update(
            updated_events_df.withColumn("patient_id", expr("bigint(db_name)"))
        )
    assert collect_sorted_rows(table.read()) == initial_rows
    assert collect_sorted_rows(
        table.update(updated_events_df), "suffix", "row_count", "action"
    ) == [
        ("dropped", 1, "kept"),
        ("grown", 2, "updated"),
        ("new", 1, "inserted"),
        ("same", 1, "kept"),
    ]
    files = table.read().inputFiles()
    assert {row["action"] for row in records(table.update(updated_events_df))} == {
        "kept"
    }
    assert table.read().inputFiles() == files


def test_store_reads_and_overwrites_individual_snapshots(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.event(
        "medical_headers", "A", "007", None, 2, claim_note="é\n" * 20_000, feed=""
    )
    warehouse.event("medical_headers", "A", "8", 1)
    warehouse.list_object("A", "S", "MEDICAL_HEADERS_9", [], START_TIME)
    source = StackedSource(spark, warehouse.write(tmp_path / "data"))
    store = SnapshotStore(spark, str(tmp_path / "store"), [MEDICAL_HEADERS])
    for _ in range(2):
        store.load(source)

    input_df = source.table("medical_headers").filter("suffix = '007'")
    stored_df = store.read("A", "S", "MEDICAL_HEADERS_007")
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        input_df.dtypes,
        collect_sorted_rows(input_df),
    )
    assert len(stored_df.inputFiles()) == 1
    assert store.read("A", "S", "MEDICAL_HEADERS_9").isEmpty()
    with pytest.raises(MissingSnapshotError):
        store.read("A", "S", "MEDICAL_HEADERS_7")

    store.write(Snapshot("A", "S", "MEDICAL_HEADERS", "8"), input_df.limit(0))
    assert (
        store.read("A", "S", "MEDICAL_HEADERS_007").inputFiles()
        == stored_df.inputFiles()
    )
    assert collect_sorted_rows(store.inventory(), "object_name", "row_count") == [
        ("MEDICAL_HEADERS_007", 2),
        ("MEDICAL_HEADERS_8", 0),
        ("MEDICAL_HEADERS_9", 0),
    ]


def test_sample_has_up_to_five_valid_candidates_per_feed(spark, data_dir, tmp_path):
    expected = run_duckdb_query(data_dir, expected_sql("sample_candidates"))
    candidates = {tuple(row.values()) for row in expected.to_pylist()}
    counts_by_feed = Counter(candidate[:4] for candidate in candidates)
    sample_df = review_sample(spark, data_dir, str(tmp_path))
    sampled_rows = collect_sorted_rows(
        sample_df, *SERIES_KEY, "feed", *BUSINESS_KEY, "candidates"
    )
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert all(
        row[:-1] in candidates and row[-1] == counts_by_feed[row[:4]]
        for row in sampled_rows
    )
    assert Counter(row[:4] for row in sampled_rows) == {
        feed: min(5, n) for feed, n in counts_by_feed.items()
    }
    written_df = StoredTable(spark, str(tmp_path)).read()
    assert {"claim_note", "admit_date", "paid_cents", "loaded_at"} <= set(
        written_df.columns
    )


def test_sample_is_deterministic_and_unbiased_by_id_or_duplicate_count(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.under_review("A", PLAID)
    for event_id in range(4000):
        feed, position = divmod(event_id, 10)
        warehouse.event(
            "medical_events", "A", "2", event_id, 1 + position, feed=str(feed)
        )
    sampled_rows = collect_sorted_rows(
        review_sample(spark, warehouse.write(tmp_path / "a")), "event_id"
    )
    counts_by_position = Counter(event_id % 10 for (event_id,) in sampled_rows)
    assert all(160 < counts_by_position[position] < 240 for position in range(10))
    warehouse.rows["medical_events"].reverse()
    assert (
        collect_sorted_rows(
            review_sample(spark, warehouse.write(tmp_path / "b")), "event_id"
        )
        == sampled_rows
    )
