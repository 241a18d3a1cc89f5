"""Test that warehouses with one table per snapshot give the same results as stacked tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from driftgate import (
    CatalogSource,
    CheckBook,
    FolderSource,
    Profile,
    Review,
    StackedSource,
    Table,
)
from driftgate.columns import Snapshot
from driftgate.operators.catalog import snapshot_series
from driftgate.profiles import MEDICAL_EVENTS
from driftgate.queries.diagnosis import patient_churn
from tests.support import (
    SCHEMAS,
    START_TIME,
    WarehouseBuilder,
    get_physical_plan,
    collect_sorted_rows,
)

SMALL_PROFILE = Profile(
    "small", (MEDICAL_EVENTS, Table("PHARMACY_EVENTS", entity=("patient_id",)))
)
CHECK_SUITE = (
    CheckBook()
    .with_profile(SMALL_PROFILE)
    .with_check(
        "own", "SELECT count(*) FROM {{DB}}.{{SCHEMA}}.MEDICAL_EVENTS_{{LATEST_SUFFIX}}"
    )
)


@pytest.fixture
def warehouse() -> WarehouseBuilder:
    builder = WarehouseBuilder()
    for db_name, copies in (("A", 1), ("B", 3)):
        builder.register(db_name, "small")
        builder.release(db_name, SMALL_PROFILE, "V9", "LATEST")
        builder.release(db_name, SMALL_PROFILE, "V10", "QA")
        builder.event(
            "medical_events",
            db_name,
            "V9",
            1,
            patient_id=1,
            service_date=date(2024, 5, 1),
        )
        builder.event(
            "medical_events",
            db_name,
            "V10",
            1,
            copies,
            service_date=date(2024, 5, copies),
        )
    builder.register("GONE", "small")
    return builder


@pytest.fixture
def stacked(spark, warehouse, tmp_path) -> StackedSource:
    return StackedSource(spark, warehouse.write(tmp_path / "stacked"))


@pytest.fixture
def root(warehouse, tmp_path) -> Path:
    """Write the same warehouse in a <db>/<schema>/<object> folder layout and return its root."""
    for entry in warehouse.rows["table_catalog"]:
        name = entry["object_name"]
        table, _, suffix = (
            (name, "", None) if name == "COHORT_METADATA" else name.rpartition("_")
        )
        key = (entry["db_name"], suffix)
        rows = [
            r
            for r in warehouse.rows[table.lower()]
            if (r["db_name"], r.get("suffix")) == key
        ]
        schema = SCHEMAS[table.lower()]
        columns = [
            c for c in schema.names if c not in ("db_name", "schema_name", "suffix")
        ]
        folder = tmp_path / "named" / entry["db_name"] / entry["schema_name"] / name
        folder.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema).select(columns), folder / "part.parquet"
        )
    return tmp_path / "named"


def collect_review_results(source, registry):
    review = Review.of_registry(source, registry, START_TIME, CHECK_SUITE)
    return collect_sorted_rows(review.details), collect_sorted_rows(review.summary)


def test_folder_source_matches_stacked_source(spark, stacked, root):
    registry = stacked.registry()
    source = FolderSource(spark, registry, str(root))
    assert collect_review_results(source, registry) == collect_review_results(
        stacked, registry
    )
    series_df = snapshot_series(source.catalog(), [MEDICAL_EVENTS]).filter(
        "db_name = 'A'"
    )
    assert collect_sorted_rows(series_df, "position", "suffix") == [
        (1, "V9"),
        (2, "V10"),
    ]


def test_reports_run_on_folder_source_with_single_scan_for_all_targets(
    spark, stacked, root
):
    source = FolderSource(spark, stacked.registry(), str(root))
    assert get_physical_plan(source.read(["MEDICAL_EVENTS"])).count("FileScan") == 1
    assert collect_sorted_rows(patient_churn(spark, source)) == collect_sorted_rows(
        patient_churn(spark, stacked)
    )


def test_catalog_source_matches_stacked_source(spark, stacked, root):
    for folder in root.glob("*/*/*"):
        namespace = f"{folder.parent.parent.name}__{folder.parent.name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        spark.catalog.createTable(f"{namespace}.{folder.name}", str(folder), "parquet")
    registry = stacked.registry()
    source = CatalogSource(spark, registry, "{db}__{schema}")
    assert collect_review_results(source, registry) == collect_review_results(
        stacked, registry
    )


def test_stacked_source_prunes_partitions_and_keeps_numeric_suffixes_as_strings(
    spark, tmp_path
):
    for suffix in ("007", "7"):
        folder = tmp_path / f"pharmacy.parquet/db_name=A/schema_name=1/suffix={suffix}"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"claim_id": [len(suffix)]}), folder / "part.parquet")
    snapshot = Snapshot("A", "1", "PHARMACY", "007")
    df = StackedSource(spark, str(tmp_path)).read(["PHARMACY"], [snapshot])
    assert collect_sorted_rows(df, "claim_id", *snapshot._fields) == [(3, *snapshot)]
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[\w", get_physical_plan(df)
    )


def test_review_handles_different_column_types_across_snapshots(spark, stacked, root):
    columns = {
        "medical_event_id": ["007", "7"],
        "patient_id": ["x", "x"],
        "feed": [[1], [2]],
    }
    retyped = pa.table(
        {**columns, "service_date": ["2024-06-01", None], "suffix": ["Jr", "Sr"]}
    )
    pq.write_table(retyped, root / "A/S/MEDICAL_EVENTS_V10/part.parquet")
    registry = stacked.registry()
    review = Review.of_registry(
        FolderSource(spark, registry, str(root)), registry, START_TIME, CHECK_SUITE
    )
    result_df = review.details.groupBy("db_name").agg(
        F.max("medical_duplicate_rows"), F.max("result"), count("error")
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 0, "2024-06-01", 0),
        ("B", 3, "2024-05-03", 0),
    ]


def test_corrupt_release_log_does_not_block_other_databases(spark, stacked, root):
    corrupt_file = root / "A/INTERNAL/COHORT_METADATA/z.parquet"
    corrupt_file.write_text("not Parquet")  # Simulate file corruption
    registry = stacked.registry()
    review = Review.of_registry(
        FolderSource(spark, registry, str(root)), registry, START_TIME, CHECK_SUITE
    )
    assert collect_sorted_rows(review.summary, "db_name", "status", "error_count") == [
        ("A", "ERROR", 0),
        ("B", "QA_EXECUTED", 0),
        ("GONE", "ERROR", 0),
    ]
