"""Helpers for building small test warehouses and comparing Spark results with DuckDB."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from driftgate.profiles import Profile

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "text": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "time": pa.timestamp("us", "UTC"),
    "texts": pa.list_(pa.string()),
    "cells": pa.list_(pa.struct([("col", pa.string()), ("val", pa.string())])),
}
_RELEASE_KEY_FIELDS = "db_name:text schema_name:text suffix:text"
_TOKEN_FIELDS = "patient_token_1:text patient_token_2:text"
_CLAIM_FIELDS = f"feed:text provider_id:long code:text paid_cents:long loaded_at:time {_RELEASE_KEY_FIELDS}"
_SCHEMA_SPECS = {
    "qa_targets": "line_no:long db_name:text schema_name:text fabric:text status:text email:text "
    "remark:text",
    "cohort_metadata": "cohort_id:text db_name:text status:text table_info:text "
    "run_start_time:time",
    "table_catalog": "object_name:text db_name:text schema_name:text column_names:texts "
    "created_at:time",
    "medical_events": f"medical_event_id:long patient_id:long service_date:date {_CLAIM_FIELDS}",
    "pharmacy_events": f"pharmacy_event_id:long patient_id:long fill_date:date {_CLAIM_FIELDS}",
    "inpatient_events": "utilization_id:long patient_id:long claim_through_date:date "
    f"discharge_date:date claim_from_date:date admit_date:date {_CLAIM_FIELDS}",
    "non_inpatient_events": f"utilization_id:long patient_id:long service_date:date {_CLAIM_FIELDS}",
    "medical_headers": f"encounter_key:long {_TOKEN_FIELDS} claim_note:text {_CLAIM_FIELDS}",
    "medical_service_lines": f"encounter_key:long line_number:int {_TOKEN_FIELDS} service_to:date "
    f"service_from:date date_of_service:date {_CLAIM_FIELDS}",
    "pharmacy": f"claim_id:long {_TOKEN_FIELDS} fill_date:date {_CLAIM_FIELDS}",
    "reference_rows": f"table_name:text patient_id:long {_TOKEN_FIELDS} provider_id:long plan_id:long "
    f"encounter_key:long start_date:date end_date:date detail:text {_RELEASE_KEY_FIELDS}",
    "site_check_rows": "row_id:long run_id:long db_name:text schema_name:text check_name:text "
    "cells:cells",
}
SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in (c.split(":") for c in spec.split())
    )
    for table, spec in _SCHEMA_SPECS.items()
}


class WarehouseBuilder:
    """Collects synthetic rows and writes them to a directory of stacked Parquet tables."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict[str, Any]]] = defaultdict(list)

    def add(self, table: str, **values: Any) -> None:
        self.rows[table].append(values)

    def register(
        self, db_name: str, fabric: str | None, schema_name: str = "S", **cells
    ) -> None:
        line_no = len(self.rows["qa_targets"]) + 1
        target = {"db_name": db_name, "schema_name": schema_name}
        self.add("qa_targets", line_no=line_no, fabric=fabric, **target, **cells)

    def release(
        self,
        db_name: str,
        profile: Profile,
        suffix: str,
        status: str,
        schema_name: str = "S",
    ) -> None:
        """Log a release one day after the previous one and add its tables to the catalog."""
        release_time = START_TIME + timedelta(days=len(self.rows["cohort_metadata"]))
        manifest = json.dumps([f"{table.name}_{suffix}" for table in profile.tables])
        entry = {
            "status": status,
            "table_info": manifest,
            "run_start_time": release_time,
        }
        self.add("cohort_metadata", db_name=db_name, cohort_id=suffix, **entry)
        self.list_object(db_name, "INTERNAL", "COHORT_METADATA", [], START_TIME)
        for table in profile.tables:
            columns = [*table.key, *table.entity, *table.dates]
            self.list_object(
                db_name, schema_name, f"{table.name}_{suffix}", columns, release_time
            )

    def under_review(
        self, db_name: str, profile: Profile, schema_name: str = "S", **cells
    ) -> None:
        """Register a target with release 2 pending review and release 1 as its baseline."""
        self.register(db_name, profile.name, schema_name, **cells)
        self.release(db_name, profile, "1", "LATEST", schema_name)
        self.release(db_name, profile, "2", "QA", schema_name)

    def list_object(
        self,
        db_name: str,
        schema_name: str,
        name: str,
        columns: list[str],
        created_at: datetime,
    ) -> None:
        self.unlist(db_name, name, schema_name)
        object_key = {
            "db_name": db_name,
            "schema_name": schema_name,
            "object_name": name,
        }
        self.add(
            "table_catalog", **object_key, column_names=columns, created_at=created_at
        )

    def unlist(self, db_name: str, name: str, schema_name: str = "S") -> None:
        object_key = {
            "db_name": db_name,
            "schema_name": schema_name,
            "object_name": name,
        }
        catalog_rows = self.rows["table_catalog"]
        catalog_rows[:] = [
            row for row in catalog_rows if not object_key.items() <= row.items()
        ]

    def event(
        self,
        table: str,
        db_name: str,
        suffix: str,
        event_id: int | None,
        copies: int = 1,
        **values,
    ) -> None:
        row = {"db_name": db_name, "schema_name": "S", "suffix": suffix, **values}
        self.rows[table] += [{SCHEMAS[table].names[0]: event_id, **row}] * copies

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for table, schema in SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(self.rows[table], schema)
            pq.write_table(arrow_table, output_dir / f"{table}.parquet")
        return str(output_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def _sort_key(value: Any) -> tuple:
    if isinstance(value, datetime):
        return True, value.timestamp()
    if isinstance(value, float):
        return True, round(value, 6)
    return (value is not None, repr(value) if isinstance(value, list | dict) else value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            values_match = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else a == b
            )
            assert values_match, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
