"""Test invariants across reports, and across runs on data modified in a known way."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from driftgate.queries.index import discover_reports
from driftgate.session import run_concurrently
from tests.support import SCHEMAS, assert_same_rows

EVENT_TABLES = [table for table, schema in SCHEMAS.items() if "feed" in schema.names]
TABLE_KEY = "db_name, schema_name, table_name"
SNAPSHOT_KEY = f"{TABLE_KEY}, suffix"
# Compares counts between the new and previous release of every table under review.
SNAPSHOT_COMPARISON_SQL = f"""(
    SELECT {TABLE_KEY}, n.suffix, n.row_count, p.row_count AS previous_count,
           n.patient_count - p.patient_count AS patient_delta
    FROM release_gate g
    JOIN volume_history n USING (db_name, schema_name)
    JOIN volume_history p USING ({TABLE_KEY})
    WHERE outcome = 'RUN' AND n.suffix = g.new_suffix AND p.suffix = g.previous_suffix
)"""

# Each query reads reports as tables and returns one boolean per case.
INVARIANTS = {
    "churn explains the change in patients": f"""
        SELECT added - lost = patient_delta
        FROM patient_churn FULL JOIN {SNAPSHOT_COMPARISON_SQL} USING ({TABLE_KEY})""",
    "months add up to their snapshot": f"""
        SELECT sum(new_rows) = max(row_count) AND sum(previous_rows) = max(previous_count)
        FROM monthly_volume_drift LEFT JOIN {SNAPSHOT_COMPARISON_SQL} USING ({TABLE_KEY}) GROUP BY {TABLE_KEY}""",
    "feeds add up to the change in rows": f"""
        SELECT abs(sum(contribution_pct) - 100 * (max(row_count) / max(previous_count) - 1))
               <= 0.00501 * count(*)
        FROM feed_volume_drift JOIN {SNAPSHOT_COMPARISON_SQL} USING ({TABLE_KEY})
        WHERE previous_count > 0 GROUP BY {TABLE_KEY}""",
    "causes add up to the duplicates": f"""
        SELECT coalesce(sum(c.duplicate_rows), 0) = max(h.duplicate_rows)
        FROM {SNAPSHOT_COMPARISON_SQL} JOIN duplicate_rate_history h USING ({SNAPSHOT_KEY})
        LEFT JOIN duplicate_causes c USING ({TABLE_KEY}) GROUP BY {TABLE_KEY}""",
    "a release does not differ from itself": """
        SELECT new_suffix != previous_suffix
        FROM record_diff LEFT JOIN release_gate USING (db_name, schema_name)""",
    "relinked pairs are no lost persons": """
        SELECT lost_persons <= lost_pairs - relinked_pairs FROM linked_patient_churn""",
    "deltas lead from each count to the next": f"""
        SELECT row_count - row_delta = earlier_count
        FROM volume_history JOIN (
            SELECT {TABLE_KEY}, suffix AS previous_suffix, row_count AS earlier_count
            FROM volume_history
        ) USING ({TABLE_KEY}, previous_suffix)""",
    "rows add up from level to level and patients never exceed the sum": """
        SELECT sum(row_count) = lag(sum(row_count)) OVER upwards
               AND sum(patient_count) <= lag(sum(patient_count)) OVER upwards
        FROM patient_rollup GROUP BY id_kind, level
        WINDOW upwards AS (
            PARTITION BY id_kind
            ORDER BY list_position(['table', 'target', 'database', 'all'], level)
        )
        QUALIFY level != 'table'""",
    "a higher threshold raises no more alerts": """
        SELECT high.row_alerts <= low.row_alerts AND high.patient_alerts <= low.patient_alerts
               AND high.any_alerts <= low.any_alerts AND high.targets_alerted <= low.targets_alerted
        FROM threshold_backtest low JOIN threshold_backtest high USING (table_name)
        WHERE high.threshold > low.threshold""",
    "quantiles never fall": f"""
        SELECT high.paid_cents >= low.paid_cents
        FROM amount_quantile_drift low JOIN amount_quantile_drift high USING ({SNAPSHOT_KEY})
        WHERE high.percentile > low.percentile AND low.value_count > 0""",
    "shared patients are among all patients": """
        SELECT shared_estimate BETWEEN 0 AND union_estimate FROM approx_patient_retention""",
    "spans of cover never multiply a row": f"""
        SELECT covered_rows + uncovered_rows + unchecked_rows = row_count
        FROM events_outside_coverage JOIN volume_history USING ({SNAPSHOT_KEY})""",
    "every row is validated once": f"""
        SELECT total_rows = row_count AND total_rows - valid_rows
            BETWEEN greatest(missing_id, missing_patient, missing_date, future_date, reversed_dates)
            AND missing_id + missing_patient + missing_date + future_date + reversed_dates
        FROM release_row_validation JOIN volume_history USING ({SNAPSHOT_KEY})""",
    "every service line is matched or not": """
        SELECT matched_lines + unmatched_lines = row_count
        FROM stream_header_line_match JOIN volume_history USING (db_name, schema_name, suffix)
        WHERE table_name = 'MEDICAL_SERVICE_LINES'""",
}


@pytest.fixture(scope="module")
def report(spark) -> Callable[[str, str], pa.Table]:
    return cache(lambda name, folder: discover_reports()[name](spark, folder).toArrow())


def copy_warehouse_with_changes(
    source: str, output_dir: Path, tables: Iterable[str], transform: Callable
) -> str:
    """Copy a warehouse, applying ``transform`` to the given tables."""
    shutil.copytree(source, output_dir, dirs_exist_ok=True)
    for table in tables:
        rows = pq.read_table(f"{source}/{table}.parquet")
        pq.write_table(transform(rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def doubled(rows: pa.Table) -> pa.Table:
    return pa.concat_tables([rows, rows])


def recased(rows: pa.Table) -> pa.Table:
    return rows.set_column(
        rows.column_names.index("code"), "code", pc.ascii_swapcase(rows["code"])
    )


def padded(rows: pa.Table) -> pa.Table:
    codes = pc.utf8_center(rows["code"], 40)
    return rows.set_column(rows.column_names.index("code"), "code", codes)


@pytest.mark.parametrize("claim", INVARIANTS)
def test_reports_satisfy_invariant(spark, report, hostile_dir, claim):
    report_names = [
        name for name in discover_reports() if name in INVARIANTS[claim].split()
    ]
    results = run_concurrently(
        spark, lambda name: report(name, hostile_dir), report_names
    )
    with duckdb.connect() as connection:
        for name, rows in zip(report_names, results, strict=True):
            connection.register(name, rows)
        assert set(connection.sql(INVARIANTS[claim]).fetchall()) == {(True,)}


@pytest.mark.parametrize(
    ("name", "tables", "change"),
    [
        ("code_mix_drift", EVENT_TABLES, doubled),
        ("code_mix_drift", EVENT_TABLES, recased),
        ("rekeyed_duplicates", EVENT_TABLES, recased),
        ("rekeyed_duplicates", EVENT_TABLES, padded),
        ("events_outside_coverage", ["reference_rows"], doubled),
    ],
)
def test_report_ignores_irrelevant_input_changes(
    report, hostile_dir, tmp_path, name, tables, change
):
    modified_dir = copy_warehouse_with_changes(hostile_dir, tmp_path, tables, change)
    assert_same_rows(report(name, modified_dir), report(name, hostile_dir))


@pytest.mark.parametrize(
    "name", ["plaid_duplicates", "krd_duplicates", "ht_duplicates"]
)
def test_duplicated_snapshot_reports_100_percent_duplicates(
    report, hostile_dir, tmp_path, name
):
    scorecard = report(
        name, copy_warehouse_with_changes(hostile_dir, tmp_path, EVENT_TABLES, doubled)
    )
    duplicate_percentages = {
        row[column.replace("total_rows", "duplicate_percentage")]
        for row in scorecard.to_pylist()
        for column in row
        if column.endswith("total_rows") and row[column]
    }
    assert duplicate_percentages == {100}
