"""Tests for actionable outputs: alert evidence and the corrected registry."""

from __future__ import annotations

import csv
import json
from datetime import date

from driftgate import Reports
from driftgate.profiles import HT
from driftgate.queries.inputs import REPORT_TIME
from driftgate.queries.runs import evidence_for_alerts
from tests.support import WarehouseBuilder, collect_sorted_rows


def test_writes_evidence_for_each_alert_idempotently(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.under_review("A", HT)
    claims = [("1", 1, 1, "a"), ("1", 2, 2, None), ("2", 1, 3, "a"), ("2", 2, 2, None)]
    for suffix, claim_id, copies, token in [*claims, ("2", 3, 1, "b")]:
        row = {"patient_token_2": token, "fill_date": date(2024, 5, 1)}
        warehouse.event("pharmacy", "A", suffix, claim_id, copies, **row)
    warehouse_dir = warehouse.write(tmp_path / "data")
    output_dir = str(tmp_path / "reports")
    evidence_for_alerts(spark, warehouse_dir, output_dir)
    counts_df = evidence_for_alerts(spark, warehouse_dir, output_dir).drop(
        "db_name", "schema_name"
    )
    assert collect_sorted_rows(counts_df) == [
        ("PHARMACY PATIENT DELTA", "PHARMACY", 1, 0, 2),
        ("PHARMACY ROW DELTA", "PHARMACY", 3, 0, 3),
        ("PHARMACY_EVENTS DUPLICATES", "PHARMACY", 1, 0, 1),
        ("RX FILL DATE STALE", "PHARMACY", 3, 0, 3),
    ]
    evidence_df = Reports(spark, output_dir, REPORT_TIME).evidence.read([("A", "S")])
    evidence_rows = collect_sorted_rows(
        evidence_df.filter("alert_type LIKE 'PH%'"),
        "alert_type",
        "item",
        "side",
        "copies",
    )
    assert [
        (json.loads(item).get("claim_id"), *rest) for _, item, *rest in evidence_rows
    ] == [
        (None, "new", 1),
        (1, "new", 2),
        (3, "new", 1),
        (1, "new", 1),
        (2, "both", 1),
    ]
