"""Tests that compare the approximate reports with exact counts."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from driftgate.columns import PATIENT_COLUMNS, SERIES_KEY, SNAPSHOT_KEY
from driftgate.operators import estimates as operators
from driftgate.operators.events import normalize_events
from driftgate.profiles import PHARMACY
from driftgate.queries import estimates
from driftgate.queries.expected import expected_sql
from tests.support import run_duckdb_query, records


@pytest.fixture(scope="module")
def snapshots(data_dir) -> dict[tuple, list[dict]]:
    """Return event rows grouped by snapshot key."""
    columns = [*SNAPSHOT_KEY, *PATIENT_COLUMNS, "patient", "business_key", "paid_cents"]
    rows_by_snapshot = defaultdict(list)
    for row in (
        run_duckdb_query(data_dir, expected_sql("event_rows"))
        .select(columns)
        .to_pylist()
    ):
        rows_by_snapshot[key(row)].append(row)
    return dict(rows_by_snapshot)


@pytest.fixture(scope="module")
def listed(data_dir) -> dict[tuple, dict]:
    return {
        key(row): row
        for row in run_duckdb_query(
            data_dir, expected_sql("volume_history")
        ).to_pylist()
    }


def key(row: dict, columns=SNAPSHOT_KEY) -> tuple:
    return tuple(row[name] for name in columns)


def test_patient_estimates_are_within_one_percent(spark, data_dir, listed):
    actual = {
        key(row): row
        for row in records(estimates.approx_patient_drift(spark, data_dir))
    }
    assert actual.keys() == listed.keys()
    for snapshot, row in actual.items():
        expected = listed[snapshot]
        assert row["row_count"] == expected["row_count"]
        assert row["previous_suffix"] == expected["previous_suffix"]
        assert row["patient_estimate"] == pytest.approx(
            expected["patient_count"], rel=0.01
        )
        previous_estimate = actual.get((*snapshot[:3], row["previous_suffix"]), {}).get(
            "patient_estimate"
        )
        delta_pct = (
            100 * (row["patient_estimate"] / previous_estimate - 1)
            if previous_estimate
            else None
        )
        assert row["delta_pct_estimate"] == pytest.approx(delta_pct, abs=0.00501)


def test_retention_covers_all_release_pairs(spark, data_dir, snapshots):
    patients = {
        snapshot: {row["patient"] for row in rows} - {None}
        for snapshot, rows in snapshots.items()
    }
    pairs = [(a, b) for a, b in combinations(sorted(patients), 2) if a[:3] == b[:3]]
    rows = records(estimates.approx_patient_retention(spark, data_dir))
    actual = {key(row, [*SERIES_KEY, "suffix_a", "suffix_b"]): row for row in rows}
    assert len(rows) == len(pairs)
    for a, b in pairs:
        row, union_count = actual[*a, b[3]], len(patients[a] | patients[b])
        assert abs(row["union_estimate"] - union_count) <= 0.04 * union_count
        assert (
            abs(row["shared_estimate"] - len(patients[a] & patients[b]))
            <= 0.04 * union_count
        )


def test_sketch_error_and_size_stay_bounded_at_high_cardinality(spark):
    claims_df = spark.range(1_500_000).selectExpr(
        "'A' AS db_name",
        "'S' AS schema_name",
        "'PHARMACY' AS table_name",
        "if(id < 900000, '1', '2') AS suffix",
        "string(if(id < 900000, id, id - 400000)) AS patient_token_1",
        "string(NULL) AS patient_token_2",
    )
    events_df = normalize_events(claims_df, PHARMACY)
    snapshot_keys_df = events_df.select(*SNAPSHOT_KEY).distinct()
    series_df = snapshot_keys_df.selectExpr(
        "*", "0 AS created_at", "NULL AS previous_suffix"
    )
    counts = {
        r["suffix"]: r
        for r in records(operators.approx_patient_drift(series_df, events_df))
    }
    assert counts["1"]["patient_estimate"] == pytest.approx(900_000, rel=0.01)
    assert counts["2"]["patient_estimate"] == pytest.approx(600_000, rel=0.01)

    sketches_df = operators.patient_sketches(events_df)
    assert all(len(row["sketch"]) <= 512 * 1024 for row in records(sketches_df))
    (retention,) = records(operators.patient_retention(sketches_df))
    assert retention["union_estimate"] == pytest.approx(1_100_000, rel=0.04)
    assert retention["shared_estimate"] == pytest.approx(400_000, abs=44_000)

    subset_df = events_df.filter("int(patient_token_1) < 20000")
    null_tokens_df = subset_df.withColumn("patient_token_1", lit(None))
    (frequent_value,) = records(
        operators.frequent_patient_values(events_df.union(null_tokens_df))
    )
    assert key(frequent_value, PATIENT_COLUMNS) == (None, None, None)
    assert frequent_value["row_estimate"] == pytest.approx(
        20_000, abs=0.005 * 1_520_000
    )


def test_duplicate_estimates_are_within_sampling_error(spark, data_dir, snapshots):
    actual = {
        key(row): row
        for row in records(estimates.sampled_duplicate_rate(spark, data_dir))
    }
    assert actual.keys() == {
        snapshot for snapshot in snapshots if snapshot[2] != "MEDICAL_SERVICE_LINES"
    }
    for snapshot, row in actual.items():
        key_counts = Counter(
            event["business_key"] for event in snapshots[snapshot]
        ).values()
        duplicate_counts = [count for count in key_counts if count > 1]
        assert row["total_rows"] == sum(key_counts)
        assert (
            abs(row["sampled_keys"] - len(key_counts) / 10)
            <= 2 * math.sqrt(len(key_counts)) + 1
        )
        assert abs(
            row["duplicate_rows_estimate"] - sum(duplicate_counts)
        ) <= 20 * math.hypot(*duplicate_counts)


def test_reports_all_frequent_values_and_excludes_rare_values(
    spark, data_dir, snapshots
):
    key_columns = ["table_name", *PATIENT_COLUMNS]
    exact_counts = Counter(
        key(row, key_columns) for rows in snapshots.values() for row in rows
    )
    totals = Counter(row["table_name"] for rows in snapshots.values() for row in rows)
    report_rows = records(estimates.heavy_patient_values(spark, data_dir))
    actual = {key(row, key_columns): row for row in report_rows}
    assert {
        group
        for group, count in exact_counts.items()
        if count >= 0.01 * totals[group[0]]
    } <= actual.keys()
    for group, row in actual.items():
        assert row["table_rows"] == totals[group[0]]
        assert (
            abs(row["row_estimate"] - exact_counts[group])
            <= 0.005 * totals[group[0]]
            <= exact_counts[group]
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir, snapshots, listed
):
    amounts = {
        snapshot: sorted(
            e["paid_cents"]
            for e in snapshots.get(snapshot, [])
            if e["paid_cents"] is not None
        )
        for snapshot in listed
    }
    rows = records(estimates.amount_quantile_drift(spark, data_dir))
    actual = {
        key(row, [*SNAPSHOT_KEY, "percentile"]): row["paid_cents"] for row in rows
    }
    assert actual.keys() == {
        (*snapshot, p)
        for snapshot in listed
        if amounts[snapshot]
        for p in operators.PERCENTILES
    }
    for row in rows:
        values = amounts[key(row)]
        target_rank = row["percentile"] * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        min_rank = bisect_left(values, row["paid_cents"]) + 1
        max_rank = bisect_right(values, row["paid_cents"])
        assert row["value_count"] == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
        previous_key = (
            *key(row, SERIES_KEY),
            listed[key(row)]["previous_suffix"],
            row["percentile"],
        )
        assert row["previous_paid_cents"] == actual.get(previous_key)
