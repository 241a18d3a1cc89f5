from __future__ import annotations

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import expr

from driftgate.operators.frames import create_local_df
from driftgate.operators.rejection import RISK_FEATURES, score_rejection_risk
from driftgate.profiles import HT, PLAID
from driftgate.queries.expected import expected_sql
from driftgate.queries.models import release_rejection_model, release_shift_model
from tests.support import (
    WarehouseBuilder,
    assert_same_rows,
    run_duckdb_query,
    records,
    collect_sorted_rows,
)


def test_rejection_model_labels_and_scores_every_release_with_predecessor(
    spark, data_dir
):
    scored = release_rejection_model(spark, data_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("risk"),
        run_duckdb_query(data_dir, expected_sql("release_labels")),
    )
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


def test_rejection_model_ranks_rejected_releases_higher_on_held_out_databases(
    spark, sample_dir
):
    scored = collect_sorted_rows(
        release_rejection_model(spark, sample_dir), "label", "risk"
    )
    rejected, accepted = (
        [risk for label, risk in scored if label == target] for target in (1, 0)
    )
    concordant_pairs = sum((a > b) + (a == b) / 2 for a in rejected for b in accepted)
    assert concordant_pairs / (len(rejected) * len(accepted)) >= 0.8
    assert (
        collect_sorted_rows(release_rejection_model(spark, sample_dir), "label", "risk")
        == scored
    )


def test_database_labels_do_not_leak_into_own_risk_scores(spark):
    rng = Random(3)
    rows = [
        (db_name, "S", str(i), i % 2, *(rng.random() / 5 for _ in RISK_FEATURES))
        for db_name in "ABC"
        for i in range(7)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in RISK_FEATURES)
    labelled_df = create_local_df(
        spark,
        rows,
        f"db_name string, schema_name string, suffix string, label int, {feature_ddl}",
    )
    flipped_df = labelled_df.withColumn(
        "label", expr("if(db_name = 'A', 1 - label, label)")
    )

    def get_risk_scores(releases_df, db_name):
        return collect_sorted_rows(
            score_rejection_risk(releases_df).filter(f"db_name = '{db_name}'"),
            "suffix",
            "risk",
        )

    assert get_risk_scores(flipped_df, "A") == get_risk_scores(labelled_df, "A")
    assert get_risk_scores(flipped_df, "B") != get_risk_scores(labelled_df, "B")
    assert {
        risk for _, risk in get_risk_scores(labelled_df.filter("db_name = 'A'"), "A")
    } == {0.5}


def test_shift_model_detects_drift_in_joint_distribution_of_two_columns(
    spark, tmp_path
):
    warehouse = WarehouseBuilder()
    warehouse.under_review("A", PLAID)
    for event_id in range(3000):
        feed, row = event_id % 2, {"paid_cents": 2 ** (event_id % 7)}
        for suffix, code in (("1", feed), ("2", 1 - feed)):
            drift_values = {"feed": f"{feed}", "code": f"{code}"}
            warehouse.event(
                "medical_events", "A", suffix, event_id, **drift_values, **row
            )
            warehouse.event(
                "pharmacy_events", "A", suffix, event_id, code=f"{event_id}", **row
            )
    rows = records(release_shift_model(spark, warehouse.write(tmp_path)))

    (drift_row,) = (
        row for row in rows if row["accuracy"] != pytest.approx(0.5, abs=0.05)
    )
    assert (drift_row["table_name"], drift_row["columns"]) == (
        "MEDICAL_EVENTS",
        "feed+code",
    )
    assert (drift_row["position"], drift_row["accuracy"]) == (1, 1.0)
    assert drift_row["gain"] == pytest.approx(0.5, abs=0.05)
    assert drift_row["held_out_rows"] == pytest.approx(2000, rel=0.1)
    assert {
        row["accuracy"] for row in rows if row["table_name"] == "PHARMACY_EVENTS"
    } == {0.5}


def test_shift_model_handles_edge_case_data(spark, hostile_dir):
    rows = records(release_shift_model(spark, hostile_dir))
    assert rows and all(
        0 <= row["accuracy"] <= 1 and None not in row.values() for row in rows
    )


def test_shift_model_detects_new_tokens_and_providers(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.under_review("A", HT)
    for key, suffix in product(range(600), "12"):
        warehouse.event(
            "pharmacy", "A", suffix, key, patient_token_1=f"{suffix}-{key % 20}"
        )
        warehouse.event(
            "medical_headers", "A", suffix, key, provider_id=key % 9 + 9 * int(suffix)
        )
    drift_df = release_shift_model(spark, warehouse.write(tmp_path)).filter(
        "accuracy > 0.55"
    )
    assert collect_sorted_rows(drift_df, "table_name", "columns", "accuracy") == [
        ("MEDICAL_HEADERS", "provider_id", 1.0),
        ("PHARMACY", "patient", 1.0),
    ]
