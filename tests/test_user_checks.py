from __future__ import annotations

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import udf

from driftgate import CheckBook, Reports, Review, SqlCheck, StackedSource, read_checks
from driftgate.checkbook import STANDARD_BOOK
from driftgate.operators.frames import MAX_PINNED_ROWS_SETTING, pin
from driftgate.operators.gate import get_running_targets
from driftgate.plans.checking import run_checks
from driftgate.profiles import KRD, PLAID
from driftgate.queries.expected import expected_sql
from driftgate.queries.inputs import load_gated_registry
from driftgate.queries.runs import EXAMPLE_CHECKS, user_defined_checks
from tests.support import (
    START_TIME,
    WarehouseBuilder,
    run_duckdb_query,
    records,
    collect_sorted_rows,
    settings,
)

REVIEW_TABLE = "{{DB}}.{{SCHEMA}}.PHARMACY_EVENTS_{{REVIEW_SUFFIX}}"
PREVIOUS_TABLE = "IDENTIFIER('{{DB}}.{{SCHEMA}}.pharmacy_events_{{LATEST_SUFFIX}}')"
EMPTY_CHECK_SUITE = CheckBook(required=())


@pytest.fixture(scope="module")
def review_with(spark, tmp_path_factory):
    warehouse = WarehouseBuilder()
    for db_name, profile in (("O'Neil", PLAID), ("B", KRD)):
        warehouse.under_review(db_name, profile)
        warehouse.event("pharmacy_events", db_name, "1", 1, fill_date=date(2024, 5, 1))
        warehouse.event(
            "pharmacy_events", db_name, "2", 1, 3, fill_date=date(2024, 5, 1), code="x"
        )
    source = StackedSource(spark, warehouse.write(tmp_path_factory.mktemp("fills")))
    return lambda suite: Review.of_registry(
        source, source.registry(), START_TIME, suite
    )


@pytest.fixture(scope="module")
def few_targets(spark, tmp_path_factory):
    """Return a source and its running targets, including targets with one or both releases empty."""
    rng, warehouse = Random(2), WarehouseBuilder()
    for db_name, suffixes in {
        "full": "12",
        "emptied": "1",
        "born": "2",
        "void": "",
    }.items():
        warehouse.under_review(db_name, PLAID)
        for suffix in suffixes * 8:
            event_id, patient_id, paid_cents = rng.choices([None, 1, 2, 3, 6, 9], k=3)
            row = {
                "patient_id": patient_id,
                "paid_cents": paid_cents,
                "code": rng.choice("abcdef"),
            }
            warehouse.event("pharmacy_events", db_name, suffix, event_id, **row)
    source, gated_registry = load_gated_registry(
        spark, warehouse.write(tmp_path_factory.mktemp("few"))
    )
    return source, pin(get_running_targets(gated_registry)).frame


def test_placeholders_are_bound_for_each_target(review_with):
    sql = f"""SELECT '{{{{DB}}}}.{{{{SCHEMA}}}} {{{{LATEST_SUFFIX}}}}' AS about,
                       (SELECT count(*) FROM {REVIEW_TABLE}) AS later, count(*)::VARCHAR AS earlier
                FROM {PREVIOUS_TABLE};"""
    details_df = review_with(EMPTY_CHECK_SUITE.with_check("sizes", sql)).details
    row_counts = collect_sorted_rows(details_df, "about", "later", "earlier")
    assert row_counts == [("B.S 1", 3, "1"), ("O'Neil.S 1", 3, "1")]


def test_alert_inputs_are_resolved_case_insensitively(review_with):
    dates_sql = f"""SELECT 'fill_date latest' AS Test, max(fill_date) AS RESULT FROM {REVIEW_TABLE}
                UNION ALL SELECT 'fill_date previous', DATE '2020-01-01'
                UNION ALL SELECT 'fill_date previous', max(fill_date) FROM {PREVIOUS_TABLE}"""
    metrics_sql = "SELECT 'MY_TABLE' AS `Table`, '-7.125' AS Row_Delta_Pct, 1 AS DUPLICATE_PERCENTAGE"
    review = review_with(
        EMPTY_CHECK_SUITE.with_check("a", dates_sql, "krd").with_check(
            "b", metrics_sql, "krd"
        )
    )
    assert collect_sorted_rows(review.alerts, "db_name", "alert_type", "message") == [
        ("B", "MY_TABLE DUPLICATES", "Duplicates detected -> 1.00%"),
        ("B", "MY_TABLE ROW DELTA", "MY TABLE row delta > ±2% → -7.13%"),
        ("B", "RX FILL DATE STALE", "RX FILL DATE SAME → 2024-05-01"),
    ]


def test_each_failure_type_is_recorded_without_aborting_other_checks(review_with):
    checks = {
        "syntax": "SELEKT 1",
        "table": "SELECT * FROM {{DB}}.{{SCHEMA}}.NOPE_{{REVIEW_SUFFIX}}",
        "column": f"SELECT nope FROM {REVIEW_TABLE}",
        "running": f"SELECT int(code) FROM {REVIEW_TABLE}",
        "function": lambda pair: 1 / 0,
        "sound": lambda pair: pair.new("PHARMACY_EVENTS").groupBy().count(),
    }
    suite = EMPTY_CHECK_SUITE
    for name, check in checks.items():
        suite = suite.with_check(name, check, "krd")
    details_df = review_with(suite).details.selectExpr(
        "check_name", "split(error, ':')[0]", "count"
    )
    assert collect_sorted_rows(details_df) == [
        ("column", "MISSING_COLUMN", None),
        ("function", "CHECK_FAILED", None),
        ("running", "CHECK_FAILED", None),
        ("sound", None, 3),
        ("syntax", "CHECK_FAILED", None),
        ("table", "MISSING_TABLE", None),
    ]


def test_results_of_any_schema_and_size_are_written_to_report(
    spark, review_with, tmp_path
):
    edge_case_sql = "SELECT array(1) AS list, 'mine' AS error, 1 AS x, 2 AS X, NULL AS `a.b`, true AS id"
    suite = EMPTY_CHECK_SUITE.with_check("odd", edge_case_sql, "krd").with_check(
        "big", "FROM range(5000)", "krd"
    )
    reports = Reports(spark, str(tmp_path), START_TIME)
    review_with(suite).write_reports(reports)
    details_df = reports.details.read()
    assert (
        details_df.filter("check_name = 'big'").select("id").distinct().count() == 5000
    )
    edge_case_df = details_df.filter("check_name = 'odd'")
    assert collect_sorted_rows(
        edge_case_df, "list", "error", "result_error", "x", "result_x", "id"
    ) == [("[1]", None, "mine", 1, 2, "true")]


@pytest.mark.parametrize(
    "text",
    [
        f"SELECT count(*), max(code) FROM {REVIEW_TABLE} UNION ALL SELECT count(*), '' FROM {PREVIOUS_TABLE};",
        f"SELECT count(*) + 1 AS n FROM {REVIEW_TABLE} WHERE paid_cents > 5 HAVING count(*) < 3",
        f"SELECT count(*) AS n FROM (SELECT count(*) FROM {REVIEW_TABLE}) AS counted",
        f"SELECT patient_id FROM {REVIEW_TABLE} EXCEPT SELECT patient_id FROM {PREVIOUS_TABLE}",
        f"SELECT n.code, p.feed FROM {REVIEW_TABLE} n FULL JOIN {PREVIOUS_TABLE} p USING (pharmacy_event_id)",
        f"SELECT count(*) AS n FROM {REVIEW_TABLE} WHERE code NOT IN (SELECT code FROM {PREVIOUS_TABLE})",
        f"""WITH keys AS (SELECT count(*) AS copies FROM {REVIEW_TABLE} GROUP BY code HAVING count(*) > 1),
                 repeats AS (SELECT sum(copies) AS repeated FROM keys),
                 total AS (SELECT count(*) AS n FROM {REVIEW_TABLE})
            SELECT * FROM repeats, total""",
        f"""SELECT v, n - lead(n) OVER (ORDER BY v) AS change
            FROM (SELECT 'new' AS v, count(DISTINCT patient_id) AS n FROM {REVIEW_TABLE}
                  UNION ALL SELECT 'previous', count(DISTINCT patient_id) FROM {PREVIOUS_TABLE})""",
    ],
)
def test_shared_plan_matches_per_target_results(spark, few_targets, text):
    source, targets_df = few_targets
    suite = EMPTY_CHECK_SUITE.with_check("all", text).with_check(
        "each", lambda pair: SqlCheck(text)(pair)
    )
    results_df = run_checks(source, targets_df, suite).drop("row_no")
    shared_plan_rows, per_target_rows = (
        collect_sorted_rows(
            results_df.filter(f"check_name = '{name}'").drop("check_name")
        )
        for name in ("all", "each")
    )
    assert shared_plan_rows == per_target_rows
    assert results_df.filter("error IS NOT NULL").isEmpty()


def test_plain_sql_check_is_not_run_per_target(few_targets, monkeypatch):
    source, targets_df = few_targets
    monkeypatch.setattr(SqlCheck, "__call__", None)
    sql = (EXAMPLE_CHECKS / "paid_fills.sql").read_text()
    results_df = run_checks(
        source, targets_df, EMPTY_CHECK_SUITE.with_check("fills", sql)
    )
    assert collect_sorted_rows(results_df, "error") == [(None,)] * targets_df.count()


@pytest.mark.parametrize(
    "order", ["ORDER BY lower(side) DESC; -- it's last", "ORDER BY 1 DESC"]
)
def test_shared_plan_supports_trailing_order_by_and_placeholders_in_literals(
    few_targets, monkeypatch, order
):
    monkeypatch.setattr(SqlCheck, "__call__", None)
    sql = f"""WITH a AS (SELECT count(*) AS n FROM {PREVIOUS_TABLE}), b AS (SELECT count(*) FROM {REVIEW_TABLE})
               SELECT '{{{{DB}}}}: {{{{LATEST_SUFFIX}}}}' AS side, * FROM a
               UNION ALL SELECT '{{{{DB}}}}: {{{{REVIEW_SUFFIX}}}}', * FROM b {order}"""
    results_df = run_checks(*few_targets, EMPTY_CHECK_SUITE.with_check("sides", sql))
    actual = collect_sorted_rows(
        results_df.filter("db_name = 'born'"), "row_no", "side", "n"
    )
    assert actual == [(1, "born: 2", 8), (2, "born: 1", 0)]


def test_warehouse_dialect_template_uses_shared_plan(few_targets, monkeypatch):
    monkeypatch.setattr(SqlCheck, "__call__", None)
    sql = f"""
        WITH unused AS (SELECT '{{{{DB}}}}' AS owner),  -- a site's own note
        sides AS (
            SELECT 'b' AS side, COUNT(*) AS n, COUNT(DISTINCT HASH(FEED, FEED)) AS feeds FROM {REVIEW_TABLE}
            UNION ALL SELECT 'a', COUNT(*), NULL FROM {PREVIOUS_TABLE})
        SELECT side, feeds, n - LAG(n) OVER (ORDER BY side) AS growth,
               ROUND(((growth + 15) / (LAG(n) OVER (ORDER BY side) + 160)) * 100, 2)::VARCHAR AS pct
        FROM sides ORDER BY side;"""
    results_df = run_checks(*few_targets, EMPTY_CHECK_SUITE.with_check("growth", sql))
    actual = collect_sorted_rows(
        results_df.filter("db_name = 'born'"), "row_no", "side", "feeds", "pct"
    )
    assert actual == [(1, "a", None, None), (2, "b", 1, "14.38")]


def test_warehouse_dialect_hash_distinguishes_null_positions(review_with):
    sql = """SELECT count(DISTINCT Hash(a, b)) AS pairs, 'HASH(a)::VARCHAR' AS quoted
              FROM VALUES ('x', NULL), (NULL, 'x'), (NULL, NULL), (NULL, 'x') AS tokens(a, b)"""
    details_df = review_with(EMPTY_CHECK_SUITE.with_check("pairs", sql, "krd")).details
    assert collect_sorted_rows(details_df, "pairs", "quoted") == [
        (3, "HASH(a)::VARCHAR")
    ]


def test_large_result_is_computed_once(spark, review_with):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value, "long")
    suite = EMPTY_CHECK_SUITE.with_check(
        "large", lambda _: spark.range(1001).select(counting_udf("id")), "krd"
    )
    with settings(spark, {MAX_PINNED_ROWS_SETTING: "0"}):
        assert review_with(suite).details.count() == call_count.value == 1001


def test_check_does_not_suppress_alert_from_another_check(review_with):
    later_date_sql = (
        "FROM VALUES ('FILL_DATE LATEST', '2024-09-01') AS dates(test, result)"
    )
    alerts_df = review_with(
        STANDARD_BOOK.with_check("later", later_date_sql, "krd")
    ).alerts
    assert ("B", "RX FILL DATE STALE") in collect_sorted_rows(
        alerts_df, "db_name", "alert_type"
    )


def test_file_with_any_name_can_override_standard_check(spark, review_with, tmp_path):
    (tmp_path / "krd").mkdir()
    sql = "SELECT 'PHARMACY_EVENTS' AS table_name, 200 AS row_delta_pct"
    (tmp_path / "krd" / "counts.sql").write_text(sql)
    review = review_with(
        read_checks(spark, str(tmp_path), names={"counts.sql": "volume"})
    )
    assert (
        review.alerts.filter("db_name = 'B' AND alert_type LIKE '%ROW DELTA'").count()
        == 1
    )
    file_checks_df = review.details.filter("sql_file IS NOT NULL")
    assert collect_sorted_rows(file_checks_df, "check_name", "sql_file") == [
        ("volume", "krd/counts.sql")
    ]


def test_bad_data_fails_shared_check_only_for_affected_targets(few_targets):
    sql = f"SELECT 1 / count(*) FROM {REVIEW_TABLE}"
    results_df = run_checks(*few_targets, EMPTY_CHECK_SUITE.with_check("inverse", sql))
    assert collect_sorted_rows(results_df.filter("error IS NOT NULL"), "db_name") == [
        ("emptied",),
        ("void",),
    ]
    assert results_df.count() == 4
    assert results_df.filter("cause LIKE '[DIVIDE_BY_ZERO]%'").count() == 2


def test_check_directory_provides_defaults_and_profile_overrides(
    spark, review_with, tmp_path
):
    (tmp_path / "KRD").mkdir()
    (tmp_path / "extra.sql").write_text("SELECT 'default' AS origin")
    (tmp_path / "KRD" / "extra.sql").write_text("SELECT 'own' AS origin")
    (tmp_path / "KRD" / "volume.sql").write_text("SELECT 'replaced' AS origin")
    (tmp_path / "notes.txt").write_text("no check")
    details_df = review_with(read_checks(spark, str(tmp_path))).details
    checks_df = details_df.filter("check_name IN ('extra', 'volume')")
    assert collect_sorted_rows(
        checks_df.select("db_name", "check_name", "origin").distinct()
    ) == [
        ("B", "extra", "own"),
        ("B", "volume", "replaced"),
        ("O'Neil", "extra", "default"),
        ("O'Neil", "volume", None),
    ]


def test_default_example_check_matches_reference_sql(spark, sample_dir):
    rows = records(user_defined_checks(spark, sample_dir))
    assert {r["check_name"] for r in rows} == {
        "paid_fills",
        "provider_roster",
        "last_discharge",
    }
    assert {row["error"] for row in rows} <= {None, "MISSING_TABLE"}
    fills_by_target = {
        (r["db_name"], r["schema_name"]): r
        for r in rows
        if r["check_name"] == "paid_fills"
    }
    expected_rows = run_duckdb_query(
        sample_dir, expected_sql("custom_check_run")
    ).to_pylist()
    for expected in (row for row in expected_rows if row["error"] is None):
        actual = fills_by_target[expected["db_name"], expected["schema_name"]]
        assert actual["alert_types"] == expected["alert_types"]
        assert json.loads(actual["result"]).items() <= expected.items()
