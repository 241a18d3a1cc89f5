"""Tests for the standard checks and their alerts, using small synthetic releases."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from driftgate import STANDARD_BOOK, Profile, Review, StackedSource, Table, check_frames
from driftgate.operators import metrics
from driftgate.operators.alerts import AlertRules
from driftgate.operators.frames import create_local_df
from driftgate.profiles import HT, KRD, PLAID
from driftgate.queries.diagnosis import silent_breaches
from tests.support import START_TIME, WarehouseBuilder, records, collect_sorted_rows

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def build_review(spark, warehouse_dir, **options) -> Review:
    source = StackedSource(spark, warehouse_dir)
    return Review.of_registry(source, source.registry(), START_TIME, **options)


def test_entity_count_excludes_null_ids_but_includes_composite_keys_with_nulls(spark):
    ids_df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "id int")
    assert collect_sorted_rows(metrics.count_distinct_entities(ids_df, ["id"])) == [
        (4, 2)
    ]
    token_pairs = [("x", "y"), ("x", "y"), ("x", None), (None, "x"), (None, None)]
    tokens_df = create_local_df(spark, token_pairs, "a string, b string")
    assert collect_sorted_rows(
        metrics.count_distinct_entities(tokens_df, ["a", "b"])
    ) == [(5, 4)]


def test_all_rows_sharing_a_key_count_as_duplicates(spark):
    keys_df = create_local_df(
        spark, [(key,) for key in ("a", "a", "a", "b", None, None)], "k string"
    )
    assert collect_sorted_rows(metrics.duplicate_rate(keys_df, ["k"])) == [
        (6, 2, 5, 83.33)
    ]
    assert collect_sorted_rows(
        metrics.duplicate_rate(keys_df.union(keys_df), ["k"])
    ) == [(12, 3, 12, 100.0)]
    assert collect_sorted_rows(metrics.duplicate_keys(keys_df, ["k"])) == [
        (None, 2),
        ("a", 3),
    ]


def test_metrics_return_one_row_for_empty_table(spark):
    empty_df = create_local_df(spark, [], "k string, day date")
    assert collect_sorted_rows(metrics.row_count(empty_df)) == [(0,)]
    assert collect_sorted_rows(metrics.count_distinct_entities(empty_df, ["k"])) == [
        (0, 0)
    ]
    assert collect_sorted_rows(metrics.duplicate_rate(empty_df, ["k"])) == [
        (0, 0, 0, None)
    ]
    assert collect_sorted_rows(metrics.date_range(empty_df, ["day"])) == [(None, None)]


def test_business_date_uses_first_non_null_column_instead_of_greatest(spark):
    late_timestamp = datetime(2024, 5, 1, 23, tzinfo=UTC)
    df = create_local_df(
        spark, [(None, late_timestamp, JUNE)], "a date, b timestamp, c date"
    )
    assert collect_sorted_rows(metrics.date_range(df, ["a", "b", "c"])) == [(MAY, MAY)]


@pytest.fixture(scope="module")
def borderline_dir(tmp_path_factory) -> str:
    warehouse = WarehouseBuilder()
    row_counts = {
        "at_limit": (100, 102),
        "slightly_over": (25_000, 25_501),
        "over": (20_000, 20_401),
    }
    row_counts |= {
        "emptied": (100, 0),
        "born": (0, 100),
        "rare_duplicate": (50_000, 50_000),
    }
    for db_name, counts in row_counts.items():
        warehouse.under_review(db_name, PLAID)
        for suffix, count in zip("12", counts, strict=True):
            for event_id in range(count):
                warehouse.event("medical_events", db_name, suffix, event_id)
    warehouse.event("medical_events", "rare_duplicate", "2", 0)

    dates_by_db = {
        "stale_stay": (MAY, MAY),
        "backwards": (JUNE, MAY),
        "undated": (MAY, None),
    }
    for db_name, admit_dates in dates_by_db.items():
        warehouse.under_review(db_name, KRD)
        for suffix, admit_date, service_date in zip(
            "12", admit_dates, (MAY, JUNE), strict=True
        ):
            warehouse.event(
                "inpatient_events", db_name, suffix, 1, admit_date=admit_date
            )
            warehouse.event(
                "non_inpatient_events", db_name, suffix, 1, service_date=service_date
            )
    return warehouse.write(tmp_path_factory.mktemp("borderline"))


def test_alerts_trigger_on_rounded_deltas_and_unchanged_dates(spark, borderline_dir):
    assert collect_sorted_rows(
        build_review(spark, borderline_dir).alerts, "db_name", "alert_type", "message"
    ) == [
        (
            "emptied",
            "MEDICAL_EVENTS ROW DELTA",
            "MEDICAL EVENTS row delta > ±2% → -100.00%",
        ),
        ("over", "MEDICAL_EVENTS ROW DELTA", "MEDICAL EVENTS row delta > ±2% → 2.01%"),
        ("stale_stay", "INPATIENT DATE STALE", "INPATIENT DATE SAME → 2024-05-01"),
    ]


def test_alert_threshold_is_configurable(spark, borderline_dir):
    alerts_df = build_review(spark, borderline_dir, threshold=1.5).alerts
    assert collect_sorted_rows(alerts_df.filter("db_name = 'at_limit'"), "message") == [
        ("MEDICAL EVENTS row delta > ±1.5% → 2.00%",)
    ]


def test_silent_breaches_reports_issues_missed_by_alerts(spark, borderline_dir):
    breaches_df = silent_breaches(spark, borderline_dir)
    assert collect_sorted_rows(
        breaches_df, "db_name", "finding", "new_value", "previous_value"
    ) == [
        ("backwards", "DATE_BACKWARDS", "2024-05-01", "2024-06-01"),
        ("born", "GROWTH_FROM_ZERO", "100", "0"),
        ("rare_duplicate", "ROUNDED_DUPLICATES", "2", None),
        ("slightly_over", "ROUNDED_ROW_DELTA", "25501", "25000"),
        ("undated", "DATE_LOST", None, "2024-05-01"),
    ]


def test_release_compared_with_itself_has_zero_deltas_and_is_stale(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.register("A", "ht")
    warehouse.release("A", HT, "1", "LATEST")
    warehouse.release("A", HT, "1", "QA")
    warehouse.unlist("A", "VISIT_SUMMARIES_1")
    warehouse.event("pharmacy", "A", "1", 1, fill_date=MAY)
    review = build_review(spark, warehouse.write(tmp_path))
    row_deltas = dict(
        collect_sorted_rows(
            review.details.filter("version = 'new'"), "table_name", "row_delta"
        )
    )
    assert row_deltas == {
        table.name: 0 for table in HT.tables if table.name != "VISIT_SUMMARIES"
    }
    assert collect_sorted_rows(review.alerts, "alert_type") == [("RX FILL DATE STALE",)]


def test_falls_back_to_default_when_profile_has_no_check(spark, tmp_path):
    pharmacy_table = Table(
        "PHARMACY_EVENTS", entity=("code",), key=("code",), dates=("fill_date",)
    )
    default_profile = Profile("fills", (pharmacy_table,))
    warehouse = WarehouseBuilder()
    warehouse.under_review("own", PLAID)
    warehouse.under_review("other", Profile("unknown", default_profile.tables))
    for db_name in ("own", "other"):
        for suffix, event_id in (("1", 1), ("2", 1), ("2", 2)):
            warehouse.event(
                "pharmacy_events", db_name, suffix, event_id, code="X", fill_date=MAY
            )
    check_suite = STANDARD_BOOK.with_default_profile(default_profile)
    alerts_df = build_review(spark, warehouse.write(tmp_path), book=check_suite).alerts
    assert collect_sorted_rows(alerts_df, "db_name", "alert_type") == [
        ("other", "PHARMACY_EVENTS DATE STALE"),
        ("other", "PHARMACY_EVENTS DUPLICATES"),
        ("other", "PHARMACY_EVENTS ROW DELTA"),
        ("own", "PHARMACY_EVENTS ROW DELTA"),
        ("own", "RX FILL DATE STALE"),
    ]


def test_corrupt_file_fails_only_checks_that_read_it(spark, tmp_path):
    warehouse = WarehouseBuilder()
    warehouse.under_review("A", HT)
    warehouse.under_review("B", PLAID)
    warehouse_dir = warehouse.write(tmp_path)
    corrupt_path = Path(warehouse_dir, "medical_headers.parquet")
    corrupt_path.write_text("not Parquet")  # Simulate file corruption
    details_df = build_review(spark, warehouse_dir).details
    outcomes_df = details_df.selectExpr(
        "db_name", "check_name", "left(error, 12)"
    ).distinct()
    assert collect_sorted_rows(outcomes_df) == [
        ("A", "duplicates", "CHECK_FAILED"),
        ("A", "freshness", None),
        ("A", "volume", "CHECK_FAILED"),
        ("B", "duplicates", None),
        ("B", "freshness", None),
        ("B", "volume", None),
    ]


def test_custom_profile_works_without_registration(spark):
    shop_profile = Profile(
        "shop", (Table("SALES", ("Buyer Name",), ("till", "no"), ("sold.on",)),)
    )
    schema = "till string, no decimal(9,1), `Buyer Name` string, `sold.on` date"
    sales_df = create_local_df(
        spark, [("a", None, "x", MAY), ("a", None, "y", JUNE)], schema
    )
    assert records(
        check_frames(shop_profile, {"SALES": sales_df}, {"SALES": sales_df.limit(1)})
    ) == [
        {
            "table_name": "SALES",
            "row_count": 2,
            "row_delta_pct": 100.0,
            "entity_count": 2,
            "entity_delta_pct": 100.0,
            "duplicate_rows": 2,
            "duplicate_percentage": 100.0,
            "new_date": JUNE,
            "previous_date": MAY,
        }
    ]
    with pytest.raises(ValueError, match="MISSING_COLUMN"):
        check_frames(
            shop_profile, {"SALES": sales_df.drop("till")}, {"SALES": sales_df}
        )
    assert "shop" not in STANDARD_BOOK.profile_names


def test_profile_reusing_builtin_tables_preserves_alert_names():
    check_suite = STANDARD_BOOK.with_profile(Profile("mine", KRD.tables))
    assert AlertRules.covering(check_suite.profiles) == AlertRules()


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("Shop", (Table("A"),)),
        ("shop", ()),
        ("shop", (Table("A"), Table("A"))),
        (
            "shop",
            (Table("A", key=("k",)), Table("B", key=("k",), duplicate_prefix="a")),
        ),
    ],
)
def test_rejects_invalid_profile(name, tables):
    with pytest.raises(ValueError):
        Profile(name, tables)
