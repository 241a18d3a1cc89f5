"""End-to-end tests, from registry file to reports on disk. Names and addresses are fictitious."""

from __future__ import annotations

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from driftgate import Reports, StackedSource, run_qa
from driftgate.cli import main
from driftgate.profiles import PLAID
from driftgate.queries.expected import expected_sql
from driftgate.queries.runs import notification_outbox
from tests.support import (
    START_TIME,
    WarehouseBuilder,
    assert_same_rows,
    run_duckdb_query,
    records,
    collect_sorted_rows,
)

REGISTRY_CSV = """Database,Schema,Fabric,Status,Email
A_B,C,plaid,,one@example.org
A,B_C,plaid,,one@example.org
BROKEN,S,unknown,,
GONE,S,plaid,,
A_B,C,krd,,two@example.org
"""


class ReviewEnvironment:
    """A registry file, a warehouse in which only A_B.C raises an alert, and an output folder."""

    def __init__(self, spark, base_dir: Path) -> None:
        warehouse = WarehouseBuilder()
        warehouse.under_review("A_B", PLAID, "C")
        warehouse.under_review("A", PLAID, "B_C")
        warehouse.under_review("BROKEN", PLAID)
        warehouse.event("medical_events", "A_B", "1", 1, schema_name="C")
        self.source = StackedSource(spark, warehouse.write(base_dir / "data"))
        self.registry = base_dir / "registry.csv"
        self.registry.write_text(REGISTRY_CSV)
        self.output = base_dir / "output"

    def run(self, run_time=START_TIME, **options) -> Reports:
        return run_qa(
            str(self.registry), self.source, str(self.output), run_time, **options
        )

    def statuses(self) -> list[str]:
        return [
            row["Status"]
            for row in csv.DictReader(self.registry.read_text().splitlines())
        ]


@pytest.fixture
def site(spark, tmp_path) -> ReviewEnvironment:
    return ReviewEnvironment(spark, tmp_path)


def read_report_rows(report_dir: Path) -> list[dict[str, str]]:
    (report_path,) = report_dir.glob("*.csv")
    with report_path.open(encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_each_notification_attaches_reports_for_its_target(spark, data_dir, tmp_path):
    outbox_df = notification_outbox(spark, data_dir, str(tmp_path))
    actual = outbox_df.drop("body", "attachments").toArrow()
    assert_same_rows(
        actual, run_duckdb_query(data_dir, expected_sql("outbox_messages"))
    )
    for message in records(outbox_df):
        target = (message["db_name"], message["schema_name"])
        assert ".".join(target) in message["body"]
        details, *alerts = (
            read_report_rows(tmp_path / path) for path in message["attachments"]
        )
        assert {(row["db_name"], row["schema_name"]) for row in details} == {target}
        assert sum(map(len, alerts)) == message["alert_count"]


def test_interrupted_run_resumes_and_next_run_skips_completed_targets(site):
    def interrupt_at_outbox(step):
        if step == "outbox":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        site.run(on_step=interrupt_at_outbox)
    assert site.registry.read_text() == REGISTRY_CSV

    steps = []
    resumed_run = site.run(on_step=steps.append)
    assert steps[-2:] == ["outbox", "registry"]
    assert site.statuses() == ["QA done", "QA done", "QA done", "ERROR", ""]
    assert collect_sorted_rows(resumed_run.outbox.read(), "db_name", "alert_count") == [
        ("A", 0),
        ("A_B", 1),
    ]
    assert resumed_run.details.read().count() == 2 * (14 + 4 + 1) + 3
    (alert_location,) = resumed_run.alerts.locations().values()
    (alert,) = read_report_rows(Path(resumed_run.alerts.path, alert_location))
    assert alert["message"] == "MEDICAL EVENTS row delta > ±2% → -100.00%"

    original_locations = resumed_run.details.locations()
    for table in PLAID.tables:
        Path(site.source.folder, f"{table.name.lower()}.parquet").write_text(
            "must not be read"
        )
    next_run = site.run(START_TIME + timedelta(days=1))
    assert collect_sorted_rows(next_run.summary.read(), "db_name", "status") == [
        ("GONE", "ERROR")
    ]
    assert next_run.details.locations() == original_locations
    assert next_run.alerts.read().isEmpty()
    assert resumed_run.alerts.read().count() == 1


def test_rerunning_completed_run_is_idempotent(site):
    def collect_outputs(reports):
        tables = (reports.details, reports.alerts, reports.summary, reports.outbox)
        return [
            collect_sorted_rows(table.read()) for table in tables
        ], site.registry.read_text()

    assert collect_outputs(site.run()) == collect_outputs(site.run())


def test_target_added_during_run_is_preserved_and_stays_pending(site):
    def add_target(step):
        if step == "outbox":
            site.registry.write_text(
                REGISTRY_CSV.replace("Email\n", "Email\nLATE,S,krd,,\n")
            )

    site.run(on_step=add_target)
    assert site.statuses() == ["", "QA done", "QA done", "QA done", "ERROR", ""]


def test_cli_run_with_retry_failed_keeps_failed_targets_pending(spark, site, capsys):
    path_args = ["--registry", str(site.registry), "--output", str(site.output)]
    main(["run", *path_args, "--stacked", site.source.folder, "--retry-failed"])
    assert "QA_EXECUTED" in capsys.readouterr().out
    assert site.statuses() == ["QA done", "QA done", "ERROR", "ERROR", ""]
