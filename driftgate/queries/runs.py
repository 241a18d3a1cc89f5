"""The review job and its reports, for both standard and user-defined checks."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from driftgate.checkbook import STANDARD_BOOK, CheckBook
from driftgate.columns import TARGET_KEY
from driftgate.functions.text import quote_name
from driftgate.operators.alerts import DEFAULT_THRESHOLD, with_alert_types
from driftgate.operators.assignment import CHECK_KEY
from driftgate.operators.details import RESERVED_COLUMNS
from driftgate.operators.frames import union_by_name, add_missing_columns
from driftgate.plans.evidence import write_evidence
from driftgate.plans.review import Review, run_qa
from driftgate.queries.inputs import REPORT_TIME, Data, open_source
from driftgate.queries.releases import export_registry
from driftgate.session import new_work_folder
from driftgate.sources.check_folder import read_checks
from driftgate.sources.reports import Reports

EXAMPLE_CHECKS = Path(__file__).resolve().parent.parent / "example_checks"

_NO_CHECKS = CheckBook(required=())
_VOLUME_RESULT_TYPES = {
    "table_name": "string",
    "row_count": "bigint",
    "row_delta_pct": "double",
    "patient_count": "bigint",
    "patient_delta_pct": "double",
}


def _build_review(
    spark: SparkSession,
    data: Data,
    run_time: datetime = REPORT_TIME,
    book: CheckBook = STANDARD_BOOK,
    threshold: float = DEFAULT_THRESHOLD,
) -> Review:
    source = open_source(spark, data)
    return Review.of_registry(source, source.registry(), run_time, book, threshold)


def qa_run(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the full review from a CSV export of the registry and return the written summary."""
    source = open_source(spark, data)
    output = output or new_work_folder(spark, "reports")
    return run_qa(export_registry(source), source, output, run_time).summary.read()


def qa_detail_report(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Write each target's check results and failures as a CSV report, and return them."""
    reports = Reports(spark, output or new_work_folder(spark, "reports"), run_time)
    _build_review(spark, data, run_time).write_details(reports)
    return reports.details.read().drop("cause")


def qa_alert_report(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    run_time: datetime = REPORT_TIME,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write and return each target's freshness, duplicate and volume alerts."""
    reports = Reports(spark, output or new_work_folder(spark, "reports"), run_time)
    _build_review(spark, data, run_time, threshold=threshold).write_alerts(reports)
    return reports.alerts.read()


def notification_outbox(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Write the reports and return a notification referencing them for each target's owner."""
    reports = Reports(spark, output or new_work_folder(spark, "reports"), run_time)
    _build_review(spark, data, run_time).write_reports(reports)
    return reports.outbox.read()


def check_outcomes(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    run_time: datetime = REPORT_TIME,
    book: CheckBook = STANDARD_BOOK,
) -> DataFrame:
    """Write the reports and return each check's failure reason or alert count."""
    review = _build_review(spark, data, run_time, book)
    review.write_reports(
        Reports(spark, output or new_work_folder(spark, "reports"), run_time)
    )
    return review.outcomes


def evidence_for_alerts(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Write the rows, patients or duplicate keys that triggered each alert, and return counts."""
    reports = Reports(spark, output or new_work_folder(spark, "reports"), run_time)
    return write_evidence(_build_review(spark, data, run_time), reports)


def qa_run_restart(spark: SparkSession, data: Data) -> DataFrame:
    """Simulate recovery: interrupt a run after the details step, restart, and rerun a day later.

    Returns the status and output counts for each target processed by the second and third runs.
    """
    source = open_source(spark, data)
    registry = export_registry(source)
    output = new_work_folder(spark, "reports")

    def stop_after_details(step: str) -> None:
        if step == "details":
            raise InterruptedError

    with suppress(InterruptedError):
        run_qa(registry, source, output, REPORT_TIME, on_step=stop_after_details)
    rerun_times = {2: REPORT_TIME, 3: REPORT_TIME + timedelta(days=1)}
    columns = [*TARGET_KEY, "status", "error_count", "detail_rows", "alert_rows"]
    run_stats = {
        n: run_qa(registry, source, output, run_time).tally()
        for n, run_time in rerun_times.items()
    }
    return union_by_name(
        df.selectExpr(f"{n} AS run_no", *columns) for n, df in run_stats.items()
    )


def _run_user_checks(spark: SparkSession, data: Data, book: CheckBook) -> DataFrame:
    review = _build_review(spark, data, book=book)
    attempted_df = review.details.filter("error IS DISTINCT FROM 'ERROR_SUFFIX'")
    return with_alert_types(
        add_missing_columns(attempted_df, {"row_no": "bigint"}), review.breaches
    )


def custom_check_run(
    spark: SparkSession, data: Data, sql: str | None = None
) -> DataFrame:
    """Run a SQL volume check for every running target, defaulting to the paid fills example."""
    sql = sql or (EXAMPLE_CHECKS / "paid_fills.sql").read_text(encoding="utf-8")
    results_df = _run_user_checks(spark, data, _NO_CHECKS.with_check("custom", sql))
    return add_missing_columns(results_df, _VOLUME_RESULT_TYPES).selectExpr(
        *TARGET_KEY, *_VOLUME_RESULT_TYPES, "alert_types", "error"
    )


def user_defined_checks(
    spark: SparkSession, data: Data, folder: str | None = None
) -> DataFrame:
    """Run a folder of SQL checks, and return each result row as JSON with the alerts it raised."""
    book = read_checks(spark, folder or f"file:{EXAMPLE_CHECKS}", _NO_CHECKS)
    results_df = _run_user_checks(spark, data, book)
    value_columns = (
        quote_name(c)
        for c in results_df.columns
        if c not in (*RESERVED_COLUMNS, "alert_types")
    )
    result_expr = f"if(error IS NULL, to_json(struct({', '.join(value_columns)})), NULL) AS result"
    return results_df.selectExpr(*CHECK_KEY, result_expr, "alert_types", "error")
