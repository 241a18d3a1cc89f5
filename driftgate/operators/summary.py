"""Build the run summary and the notifications for target owners."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string

from driftgate.checkbook import VOLUME
from driftgate.columns import TARGET_KEY
from driftgate.functions.dates import timestamp_literal
from driftgate.functions.labels import qualified_target
from driftgate.operators.assignment import CHECK_KEY
from driftgate.operators.details import NO_CHECK
from driftgate.operators.frames import aggregate, union_by_name
from driftgate.operators.gate import UNDER_REVIEW

# Notification subject and body; %s is the target.
SUBJECT_TEMPLATE = "QA Report & Alerts for %s"
BODY_TEMPLATE = "The reports on the release of %s that awaits review are attached. Alerts raised: %d."


def build_run_summary(
    gated_df: DataFrame, details_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per gated target with its outcome, row totals and error count."""

    def build_row_count_sql(version: str) -> str:
        if not {"row_count", "version"} <= set(details_df.columns):
            return "sum(0)"
        condition = f"check_name = '{VOLUME}' AND string(version) = '{version}'"
        return f"sum(try_cast(row_count AS bigint)) FILTER (WHERE {condition})"

    totals_df = aggregate(
        details_df,
        TARGET_KEY,
        f"{build_row_count_sql('new')} AS new_rows",
        f"{build_row_count_sql('previous')} AS previous_rows",
        "count(error) AS errors",
    )
    return (
        gated_df.join(totals_df, TARGET_KEY, "left")
        .selectExpr(
            *TARGET_KEY,
            "review_table",
            "latest_table",
            "coalesce(new_rows, 0) AS review_row_count",
            "coalesce(previous_rows, 0) AS latest_row_count",
            "if(outcome = 'RUN', 'QA_EXECUTED', outcome) AS status",
            "coalesce(errors, 0) AS error_count",
        )
        .withColumn("checked_at", timestamp_literal(run_time))
    )


def check_outcomes(
    gated_df: DataFrame,
    details_df: DataFrame,
    alerts_df: DataFrame,
    log_errors_df: DataFrame,
) -> DataFrame:
    """Return one row per check with its ``error``, ``cause`` and ``alert_count``.

    A target that failed before any check ran also gets one row. ``log_errors_df`` holds the
    ``fault`` of each database whose log exists but cannot be read.
    """
    failed_targets_df = gated_df.filter("outcome = 'ERROR'").join(
        log_errors_df, "db_name", "left"
    )
    cause_sql = "'the release log of ' || db_name || ' cannot be read: ' || nvl(fault, 'not found')"
    outcome_dfs = [
        details_df.select(*CHECK_KEY, "error", "cause").distinct(),
        failed_targets_df.selectExpr(
            *TARGET_KEY,
            f"'{NO_CHECK}' AS check_name",
            "outcome AS error",
            f"{cause_sql} AS cause",
        ),
    ]
    alert_counts_df = aggregate(alerts_df, CHECK_KEY, "count(*) AS alert_count")
    return (
        union_by_name(outcome_dfs)
        .join(alert_counts_df, CHECK_KEY, "left")
        .fillna({"alert_count": 0})
    )


def notification_outbox(
    gated_df: DataFrame, alerts_df: DataFrame, attachments_df: DataFrame
) -> DataFrame:
    """Build one notification per target under review that has a recipient, even without alerts.

    ``attachments_df`` lists the reports written for each target.
    """
    target = qualified_target()
    return (
        gated_df.filter(f"{UNDER_REVIEW} AND recipient != ''")
        .join(attachments_df, TARGET_KEY)
        .join(
            aggregate(alerts_df, TARGET_KEY, "count(*) AS alert_count"),
            TARGET_KEY,
            "left",
        )
        .fillna({"alert_count": 0})
        .select(
            *TARGET_KEY,
            "recipient",
            format_string(SUBJECT_TEMPLATE, target).alias("subject"),
            format_string(BODY_TEMPLATE, target, "alert_count").alias("body"),
            "alert_count",
            "attachments",
            expr("array_size(attachments) AS attachment_count"),
        )
    )
