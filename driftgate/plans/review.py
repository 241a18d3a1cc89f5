"""The review job: check registry targets and write details, alerts, summary, outbox and status."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from driftgate.checkbook import STANDARD_BOOK, CheckBook
from driftgate.columns import TARGET_KEY
from driftgate.functions.dates import timestamp_literal
from driftgate.operators.alerts import (
    ALERT_COLUMNS,
    DEFAULT_THRESHOLD,
    AlertRules,
    combine_alerts,
)
from driftgate.operators.details import with_provenance, unresolved_release_errors
from driftgate.operators.frames import (
    MaterializedFrame,
    create_local_df,
    pin,
    union_by_name,
)
from driftgate.operators.gate import apply_release_gate, get_running_targets
from driftgate.operators.registry import classify_lines, update_target_status
from driftgate.operators.summary import (
    check_outcomes,
    notification_outbox,
    build_run_summary,
)
from driftgate.plans.baselines import BaselineMetricsCache
from driftgate.plans.checking import run_checks
from driftgate.session import checkpoint, run_concurrently
from driftgate.sources.base import Source
from driftgate.sources.registry import read_targets, write_targets
from driftgate.sources.reports import Reports

logger = logging.getLogger(__name__)


def _log_step(step: str) -> None:
    logger.info("wrote the %s", step)


def gate_registry(source: Source, registry: DataFrame) -> DataFrame:
    """Apply the release gate to the pending targets in ``registry``."""
    return apply_release_gate(registry, source.release_log(), source.readable_logs())


@dataclass
class Review:
    """Check results for gated targets, computed lazily and cached."""

    source: Source
    gated: MaterializedFrame
    run_time: datetime
    book: CheckBook = STANDARD_BOOK
    threshold: float = DEFAULT_THRESHOLD
    baselines: BaselineMetricsCache | None = None

    @classmethod
    def of_registry(
        cls,
        source: Source,
        registry: DataFrame,
        run_time: datetime,
        book: CheckBook = STANDARD_BOOK,
        threshold: float = DEFAULT_THRESHOLD,
        baseline_cache: BaselineMetricsCache | None = None,
    ) -> Review:
        gated = pin(gate_registry(source, registry))
        return cls(source, gated, run_time, book, threshold, baseline_cache)

    @cached_property
    def details(self) -> DataFrame:
        """All check results and errors, with provenance columns."""
        gated_df = self.gated.frame
        checks_df = run_checks(
            self.source, get_running_targets(gated_df), self.book, self.baselines
        )
        results_df = union_by_name([checks_df, unresolved_release_errors(gated_df)])
        return checkpoint(
            with_provenance(results_df, self.gated.for_join(), self.run_time)
        )

    @cached_property
    def breaches(self) -> DataFrame:
        """The alerts, each with the check, row and cell that triggered it."""
        return checkpoint(combine_alerts(self.details, self.rules))

    @property
    def rules(self) -> AlertRules:
        return AlertRules.covering(self.book.profiles, self.threshold)

    @property
    def outcomes(self) -> DataFrame:
        """One row per check, or per target without checks, with any error and its root cause."""
        log_errors = self.source.log_faults().items()
        log_errors = create_local_df(
            self.source.spark, log_errors, "db_name string, fault string"
        )
        return check_outcomes(self.gated.frame, self.details, self.breaches, log_errors)

    @property
    def alerts(self) -> DataFrame:
        """The alerts in the report's output schema."""
        checked_at = timestamp_literal(self.run_time).alias("checked_at")
        return self.breaches.select(*TARGET_KEY, *ALERT_COLUMNS, checked_at)

    @property
    def summary(self) -> DataFrame:
        """The run summary, with one row per gated target."""
        return build_run_summary(self.gated.frame, self.details, self.run_time)

    def write_details(self, reports: Reports) -> None:
        reports.write_details(self.details)

    def write_alerts(self, reports: Reports) -> None:
        reports.write_alerts(self.alerts, self.gated)

    def write_summary(self, reports: Reports) -> None:
        reports.write_summary(self.summary, self.gated)

    def write_outbox(self, reports: Reports) -> None:
        """Write owner notifications, which reference the previously written details and alerts."""
        outbox_df = notification_outbox(
            self.gated.frame, self.breaches, reports.attachments()
        )
        reports.write_outbox(outbox_df, self.gated)

    def write_reports(
        self, reports: Reports, on_step: Callable[[str], None] = _log_step
    ) -> None:
        """Write all reports, concurrently where independent, and call ``on_step`` after each."""
        writers = {
            "details": partial(reports.write_details, self.details),
            "alerts": partial(self.write_alerts, reports),
            "summary": partial(self.write_summary, reports),
        }

        def write_report(step: str) -> None:
            writers[step]()
            on_step(step)

        run_concurrently(self.source.spark, write_report, writers)
        self.write_outbox(reports)
        on_step("outbox")


def run_qa(
    registry_path: str,
    source: Source,
    output_folder: str,
    run_time: datetime,
    book: CheckBook = STANDARD_BOOK,
    threshold: float = DEFAULT_THRESHOLD,
    retry_failed: bool = False,
    on_step: Callable[[str], None] = _log_step,
    reuse_baselines: bool = False,
) -> Reports:
    """Check each pending target's release under review, write reports and update the registry.

    If a target appears on multiple registry lines, only the first is used. The registry is saved
    last, so an interrupted run marks nothing as done and can be retried with the same ``run_time``.
    It is reloaded just before saving to preserve edits made during a long run.

    Args:
        registry_path: Path to the registry CSV file, which is read and then updated.
        source: Source of the release logs and snapshots.
        output_folder: Output directory for the reports.
        run_time: Timestamp that identifies the run and is recorded on its output rows.
        book: The checks to run.
        threshold: Percentage change in a count above which an alert is raised.
        retry_failed: Mark a target with a failed check 'ERROR' instead of 'QA done', so that the
            next run retries it.
        on_step: Callback invoked with 'details', 'alerts', 'summary', 'outbox' or 'registry' after
            that output is written.
        reuse_baselines: Cache the metrics of each reviewed release in the output folder and reuse
            them when it becomes a baseline. The run then scans only the new releases.
    """
    registry = read_targets(source.spark, registry_path)
    for line in (
        classify_lines(registry)
        .filter("disposition = 'REPEATED'")
        .toArrow()
        .to_pylist()
    ):
        logger.warning(
            "line %(line_no)s is rejected: it repeats %(db_name)s.%(schema_name)s", line
        )
    reports = Reports(source.spark, output_folder, run_time)
    baseline_cache = (
        BaselineMetricsCache(source.spark, f"{reports.folder}/baselines")
        if reuse_baselines
        else None
    )
    review = Review.of_registry(
        source, registry, run_time, book, threshold, baseline_cache
    )
    review.write_reports(reports, on_step)
    failed_df = review.details.filter("error IS NOT NULL") if retry_failed else None
    latest_registry = read_targets(source.spark, registry_path)
    write_targets(
        update_target_status(latest_registry, review.gated.frame, failed_df),
        registry_path,
    )
    on_step("registry")
    return reports
