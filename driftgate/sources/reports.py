"""Read and write run reports in the output directory."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import TARGET_KEY
from driftgate.functions.dates import as_utc
from driftgate.operators.frames import MaterializedFrame, aggregate, create_local_df
from driftgate.sources.stored import Partition, StoredTable

_ROW_ORDER = [
    *TARGET_KEY,
    "check_name",
    "row_no",
    "table_name",
    "version",
    "test",
    "alert_type",
]


def _targets(processed: MaterializedFrame) -> set[Partition]:
    return {
        (record["db_name"], record["schema_name"]) for record in processed.records()
    }


class Reports:
    """Reports for the run at ``run_time``, stored in a directory shared by all runs.

    ``details`` contains the latest CSV report for every target ever checked. ``runs/<time>``
    contains that run's ``summary``, ``alerts`` (one CSV report per target), supporting
    ``evidence`` and ``outbox``. Writes replace only the data for the processed targets, so a run
    can be safely retried at any point.
    """

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        run_dir = f"{self.folder}/runs/{as_utc(run_time):%Y%m%dT%H%M%SZ}"
        csv_table = partial(
            StoredTable, spark, file_format="csv", compact=True, order_by=_ROW_ORDER
        )
        self.details = csv_table(f"{self.folder}/details", TARGET_KEY)
        self.alerts = csv_table(f"{run_dir}/alerts", TARGET_KEY)
        self.evidence = StoredTable(
            spark, f"{run_dir}/evidence", TARGET_KEY, compact=True
        )
        self.summary = csv_table(f"{run_dir}/summary")
        self.outbox = StoredTable(spark, f"{run_dir}/outbox", compact=True)

    def write_details(self, details: DataFrame) -> None:
        self.details.replace(details)

    def write_alerts(self, alerts: DataFrame, processed: MaterializedFrame) -> None:
        """Write a report per target with alerts and clear it for other ``processed`` targets."""
        self.alerts.replace(alerts, _targets(processed))

    def write_evidence(self, evidence: DataFrame, processed: MaterializedFrame) -> None:
        self.evidence.replace(evidence, _targets(processed))

    def write_summary(self, summary: DataFrame, processed: MaterializedFrame) -> None:
        self.summary.replace_keys(summary, processed.frame.select(*TARGET_KEY))

    def write_outbox(self, outbox: DataFrame, processed: MaterializedFrame) -> None:
        self.outbox.replace_keys(outbox, processed.frame.select(*TARGET_KEY))

    def tally(self) -> DataFrame:
        """Return the stored summary with this run's ``detail_rows`` and ``alert_rows`` counts."""
        summary_df = self.summary.read()
        join_keys = [*TARGET_KEY, "checked_at"]
        for name, table in {
            "detail_rows": self.details,
            "alert_rows": self.alerts,
        }.items():
            counts_df = aggregate(table.read(), join_keys, f"count(*) AS {name}")
            summary_df = summary_df.join(counts_df, join_keys, "left").fillna({name: 0})
        return summary_df.selectExpr("* EXCEPT (checked_at)", "checked_at")

    def attachments(self) -> DataFrame:
        """List each target's report paths (details, then alerts), relative to ``folder``."""
        paths = defaultdict(list)
        for table in (self.details, self.alerts):
            for target, location in table.locations().items():
                paths[target].append(
                    f"{table.path}/{location}".removeprefix(f"{self.folder}/")
                )
        schema = "db_name string, schema_name string, attachments array<string>"
        return create_local_df(
            self.spark, ((*target, paths[target]) for target in paths), schema
        )
