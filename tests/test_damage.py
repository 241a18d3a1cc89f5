"""Tests that simulated schema drift and file corruption do not affect unrelated checks."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftgate import CheckBook, FolderSource, Profile, Review, StackedSource
from driftgate.columns import TARGET_KEY, Snapshot
from driftgate.failures import (
    MissingColumnError,
    MissingSnapshotError,
    run_with_failure_isolation,
)
from driftgate.operators.frames import (
    MAX_PINNED_ROWS_SETTING,
    create_local_df,
    string_schema,
)
from driftgate.plans.baselines import BaselineMetricsCache
from driftgate.plans.checking import run_checks
from driftgate.profiles import MEDICAL_EVENTS
from driftgate.queries.diagnosis import duplicate_causes, record_diff
from driftgate.queries.integrity import duplicate_keys
from tests.support import (
    SCHEMAS,
    START_TIME,
    WarehouseBuilder,
    collect_sorted_rows,
    settings,
)

SERVICES_PROFILE = Profile("services", (MEDICAL_EVENTS,))
CHECK_SUITE = CheckBook().with_profile(SERVICES_PROFILE)
# These IDs lose precision and collide if cast to double.
VALID_EVENT_DATA = {
    "medical_event_id": [2**60 + n for n in range(4)],
    "patient_id": [7] * 4,
    "service_date": [date(2024, 5, 1)] * 4,
}


class ReviewEnvironment:
    """Test warehouse where targets A and B compare release 3 with 2, and C has completed QA."""

    def __init__(self, spark, root: Path, is_stacked: bool) -> None:
        self.spark = spark
        self.root = root
        self.is_stacked = is_stacked
        warehouse = WarehouseBuilder()
        for db_name in "ABC":
            warehouse.register(
                db_name,
                SERVICES_PROFILE.name,
                status="QA done" if db_name == "C" else None,
            )
            for suffix, status in zip("123", ("ARCHIVED", "LATEST", "QA"), strict=True):
                warehouse.release(db_name, SERVICES_PROFILE, suffix, status)
                self.deliver(db_name, suffix)
            entries = [
                row
                for row in warehouse.rows["cohort_metadata"]
                if row["db_name"] == db_name
            ]
            release_log = pa.Table.from_pylist(entries, SCHEMAS["cohort_metadata"])
            pq.write_table(release_log.drop_columns("db_name"), self.log(db_name))
        for name in SCHEMAS.keys() - {"medical_events", "cohort_metadata"}:
            arrow_table = pa.Table.from_pylist(warehouse.rows[name], SCHEMAS[name])
            pq.write_table(arrow_table, root / f"{name}.parquet")

    def file(self, db_name: str, suffix: str) -> Path:
        partition = (
            f"medical_events.parquet/db_name={db_name}/schema_name=S/suffix={suffix}"
        )
        return self._file(partition, f"{db_name}/S/MEDICAL_EVENTS_{suffix}")

    def log(self, db_name: str) -> Path:
        partition = f"cohort_metadata.parquet/db_name={db_name}"
        return self._file(partition, f"{db_name}/INTERNAL/COHORT_METADATA")

    def deliver(self, db_name: str, suffix: str, **overrides: list | None) -> None:
        columns = {
            name: values
            for name, values in (VALID_EVENT_DATA | overrides).items()
            if values
        }
        pq.write_table(pa.table(columns), self.file(db_name, suffix))

    def wipe_rows(self, db_name: str, suffix: str) -> None:
        """Corrupt a snapshot's data pages while leaving its Parquet footer intact."""
        content = self.file(db_name, suffix).read_bytes()
        footer = content[-int.from_bytes(content[-8:-4], "little") - 8 :]
        self.file(db_name, suffix).write_bytes(footer.rjust(len(content), b"\xff"))

    def source(self):
        stacked_source = StackedSource(self.spark, str(self.root))
        if self.is_stacked:
            return stacked_source
        return FolderSource(self.spark, stacked_source.registry(), str(self.root))

    def failures(self) -> list[tuple]:
        """Return the failed checks, asserting that the rest raise only the freshness alert."""
        source = self.source()
        outcomes_df = Review.of_registry(
            source, source.registry(), START_TIME, CHECK_SUITE
        ).outcomes
        rows = collect_sorted_rows(
            outcomes_df, "db_name", "check_name", "error", "cause", "alert_count"
        )
        assert all(row[4] == (row[1:3] == ("freshness", None)) for row in rows)
        assert [row[:3] for row in rows[-3:]] == [
            ("B", c, None) for c in sorted(CHECK_SUITE.required)
        ]
        return [row[:4] for row in rows if row[2]]

    def _file(self, partition: str, table: str) -> Path:
        directory = self.root / (partition if self.is_stacked else table)
        directory.mkdir(parents=True, exist_ok=True)
        return directory / "part.parquet"


@pytest.fixture(params=[True, False], ids=["stacked", "folders"])
def site(request, spark, tmp_path) -> ReviewEnvironment:
    return ReviewEnvironment(spark, tmp_path / "a site", request.param)


def test_skips_archived_releases_and_completed_targets_regardless_of_size(spark, site):
    for db_name, suffix in ("A1", "B1", "C2", "C3"):
        site.file(db_name, suffix).write_text("not Parquet")
    with settings(spark, {MAX_PINNED_ROWS_SETTING: "0"}):
        assert site.failures() == []


def test_cached_baseline_is_not_rescanned(spark, site, tmp_path):
    baseline_cache = BaselineMetricsCache(spark, str(tmp_path / "baselines"))
    site.deliver(
        "A", "2", patient_id=[1, 2, 3, None], service_date=[date(2024, 4, 1)] * 4
    )

    def collect_results(
        new_suffix: str, previous_suffix: str, cache: BaselineMetricsCache | None
    ) -> list[tuple]:
        schema = string_schema(
            [*TARGET_KEY, "profile", "new_suffix", "previous_suffix"]
        )
        target_df = create_local_df(
            spark,
            [("A", "S", SERVICES_PROFILE.name, new_suffix, previous_suffix)],
            schema,
        )
        return collect_sorted_rows(
            run_checks(site.source(), target_df, CHECK_SUITE, cache)
        )

    uncached_results = collect_results("3", "2", None)
    collect_results("2", "1", baseline_cache)
    site.wipe_rows("A", "2")
    assert collect_results("3", "2", baseline_cache) == uncached_results


def test_schema_drift_does_not_affect_other_snapshots(spark, site):
    site.deliver("A", "1", medical_event_id=None)
    site.deliver("A", "3", medical_event_id=[1.0, 2.0, 3.0, 4.5])
    assert site.failures() == []
    assert record_diff(spark, site.source()).filter("db_name = 'B'").isEmpty()
    assert duplicate_causes(spark, site.source()).isEmpty()
    with pytest.raises(
        MissingColumnError, match="1/part.parquet has no column medical_event_id"
    ):
        duplicate_keys(spark, site.source())


def test_missing_or_mistyped_column_fails_only_dependent_check(site):
    site.deliver("A", "3", medical_event_id=None, service_date=[[1]] * 4)
    duplicates_failure, freshness_failure = site.failures()
    assert duplicates_failure[1:3] == ("duplicates", "MISSING_COLUMN")
    assert (
        duplicates_failure[3]
        == "table A.S.MEDICAL_EVENTS_3 has no column medical_event_id"
    )
    assert (
        freshness_failure[1:3] == ("freshness", "CHECK_FAILED")
        and "service_date" in freshness_failure[3]
    )


def test_corrupt_data_with_valid_footer_reports_file_path(site):
    site.wipe_rows("A", "2")
    failures = site.failures()
    assert [row[:2] for row in failures] == [("A", "freshness"), ("A", "volume")]
    for _, _, error, cause in failures:
        assert error == "CHECK_FAILED"
        assert cause.startswith("[FAILED_READ_FILE") and "2/part.parquet" in cause


def test_corrupt_release_log_fails_only_its_database(site):
    site.log("A").write_text("not Parquet, but long enough")
    ((*failure, cause),) = site.failures()
    assert failure == ["A", "N/A", "ERROR"] and "is not a Parquet file" in cause


def test_reading_missing_snapshot_raises(site):
    source = site.source()
    assert source.read_snapshot(Snapshot("A", "S", "MEDICAL_EVENTS", "1")).count() == 4
    with pytest.raises(MissingSnapshotError):
        source.read_snapshot(Snapshot("A", "S", "MEDICAL_EVENTS", "9"))


def test_failure_isolation_avoids_running_one_job_per_item(spark):
    attempted_batches = []

    def process_batch(batch):
        attempted_batches.append(batch)
        if 700 in batch:
            raise MissingSnapshotError("made up")
        return len(batch)

    results, failures = run_with_failure_isolation(spark, [range(1000)], process_batch)
    assert (sum(results), list(failures)) == (999, [700]) and len(
        attempted_batches
    ) <= 21
