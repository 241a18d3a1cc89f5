"""Run all assigned checks with failure isolation, so one failing check does not stop the others.

Checks first run as a batch across all targets. A failed batch is split by the database named in the
error, or otherwise bisected, until the failing checks are isolated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from driftgate.checkbook import (
    DUPLICATES,
    FRESHNESS,
    STANDARD_CHECKS,
    VOLUME,
    CheckBook,
)
from driftgate.columns import RELEASE_KEY, SNAPSHOT_KEY, TARGET_KEY, Snapshot
from driftgate.failures import (
    MissingSnapshotError,
    describe_root_cause,
    error_code,
    halves,
    run_with_failure_isolation,
)
from driftgate.functions.text import is_in_sql, quote_name, quote_text
from driftgate.operators.assignment import (
    CHECK_KEY,
    assign_checks,
    resolve_check_inputs,
    numbered_tables,
)
from driftgate.operators.catalog import list_catalog_snapshots
from driftgate.operators.checks import (
    duplicate_scorecard,
    freshness_report,
    volume_report,
)
from driftgate.operators.details import normalize_check_result, with_row_numbers
from driftgate.operators.frames import (
    MaterializedFrame,
    get_column_types,
    create_local_df,
    pin,
    union_by_name,
    union_mixed_types,
    string_schema,
)
from driftgate.plans.baselines import BaselineMetricsCache
from driftgate.plans.measuring import measure_snapshots
from driftgate.profiles import Profile
from driftgate.session import checkpoint
from driftgate.sources.base import Source
from driftgate.user_checks import Input, ReleasePair, SqlCheck, UserCheck


class CheckTask(NamedTuple):
    """A single check on a single target. Tasks that read the same tables sort together."""

    check_name: str
    profile: str
    db_name: str
    schema_name: str
    new_suffix: str
    previous_suffix: str

    @property
    def name(self) -> tuple[str, str, str]:
        return self.db_name, self.schema_name, self.check_name

    def __str__(self) -> str:
        return ".".join(self.name)


def run_checks(
    source: Source,
    targets_df: DataFrame,
    book: CheckBook,
    baseline_cache: BaselineMetricsCache | None = None,
) -> DataFrame:
    """Run the checks in ``book`` and return their results as one sparse DataFrame.

    ``targets_df`` has ``profile``, ``new_suffix`` and ``previous_suffix``. A check that is
    undefined, is missing a table or column, or fails at runtime produces one row with ``error`` and
    ``cause``. For checks loaded from a file, ``sql_file`` identifies that file.
    """
    catalog = source.catalog_for(targets_df)
    inputs = pin(resolve_check_inputs(targets_df, catalog, book).drop("column_names"))
    assigned_df = assign_checks(inputs.frame)
    results = []
    if book.profiles:
        results += _run_standard_checks(source, inputs, book, baseline_cache)
    if any(
        not isinstance(definition, Profile) for definition in book.definitions.values()
    ):
        results.append(
            _UserCheckRunner(source, catalog, targets_df, book).run(
                _get_runnable_checks(inputs, "user")
            )
        )
    results.append(
        assigned_df.filter("error IS NOT NULL").selectExpr(*CHECK_KEY, "error", "cause")
    )
    return union_mixed_types(results)


def _get_runnable_checks(inputs: MaterializedFrame, kind: str) -> list[CheckTask]:
    valid_rows = (
        row for row in inputs.records() if row["kind"] == kind and not row["error"]
    )
    return sorted(
        {
            CheckTask(*(row[name] or "" for name in CheckTask._fields))
            for row in valid_rows
        }
    )


def _split_by_failed_database(
    checks: Sequence[CheckTask], failure: Exception
) -> list[Sequence[CheckTask]]:
    """Split off checks on databases named in the error (e.g. in a corrupt file's path), or bisect."""
    cause = describe_root_cause(failure)
    failed_dbs = {
        c.db_name
        for c in checks
        if f"{c.db_name}/" in cause or f"{c.db_name}." in cause
    }
    batches = [
        [c for c in checks if (c.db_name in failed_dbs) == is_failed]
        for is_failed in (True, False)
    ]
    return batches if all(batches) else halves(checks, failure)


def _build_failure_rows(
    spark: SparkSession, failures: Mapping[CheckTask, Exception]
) -> DataFrame:
    rows = (
        (*check.name, error_code(error), describe_root_cause(error))
        for check, error in failures.items()
    )
    return create_local_df(spark, rows, string_schema([*CHECK_KEY, "error", "cause"]))


def _run_standard_checks(
    source: Source,
    inputs: MaterializedFrame,
    book: CheckBook,
    baseline_cache: BaselineMetricsCache | None,
) -> list[DataFrame]:
    spark = source.spark
    runnable_checks = _get_runnable_checks(inputs, "standard")

    def compute_metrics(checks: Sequence[CheckTask]) -> DataFrame:
        selected_df = inputs.frame.filter("kind = 'standard'")
        if len(checks) < len(runnable_checks):
            check_keys_df = create_local_df(
                spark, (check.name for check in checks), string_schema(CHECK_KEY)
            )
            selected_df = selected_df.join(check_keys_df, CHECK_KEY, "left_semi")
        return pin(measure_snapshots(source, selected_df, book, baseline_cache)).frame

    batch_metrics, failures = run_with_failure_isolation(
        spark, [runnable_checks], compute_metrics, _split_by_failed_database
    )
    metrics_df = union_by_name(batch_metrics or [compute_metrics([])])
    if baseline_cache is not None:
        baseline_cache.remember(metrics_df, numbered_tables(book))
    reports = _build_reports(metrics_df, book)
    return [*reports, _build_failure_rows(spark, failures)] if failures else reports


def _build_reports(metrics_df: DataFrame, book: CheckBook) -> list[DataFrame]:
    report_builders = {
        FRESHNESS: freshness_report,
        VOLUME: lambda df: volume_report(df).drop("position"),
        DUPLICATES: partial(duplicate_scorecard, prefixes=book.prefixes),
    }
    return [
        build_report(metrics_df).selectExpr("*", f"'{name}' AS check_name")
        for name, build_report in report_builders.items()
        if name in book.standard_checks
    ]


class _UserCheckRunner:
    """Runs each user-defined check once, without collecting its results to the driver.

    A check may read only snapshots in the catalog. A check that overrides a standard check is also
    restricted to the columns listed in the catalog, as the standard check is.
    """

    def __init__(
        self, source: Source, catalog: DataFrame, targets_df: DataFrame, book: CheckBook
    ) -> None:
        self._source = source
        self._spark = source.spark
        self._book = book
        suffixes_sql = "explode(array(new_suffix, previous_suffix)) AS suffix"
        snapshots_df = list_catalog_snapshots(catalog).join(
            targets_df.selectExpr(*TARGET_KEY, suffixes_sql), RELEASE_KEY, "left_semi"
        )
        catalog_rows = pin(
            snapshots_df.selectExpr(*SNAPSHOT_KEY, "column_names")
        ).records()
        self._listed = {Snapshot.of(row): row["column_names"] for row in catalog_rows}
        self._table_names = {snapshot.table_name for snapshot in self._listed}

    def run(self, checks: Sequence[CheckTask]) -> DataFrame:
        checks_by_query = defaultdict(list)
        for check in checks:
            definition = self._definition(check)
            is_batchable = isinstance(definition, SqlCheck) and self._has_tables(check)
            checks_by_query[
                (check.check_name, definition) if is_batchable else check
            ].append(check)
        batches_per_query, schema_failures = run_with_failure_isolation(
            self._spark,
            list(checks_by_query.values()),
            self._alike,
            _split_by_failed_database,
        )
        batches = [
            batch for query_batches in batches_per_query for batch in query_batches
        ]
        # User code may raise any exception type.
        batch_results, failures = run_with_failure_isolation(
            self._spark, batches, self._answer, self._split, (Exception,)
        )

        results = (
            [with_row_numbers(union_mixed_types(batch_results))]
            if batch_results
            else []
        )
        combined_df = union_mixed_types(
            [*results, _build_failure_rows(self._spark, schema_failures | failures)]
        )
        sql_files = {c.name: getattr(self._definition(c), "file", None) for c in checks}
        if not any(sql_files.values()):
            return combined_df
        file_rows = ((*check_key, file) for check_key, file in sql_files.items())
        return combined_df.join(
            create_local_df(
                self._spark, file_rows, string_schema([*CHECK_KEY, "sql_file"])
            ),
            CHECK_KEY,
        )

    def _definition(self, check: CheckTask) -> UserCheck:
        return self._book.checks_of(check.profile)[check.check_name]

    def _pair(self, check: CheckTask) -> ReleasePair:
        identifiers = (
            check.db_name,
            check.schema_name,
            check.new_suffix,
            check.previous_suffix,
        )
        return ReleasePair(self._spark, *identifiers, partial(self._read_listed, check))

    def _spelled(self, requested: Snapshot) -> Snapshot:
        has_exact_match = requested.table_name in self._table_names
        return (
            requested
            if has_exact_match
            else requested._replace(table_name=requested.table_name.upper())
        )

    def _snapshots_of(self, check: CheckTask) -> dict[Input, Snapshot]:
        pair = self._pair(check)
        inputs = self._definition(check).inputs
        return {
            input_ref: self._spelled(pair.snapshot(*input_ref)) for input_ref in inputs
        }

    def _has_tables(self, check: CheckTask) -> bool:
        snapshots = self._snapshots_of(check).values()
        return bool(snapshots) and all(
            snapshot in self._listed for snapshot in snapshots
        )

    def _visible(
        self, check: CheckTask, snapshot: Snapshot, column_types: Mapping[str, str]
    ) -> dict[str, str]:
        """Return the snapshot columns that a check may read, with their types."""
        definition = self._definition(check)
        allowed_columns = (
            self._listed[snapshot]
            if check.check_name in STANDARD_CHECKS
            else column_types
        )
        may_read = definition.may_read if isinstance(definition, SqlCheck) else bool
        return {
            c: column_types[c]
            for c in column_types
            if c not in SNAPSHOT_KEY and c in allowed_columns and may_read(c)
        }

    def _alike(self, checks: Sequence[CheckTask]) -> list[Sequence[CheckTask]]:
        """Group checks that share a query into batches with identical input schemas."""
        if len(checks) == 1:
            return [checks]
        snapshots_by_check = {
            check: self._snapshots_of(check).values() for check in checks
        }
        scans = self._source.scans(
            {
                snapshot
                for snapshots in snapshots_by_check.values()
                for snapshot in snapshots
            }
        )
        schemas = {
            snapshot: get_column_types(scan.rows)
            for scan in scans
            for snapshot in scan.snapshots
        }
        checks_by_schema = defaultdict(list)
        for check, snapshots in snapshots_by_check.items():
            input_schemas = (
                tuple(self._visible(check, snapshot, schemas[snapshot]).items())
                for snapshot in snapshots
            )
            checks_by_schema[*input_schemas].append(check)
        return list(checks_by_schema.values())

    def _read(self, check: CheckTask, snapshots: set[Snapshot]) -> DataFrame:
        dfs = []
        for scan_snapshots, scan_df in self._source.scans(snapshots):
            visible_columns = self._visible(
                check, min(scan_snapshots), get_column_types(scan_df)
            )
            table_df = scan_df.filter(
                is_in_sql("table_name", [min(scan_snapshots).table_name])
            )
            dfs.append(
                table_df.selectExpr(*map(quote_name, visible_columns), *SNAPSHOT_KEY)
            )
        return union_by_name(dfs)

    def _read_listed(self, check: CheckTask, requested: Snapshot) -> DataFrame:
        if (snapshot := self._spelled(requested)) not in self._listed:
            raise MissingSnapshotError(f"there is no table {snapshot}")
        return self._read(check, {snapshot}).drop(*SNAPSHOT_KEY)

    def _answer(self, checks: Sequence[CheckTask]) -> DataFrame:
        first_check = checks[0]
        definition = self._definition(checks[0])
        if len(checks) == 1:
            target_literals = quote_text(first_check.db_name), quote_text(
                first_check.schema_name
            )
            result_df = definition(self._pair(first_check)).selectExpr(
                *target_literals, "*"
            )
        else:
            check_inputs = list(map(self._snapshots_of, checks))
            input_dfs = {
                input_ref: self._read(
                    first_check, {inputs[input_ref] for inputs in check_inputs}
                )
                for input_ref in check_inputs[0]
            }
            targets_df = create_local_df(
                self._spark, checks, string_schema(CheckTask._fields)
            )
            result_df = definition.for_targets(targets_df, input_dfs)
        return checkpoint(normalize_check_result(result_df, first_check.check_name))

    @staticmethod
    def _split(
        checks: Sequence[CheckTask], failure: Exception
    ) -> list[Sequence[CheckTask]]:
        """Split a failed batch for retry.

        An analysis error would recur in each half of the batch, so those checks run individually.
        """
        if isinstance(failure, AnalysisException):
            return [[check] for check in checks]
        return _split_by_failed_database(checks, failure)
