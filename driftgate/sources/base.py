"""The source interface that jobs use to read stored releases."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import SNAPSHOT_KEY, Snapshot
from driftgate.failures import MissingColumnError, MissingSnapshotError
from driftgate.operators.frames import (
    MaterializedFrame,
    get_column_types,
    create_local_df,
    union_mixed_types,
    string_schema,
)


class Scan(NamedTuple):
    """A single scan of ``snapshots`` that share a schema.

    ``rows`` includes the four snapshot key columns and may contain rows from other snapshots.
    """

    snapshots: Collection[Snapshot]
    rows: DataFrame


class Source(ABC):
    """Base class for access to a registry, release logs, a table catalog and snapshot data."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def registry(self) -> DataFrame:
        """Return the registry, with at least the columns required for a run."""

    @abstractmethod
    def release_log(self) -> DataFrame:
        """Return the entries of all readable release logs, with their ``db_name``."""

    @abstractmethod
    def readable_logs(self) -> DataFrame:
        """Return the ``db_name`` of each database whose release log can be read."""

    @abstractmethod
    def log_faults(self) -> dict[str, str]:
        """Return the error for each failed release log read, keyed by database."""

    @abstractmethod
    def catalog(self) -> DataFrame:
        """Return one row per existing table, with its lowercase column names and creation time.

        If a table is known to be unreadable, an additional ``fault`` column holds the reason.
        """

    @abstractmethod
    def lists(self, snapshot: Snapshot) -> bool:
        """Return whether a snapshot exists, even if it is empty."""

    @abstractmethod
    def scans(self, snapshots: Collection[Snapshot]) -> list[Scan]:
        """Group existing ``snapshots`` into a few scans, preserving all values and types."""

    @abstractmethod
    def _parts(
        self, tables: Sequence[str], snapshots: Collection[Snapshot] | None
    ) -> list[DataFrame]:
        """Return the DataFrames ``read`` unions, each holding snapshots with the same columns."""

    def read(
        self,
        tables: Sequence[str],
        snapshots: Collection[Snapshot] | None = None,
        required_columns: Collection[str] = (),
    ) -> DataFrame:
        """Return the union of the snapshots of ``tables``, with the four snapshot key columns.

        ``snapshots`` is a pruning hint that lets the source skip all other snapshots. If it lists
        more than one, the result may still contain rows from others. A column missing from a
        snapshot is null-filled, or raises ``MissingColumnError`` if it is in ``required_columns``.
        """
        dfs = self._parts(tables, snapshots)
        for df in dfs if required_columns else ():
            if missing_columns := sorted(
                {name.lower() for name in required_columns}
                - get_column_types(df).keys()
            ):
                location = min(df.inputFiles(), default=tables[0])
                raise MissingColumnError(
                    f"{location} has no column {', '.join(missing_columns)}"
                )
        return self._stacked(dfs)

    def registry_lines(self) -> DataFrame:
        """Return the registry with all its columns."""
        return self.registry()

    def table(self, name: str) -> DataFrame:
        """Return all releases of one table, each row with its target and suffix."""
        return self.read([name]).drop("table_name")

    def catalog_for(self, targets_df: DataFrame) -> DataFrame:
        """Return a catalog covering at least the new and previous releases of ``targets_df``."""
        return self.catalog()

    def read_snapshot(self, snapshot: Snapshot) -> DataFrame:
        """Return a single snapshot as delivered, or raise ``MissingSnapshotError``."""
        if not self.lists(snapshot):
            raise MissingSnapshotError(f"there is no table {snapshot}")
        return self._stacked(scan.rows for scan in self.scans([snapshot])).drop(
            *SNAPSHOT_KEY
        )

    def _stacked(self, dfs: Iterable[DataFrame]) -> DataFrame:
        dfs = list(dfs) or [
            create_local_df(self.spark, [], string_schema(SNAPSHOT_KEY))
        ]
        return union_mixed_types(dfs, keep_digits=True)


def collect_snapshots(selection: MaterializedFrame) -> set[Snapshot]:
    """Collect the snapshots listed in a materialized DataFrame, for use with ``Source.read``."""
    return set(map(Snapshot.of, selection.records()))
