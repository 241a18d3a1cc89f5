"""Snapshot storage with one directory per snapshot and lookup by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import RELEASE_KEY, SNAPSHOT_KEY, TARGET_KEY, Snapshot
from driftgate.failures import MissingSnapshotError
from driftgate.functions.text import quote_text
from driftgate.operators.catalog import list_catalog_snapshots
from driftgate.operators.frames import (
    aggregate,
    create_local_df,
    union_by_name,
    string_schema,
    add_missing_columns,
)
from driftgate.profiles import Table
from driftgate.session import run_concurrently
from driftgate.sources.base import Source
from driftgate.sources.frames import with_literal_columns
from driftgate.sources.stored import StoredTable

_LISTING_SCHEMA = string_schema(SNAPSHOT_KEY)


class SnapshotStore:
    """Stores snapshots of ``tables`` under ``folder``, with a listing that also tracks empty ones.

    Each release normally arrives in separate files and is written without a shuffle. Set
    ``compact`` if input files mix releases; otherwise every task writes one file per snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table],
        compact: bool = False,
    ) -> None:
        self.spark = spark
        self._specs = list(tables)
        self._listing = StoredTable(spark, f"{folder}/listing", schema=_LISTING_SCHEMA)
        self._tables = {
            name: StoredTable(
                spark, f"{folder}/tables/{name}", RELEASE_KEY, compact=compact
            )
            for name in (table.name for table in tables)
        }

    def load(self, source: Source) -> None:
        """Overwrite the store with all snapshots from ``source``."""

        def copy_table(name: str) -> None:
            self._tables[name].overwrite(source.read([name]))

        run_concurrently(self.spark, copy_table, self._tables)
        snapshots_df = list_catalog_snapshots(source.catalog(), self._specs)
        self._listing.overwrite(snapshots_df.selectExpr(*SNAPSHOT_KEY))

    def write(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Add or replace one snapshot, which may be empty, without affecting the others."""
        keyed_df = with_literal_columns(df, snapshot._asdict())
        self._tables[snapshot.table_name].replace(keyed_df, [snapshot.release])
        entry_df = create_local_df(self.spark, [snapshot], _LISTING_SCHEMA)
        self._listing.replace_keys(entry_df, entry_df)

    def read(self, db_name: str, schema_name: str, object_name: str) -> DataFrame:
        """Read a target's '<TABLE>_<suffix>' snapshot, scanning only that snapshot's files."""
        for name, table in self._tables.items():
            snapshot = Snapshot(
                db_name, schema_name, name, object_name.removeprefix(f"{name}_")
            )
            if snapshot.object_name == object_name and self._holds(snapshot):
                return table.read([snapshot.release]).drop("table_name")
        raise MissingSnapshotError(f"{db_name}.{schema_name}.{object_name}")

    def inventory(self) -> DataFrame:
        """Summarize the stored data for each snapshot that has rows or is ``listed``."""
        metric_types = {"paid_cents": "bigint", "loaded_at": "timestamp"}

        def read_metrics(table: StoredTable) -> DataFrame:
            return add_missing_columns(table.read(), metric_types).selectExpr(
                *SNAPSHOT_KEY, *metric_types
            )

        tables = [table for table in self._tables.values() if table.exists()]
        listing_df = add_missing_columns(self._listing.read(), metric_types).selectExpr(
            "*", "1 AS entry"
        )
        stats_df = aggregate(
            union_by_name(
                [*run_concurrently(self.spark, read_metrics, tables), listing_df]
            ),
            SNAPSHOT_KEY,
            "count(entry) > 0 AS listed",
            "count_if(entry IS NULL) AS row_count",
            "coalesce(sum(paid_cents), 0) AS paid_total",
            "max(loaded_at) AS last_loaded_at",
        )
        return stats_df.selectExpr(
            *TARGET_KEY,
            "concat(table_name, '_', suffix) AS object_name",
            f"* EXCEPT ({', '.join(SNAPSHOT_KEY)})",
        )

    def _holds(self, snapshot: Snapshot) -> bool:
        if snapshot.release in self._tables[snapshot.table_name].locations():
            return True
        predicates = (
            f"{name} = {quote_text(value)}"
            for name, value in snapshot._asdict().items()
        )
        return not self._listing.read().filter(" AND ".join(predicates)).isEmpty()
