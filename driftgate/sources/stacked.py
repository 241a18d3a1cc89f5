"""A source backed by Parquet tables that each combine rows from all targets and releases."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from driftgate.columns import RELEASE_KEY, SNAPSHOT_KEY, Snapshot
from driftgate.failures import describe_root_cause, run_with_failure_isolation
from driftgate.functions.text import is_in_sql, quote_text
from driftgate.operators.catalog import CATALOG_SCHEMA, list_release_logs
from driftgate.operators.frames import create_local_df
from driftgate.operators.registry import REGISTRY_SCHEMA
from driftgate.operators.releases import LOG_SCHEMA
from driftgate.profiles import EVENT_TABLES
from driftgate.session import run_concurrently
from driftgate.sources.base import Scan, Source
from driftgate.sources.files import FileSystem

_SHARED_TABLE = "reference_rows"
_LOG_TABLE = "cohort_metadata"


class _Partition(NamedTuple):
    """A partition directory, a sample file in it, and the snapshot key values from its path."""

    folder: str
    file: str
    values: dict[str, str]


class StackedSource(Source):
    """Tables at ``<folder>/<name>.parquet`` with ``db_name``, ``schema_name``, ``suffix`` columns.

    ``cohort_metadata`` contains the release logs, ``table_catalog`` the catalog and ``qa_targets``
    the registry. Each event table has a dedicated physical table. Other delivered tables may have
    one too; otherwise they are read from ``reference_rows``, filtered by ``table_name``.

    Requests for specific snapshots become filters on the three release key columns. Partitioning
    by these columns avoids reading files from other releases, preserves each snapshot's schema,
    and limits the impact of a corrupt file to its own snapshot or log.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._partitioned: dict[str, list[_Partition]] = {}

    def table(self, name: str) -> DataFrame:
        """Read an entire physical table."""
        return self._open(name, [self._path(name)])

    def registry(self) -> DataFrame:
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self._path("qa_targets"))

    def registry_lines(self) -> DataFrame:
        return self.table("qa_targets")

    def release_log(self) -> DataFrame:
        if not (errors := self.log_faults()):
            return self._read_log([self._path(_LOG_TABLE)])
        partitions = self._partitions(_LOG_TABLE)
        return self._read_log(
            [p.folder for p in partitions if p.values["db_name"] not in errors]
        )

    def readable_logs(self) -> DataFrame:
        return list_release_logs(self.catalog()).filter(
            f"NOT {is_in_sql('db_name', self.log_faults())}"
        )

    def log_faults(self) -> dict[str, str]:
        return self._log_faults

    def catalog(self) -> DataFrame:
        return self._catalog

    def lists(self, snapshot: Snapshot) -> bool:
        literals = map(
            quote_text, (snapshot.db_name, snapshot.schema_name, snapshot.object_name)
        )
        predicate = f"(db_name, schema_name, object_name) = ({', '.join(literals)})"
        return not self.catalog().filter(predicate).isEmpty()

    def scans(self, snapshots: Collection[Snapshot]) -> list[Scan]:
        by_table = defaultdict(list)
        for snapshot in sorted(snapshots):
            by_table[self._holder(snapshot.table_name)].append(snapshot)
        table_scans = run_concurrently(
            self.spark, lambda item: self._scans_of(*item), by_table.items()
        )
        return [scan for scans in table_scans for scan in scans]

    def _parts(
        self, tables: Sequence[str], snapshots: Collection[Snapshot] | None
    ) -> list[DataFrame]:
        physical_tables = list(dict.fromkeys(map(self._holder, tables)))
        if snapshots is not None:
            scans = self.scans(
                [snapshot for snapshot in snapshots if snapshot.table_name in tables]
            )
            return [scan.rows for scan in scans] or list(
                map(self._columns_of, physical_tables)
            )

        def read_table(name: str) -> list[DataFrame]:
            groups = self._by_layout(self._partitions(name))
            folder_groups = [[p.folder for p in group] for group in groups] or [
                [self._path(name)]
            ]
            return [self._addressed(name, folders) for folders in folder_groups]

        table_dfs = run_concurrently(self.spark, read_table, physical_tables)
        return [
            df.filter(is_in_sql("table_name", tables))
            for dfs in table_dfs
            for df in dfs
        ]

    @cached_property
    def _catalog(self) -> DataFrame:
        return self.spark.read.schema(CATALOG_SCHEMA).parquet(
            self._path("table_catalog")
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)

    @cached_property
    def _file_names(self) -> set[str]:
        return set(self._files.names(self.folder))

    @cached_property
    def _log_faults(self) -> dict[str, str]:
        folders_by_db = defaultdict(list)
        for partition in self._partitions(_LOG_TABLE):
            folders_by_db[partition.values["db_name"]].append(partition.folder)

        def check_readable(databases: Sequence[str]) -> None:
            log_df = self._read_log(
                [folder for name in databases for folder in folders_by_db[name]]
            )
            log_df.write.save(format="noop", mode="append")

        _, errors = run_with_failure_isolation(
            self.spark, [list(folders_by_db)], check_readable
        )
        return {db_name: describe_root_cause(exc) for db_name, exc in errors.items()}

    def _read_log(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], LOG_SCHEMA)
        return self.spark.read.load(
            folders, "parquet", LOG_SCHEMA, basePath=self._base(_LOG_TABLE)
        )

    def _scans_of(self, name: str, snapshots: list[Snapshot]) -> list[Scan]:
        def build_scan(scan_snapshots: list[Snapshot], df: DataFrame) -> Scan:
            predicates = (
                is_in_sql(c, (getattr(s, c) for s in scan_snapshots))
                for c in SNAPSHOT_KEY
            )
            return Scan(scan_snapshots, df.filter(" AND ".join(predicates)))

        if not (partitions := self._partitions(name)):
            return [build_scan(snapshots, self._addressed(name, [self._path(name)]))]
        by_partition = defaultdict(list)
        for snapshot in snapshots:
            by_partition[
                tuple(getattr(snapshot, c) for c in partitions[0].values)
            ].append(snapshot)
        scans = []
        for group in self._by_layout(
            [p for p in partitions if (*p.values.values(),) in by_partition]
        ):
            group_snapshots = sorted(
                {s for part in group for s in by_partition[*part.values.values()]}
            )
            scans.append(
                build_scan(
                    group_snapshots,
                    self._addressed(name, [part.folder for part in group]),
                )
            )
        # Empty snapshots have no partition directory, so use the widest schema among the scans.
        if empty_snapshots := set(snapshots).difference(
            *(scan.snapshots for scan in scans)
        ):
            dfs = [scan.rows for scan in scans] or [self._columns_of(name)]
            scans.append(
                Scan(empty_snapshots, max(dfs, key=lambda df: len(df.columns)).limit(0))
            )
        return scans

    def _columns_of(self, name: str) -> DataFrame:
        folders = [part.folder for part in self._partitions(name)[-1:]] or [
            self._path(name)
        ]
        return self._addressed(name, folders).limit(0)

    def _partitions(self, name: str) -> list[_Partition]:
        """List a table's partitions on snapshot key columns without reading any data files."""
        if name not in self._partitioned:
            partitions = {}
            if "=" in self._files.any_name(self._path(name)):
                listing_df = self.spark.read.schema("unread string").parquet(
                    self._path(name)
                )
                for file in sorted(map(unquote, listing_df.inputFiles())):
                    folder = file.rpartition("/")[0]
                    segments = folder.rpartition(f"/{name.lower()}.parquet/")[2].split(
                        "/"
                    )
                    pairs = (segment.partition("=") for segment in segments)
                    if values := {
                        key: unquote(text)
                        for key, _, text in pairs
                        if key in SNAPSHOT_KEY
                    }:
                        partitions.setdefault(folder, _Partition(folder, file, values))
            self._partitioned[name] = list(partitions.values())
        return self._partitioned[name]

    def _by_layout(self, partitions: list[_Partition]) -> list[list[_Partition]]:
        layouts = run_concurrently(
            self.spark, self._files.parquet_layout, [p.file for p in partitions]
        )
        partitions_by_layout = defaultdict(list)
        for layout, partition in zip(layouts, partitions, strict=True):
            partitions_by_layout[layout].append(partition)
        return list(partitions_by_layout.values())

    def _addressed(self, name: str, folders: Sequence[str]) -> DataFrame:
        df = self._open(name, folders)
        table_name_expr = f"{quote_text(name)} AS table_name"
        return df if name == _SHARED_TABLE else df.selectExpr("*", table_name_expr)

    def _open(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read with schema merging, since individual files may be missing columns."""
        if (*folders,) not in self._opened:
            options = {"mergeSchema": "true", "basePath": self._base(name)}
            df = self.spark.read.load(folders, "parquet", **options)
            if any(
                dtype != "string"
                for column, dtype in df.dtypes
                if column in RELEASE_KEY
            ):
                # Spark infers partition values like suffix=007 as numeric; re-read as strings.
                string_fields = {
                    column: StructField(column, StringType()) for column in RELEASE_KEY
                }
                schema = StructType(
                    [string_fields.get(field.name, field) for field in df.schema]
                )
                df = self.spark.read.load(folders, "parquet", schema, **options)
            self._opened[*folders] = df
        return self._opened[*folders]

    def _base(self, name: str) -> str:
        """Return the ``basePath`` to use for partition discovery."""
        return (
            self._path(name) if self._files.is_folder(self._path(name)) else self.folder
        )

    def _holder(self, table_name: str) -> str:
        """Return the name of the physical table that stores a delivered table's rows."""
        is_event_table = any(table.name == table_name for table in EVENT_TABLES)
        has_dedicated_table = (
            is_event_table or f"{table_name.lower()}.parquet" in self._file_names
        )
        return table_name if has_dedicated_table else _SHARED_TABLE

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name.lower()}.parquet"
