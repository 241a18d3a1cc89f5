"""Sources that store each snapshot as a separate table, ``<db>.<schema>.<TABLE>_<suffix>``."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, substring_index
from pyspark.sql.types import StructType

from driftgate.columns import TARGET_KEY, Snapshot
from driftgate.failures import (
    SPARK_FAILURES,
    describe_root_cause,
    run_with_failure_isolation,
)
from driftgate.functions.manifests import first_suffix, table_suffix
from driftgate.functions.text import quote_name
from driftgate.operators.catalog import LOG_OBJECT_NAME, LOG_SCHEMA_NAME
from driftgate.operators.frames import create_local_df, union_by_name, string_schema
from driftgate.operators.releases import LOG_SCHEMA
from driftgate.session import checkpoint, run_concurrently
from driftgate.sources.files import FileSystem
from driftgate.sources.frames import PerSnapshotSource, with_literal_columns

logger = logging.getLogger(__name__)

# A fully qualified table name: (database, schema, table).
TableName = tuple[str, str, str]


def _snapshot_table_name(snapshot: Snapshot) -> TableName:
    return snapshot.db_name, snapshot.schema_name, snapshot.object_name


def _log_table_name(db_name: str) -> TableName:
    return db_name, LOG_SCHEMA_NAME, LOG_OBJECT_NAME


class NamedTableSource(PerSnapshotSource):
    """Base source that looks up tables by name so all registry targets can be checked together.

    Each database stores its release log in ``INTERNAL.COHORT_METADATA``. An unreadable log or
    snapshot fails only the targets and checks that depend on it. A review reads only the two
    releases being compared, regardless of how many are retained.
    """

    def __init__(self, spark: SparkSession, registry: DataFrame) -> None:
        super().__init__(spark)
        self._registry = registry
        self._targets = sorted(
            map(tuple, registry.select(*TARGET_KEY).distinct().toLocalIterator())
        )

    @abstractmethod
    def _object_names(self, db_name: str, schema_name: str) -> list[str]:
        """List the table names in a database schema."""

    @abstractmethod
    def _schema(self, name: TableName) -> StructType:
        """Return the schema of a table."""

    @abstractmethod
    def _open(
        self, labels: Mapping[TableName, Mapping[str, str]], schema: StructType
    ) -> DataFrame:
        """Read tables that share ``schema``, adding each table's labels as constant columns."""

    def registry(self) -> DataFrame:
        return self._registry

    def release_log(self) -> DataFrame:
        return union_by_name(
            [create_local_df(self.spark, [], LOG_SCHEMA), *self._logs[0]]
        )

    def readable_logs(self) -> DataFrame:
        readable = {
            (db_name,)
            for db_name, _ in self._targets
            if db_name not in self.log_faults()
        }
        return create_local_df(self.spark, sorted(readable), "db_name string")

    def log_faults(self) -> dict[str, str]:
        return self._logs[1]

    def catalog(self) -> DataFrame:
        """List all snapshots, using the release time from the log as ``created_at``."""
        release_times_df = (
            self.release_log()
            .groupBy("db_name", first_suffix("table_info").alias("suffix"))
            .agg(F.min("run_start_time").alias("released_at"))
        )
        return (
            self._listing(self.addresses)
            .withColumn("suffix", table_suffix("object_name"))
            .join(release_times_df, ["db_name", "suffix"], "left")
            .withColumn("created_at", coalesce("released_at", "created_at"))
            .drop("suffix", "released_at")
        )

    def catalog_for(self, targets: DataFrame) -> DataFrame:
        releases_df = targets.selectExpr(
            *TARGET_KEY, "explode(array(new_suffix, previous_suffix))"
        )
        release_keys = set(map(tuple, releases_df.toLocalIterator()))
        return self._listing(s for s in self.addresses if s.release in release_keys)

    @cached_property
    def addresses(self) -> list[Snapshot]:
        listings = run_concurrently(self.spark, self._try_listing, self._targets)
        return [snapshot for listing in listings for snapshot in listing]

    def _schema_of(self, snapshot: Snapshot) -> StructType:
        return self._schema(_snapshot_table_name(snapshot))

    def _open_alike(
        self, snapshots: Sequence[Snapshot], schema: StructType
    ) -> DataFrame:
        return self._open(
            {_snapshot_table_name(s): s._asdict() for s in snapshots}, schema
        )

    @cached_property
    def _logs(self) -> tuple[list[DataFrame], dict[str, str]]:
        """The readable logs, loaded once, and an error message per database whose log failed."""
        db_groups = [
            [db_name] for db_name in sorted({db_name for db_name, _ in self._targets})
        ]
        db_schemas, schema_errors = run_with_failure_isolation(
            self.spark,
            db_groups,
            lambda group: (*group, self._schema(_log_table_name(*group))),
        )
        schemas = dict(db_schemas)
        dbs_by_schema = defaultdict(list)
        for db_name, schema in schemas.items():
            dbs_by_schema[schema].append(db_name)

        def read_logs(databases: Sequence[str]) -> DataFrame:
            labels = {
                _log_table_name(db_name): {"db_name": db_name} for db_name in databases
            }
            log_df = self._open(labels, schemas[databases[0]]).selectExpr(
                "db_name",
                "string(cohort_id) AS cohort_id",
                "string(status) AS status",
                "string(table_info) AS table_info",
                "timestamp(run_start_time) AS run_start_time",
            )
            return checkpoint(log_df)

        log_dfs, read_errors = run_with_failure_isolation(
            self.spark, list(dbs_by_schema.values()), read_logs
        )
        return log_dfs, {
            db_name: describe_root_cause(exc)
            for db_name, exc in (schema_errors | read_errors).items()
        }

    def _try_listing(self, target: tuple[str, str]) -> list[Snapshot]:
        try:
            parts = [name.rpartition("_") for name in self._object_names(*target)]
        except SPARK_FAILURES as exc:
            logger.warning(
                "cannot list %s: %s", ".".join(target), describe_root_cause(exc)
            )
            return []
        return [
            Snapshot(*target, table, suffix)
            for table, _, suffix in parts
            if table and suffix
        ]


class FolderSource(NamedTableSource):
    """Tables stored under ``<root>/<db>/<schema>/<TABLE>_<suffix>`` in any Spark-readable format.

    Directories that share a schema are read in a single scan, regardless of the number of targets.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: DataFrame,
        root: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        super().__init__(spark, registry)
        self._root = root.rstrip("/")
        self._format = file_format
        self._options = options
        self._files = FileSystem(spark, root)
        self._schemas_by_layout: dict[str, StructType] = {}
        self._partitioned: set[TableName] = set()

    def _object_names(self, db_name: str, schema_name: str) -> list[str]:
        return self._files.names(f"{self._root}/{db_name}/{schema_name}")

    def _schema(self, name: TableName) -> StructType:
        folder = self._folder(name)
        entry = self._files.any_name(folder)
        if "=" in entry:
            self._partitioned.add(name)
        if self._format != "parquet" or not entry or name in self._partitioned:
            return self._load([name]).schema
        layout = self._files.parquet_layout(f"{folder}/{entry}")
        if layout not in self._schemas_by_layout:
            self._schemas_by_layout[layout] = self._load([name]).schema
        return self._schemas_by_layout[layout]

    def _open(
        self, labels: Mapping[TableName, Mapping[str, str]], schema: StructType
    ) -> DataFrame:
        # Spark's partition discovery does not work across multiple root paths.
        standalone = [
            name for name in labels if len(labels) == 1 or name in self._partitioned
        ]
        dfs = [
            with_literal_columns(self._load([name], schema), labels[name])
            for name in standalone
        ]
        if batched := sorted(labels.keys() - standalone):
            label_cols = list(labels[batched[0]])
            label_rows = [
                (self._files.uri(self._folder(n)), *labels[n].values()) for n in batched
            ]
            depth = label_rows[0][0].count("/") + 1
            folder_col = substring_index("_metadata.file_path", "/", depth)
            df = (
                self._load(batched, schema)
                .withColumn("_folder", folder_col)
                .drop(*label_cols)
            )
            # Safe to broadcast: the lookup has only one row per path in the scan.
            labels_df = broadcast(
                create_local_df(
                    self.spark, label_rows, string_schema(["_folder", *label_cols])
                )
            )
            dfs.append(df.join(labels_df, "_folder").drop("_folder"))
        return union_by_name(dfs)

    def _load(
        self, names: Sequence[TableName], schema: StructType | None = None
    ) -> DataFrame:
        folders = list(map(self._folder, names))
        return self.spark.read.load(folders, self._format, schema, **self._options)

    def _folder(self, name: TableName) -> str:
        return "/".join((self._root, *name))


class CatalogSource(NamedTableSource):
    """Tables in the session's catalogs, such as a metastore or a warehouse's JDBC catalog.

    ``namespace`` is a template for the location of a target's tables. The default treats each
    database as a catalog; use ``"{db}__{schema}"`` for a single-level metastore. Catalogs are
    case-insensitive, so object names are normalized to uppercase.
    """

    def __init__(
        self, spark: SparkSession, registry: DataFrame, namespace: str = "{db}.{schema}"
    ) -> None:
        super().__init__(spark, registry)
        self._levels = namespace.split(".")

    def _namespace(self, db_name: str, schema_name: str) -> str:
        levels = (
            level.format(db=db_name, schema=schema_name) for level in self._levels
        )
        return ".".join(map(quote_name, levels))

    def _object_names(self, db_name: str, schema_name: str) -> list[str]:
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {self._namespace(db_name, schema_name)}"
        )
        return [
            row.tableName.upper() for row in tables_df.collect() if not row.isTemporary
        ]

    def _schema(self, name: TableName) -> StructType:
        return self._table(*name).schema

    def _open(
        self, labels: Mapping[TableName, Mapping[str, str]], schema: StructType
    ) -> DataFrame:
        return union_by_name(
            with_literal_columns(self._table(*name), labels[name]) for name in labels
        )

    def _table(self, db_name: str, schema_name: str, object_name: str) -> DataFrame:
        namespace = self._namespace(db_name, schema_name)
        return self.spark.table(f"{namespace}.{quote_name(object_name)}")
