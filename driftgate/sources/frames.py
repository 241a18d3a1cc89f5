"""Sources backed by one table or DataFrame per snapshot."""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftgate.columns import Snapshot
from driftgate.failures import SPARK_FAILURES, describe_root_cause
from driftgate.functions.text import quote_text
from driftgate.operators.catalog import CATALOG_SCHEMA
from driftgate.operators.frames import create_local_df, union_by_name
from driftgate.operators.registry import REGISTRY_SCHEMA
from driftgate.operators.releases import LOG_SCHEMA
from driftgate.session import run_concurrently
from driftgate.sources.base import Scan, Source


def with_literal_columns(df: DataFrame, literals: Mapping[str, str]) -> DataFrame:
    """Add string literal columns, such as a snapshot key, replacing any with the same names."""
    literal_exprs = (
        f"{quote_text(value)} AS {name}" for name, value in literals.items()
    )
    return df.drop(*literals).selectExpr("*", *literal_exprs)


class PerSnapshotSource(Source):
    """A source in which each snapshot has its own schema."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        self._inspected: dict[Snapshot, StructType | Exception] = {}

    @property
    @abstractmethod
    def addresses(self) -> list[Snapshot]:
        """The keys of all existing snapshots."""

    @abstractmethod
    def _schema_of(self, snapshot: Snapshot) -> StructType:
        """Return the schema of an existing snapshot without reading its rows."""

    @abstractmethod
    def _open_alike(
        self, snapshots: Sequence[Snapshot], schema: StructType
    ) -> DataFrame:
        """Read snapshots that share ``schema``, including their snapshot key columns."""

    def catalog(self) -> DataFrame:
        return self._listing(self.addresses)

    def lists(self, snapshot: Snapshot) -> bool:
        return snapshot in self.addresses

    def scans(self, snapshots: Collection[Snapshot]) -> list[Scan]:
        by_schema = defaultdict(list)
        for snapshot, schema in self._inspect(sorted(snapshots)).items():
            if isinstance(schema, Exception):
                raise schema
            by_schema[schema].append(snapshot)
        dfs = run_concurrently(
            self.spark, lambda s: self._open_alike(by_schema[s], s), by_schema
        )
        return list(map(Scan, by_schema.values(), dfs))

    def _parts(
        self, tables: Sequence[str], snapshots: Collection[Snapshot] | None
    ) -> list[DataFrame]:
        available = [key for key in self.addresses if key.table_name in tables]
        if selected := [
            key for key in available if snapshots is None or key in snapshots
        ]:
            return [scan.rows for scan in self.scans(selected)]
        one_per_table = {key.table_name: key for key in available}.values()
        return [scan.rows.limit(0) for scan in self.scans(one_per_table)]

    def _inspect(
        self, snapshots: Sequence[Snapshot]
    ) -> dict[Snapshot, StructType | Exception]:
        def try_get_schema(snapshot: Snapshot) -> StructType | Exception:
            try:
                return self._schema_of(snapshot)
            except SPARK_FAILURES as exc:
                return exc

        uncached = [key for key in snapshots if key not in self._inspected]
        self._inspected.update(
            zip(
                uncached,
                run_concurrently(self.spark, try_get_schema, uncached),
                strict=True,
            )
        )
        return {key: self._inspected[key] for key in snapshots}

    def _listing(self, snapshots: Iterable[Snapshot]) -> DataFrame:
        """Build a catalog of snapshots, with synthetic creation times that preserve input order."""
        rows = []
        for index, (key, schema) in enumerate(self._inspect(list(snapshots)).items()):
            error = (
                describe_root_cause(schema) if isinstance(schema, Exception) else None
            )
            columns = [] if error else [name.lower() for name in schema.names]
            created_at = datetime.fromtimestamp(index, UTC)
            rows.append(
                (
                    key.db_name,
                    key.schema_name,
                    key.object_name,
                    columns,
                    created_at,
                    error,
                )
            )
        return create_local_df(self.spark, rows, f"{CATALOG_SCHEMA}, fault string")


class FrameSource(PerSnapshotSource):
    """A source of caller-supplied DataFrames, oldest first, with no registry or release logs."""

    def __init__(
        self, spark: SparkSession, snapshots: Mapping[Snapshot, DataFrame]
    ) -> None:
        super().__init__(spark)
        self._given = dict(snapshots)

    @property
    def addresses(self) -> list[Snapshot]:
        return list(self._given)

    def registry(self) -> DataFrame:
        return create_local_df(self.spark, [], REGISTRY_SCHEMA)

    def release_log(self) -> DataFrame:
        return create_local_df(self.spark, [], LOG_SCHEMA)

    def readable_logs(self) -> DataFrame:
        return self.release_log().select("db_name")

    def log_faults(self) -> dict[str, str]:
        return {}

    def _schema_of(self, snapshot: Snapshot) -> StructType:
        return self._given[snapshot].schema

    def _open_alike(
        self, snapshots: Sequence[Snapshot], schema: StructType
    ) -> DataFrame:
        return union_by_name(
            with_literal_columns(self._given[key], key._asdict()) for key in snapshots
        )
