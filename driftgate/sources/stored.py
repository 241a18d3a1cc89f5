"""Result tables with atomic updates.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job
loses the table and a job cannot overwrite a table it reads from. Instead, each write here goes to
a new directory, and a small commit file, written last, lists the directories in the table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftgate.functions.text import quote_name
from driftgate.operators.frames import (
    get_column_types,
    create_local_df,
    union_by_name,
    union_mixed_types,
)
from driftgate.sources.files import FileSystem

Partition = tuple[str, ...]

# Lossless, spreadsheet-compatible CSV: null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0null\0"}

_PARTITION_LABEL = "part"
_PARTITION_SEPARATOR = "@"
_VERSION_PATTERN = re.compile(r"v\d{8}")

# Retain superseded data for this many commits so in-flight readers can finish.
KEPT_COMMITS = 20
MERGED_APPENDS = 8


@dataclass(frozen=True)
class _Commit:
    number: int
    folders: list[str]
    schemas: dict[str, list[str]]  # schema JSON -> write IDs, newest schema first
    batch_id: int | None


def _parse_partition(folder: str) -> Partition:
    _, sep, encoded = folder.partition("=")
    return (
        tuple(map(unquote_plus, unquote(encoded).split(_PARTITION_SEPARATOR)))
        if sep
        else ()
    )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


class StoredTable:
    """A Parquet or CSV table stored at ``path``. Supports one writer at a time.

    Args:
        partition_by: Non-null columns that define the partitions to read and replace.
        schema: Schema of the empty DataFrame returned before the first write. If omitted,
            reading an unwritten table raises an error.
        compact: Rebalance before writing so each small partition becomes a single file.
        order_by: Columns to sort each file by. Missing columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        schema: StructType | str | None = None,
        compact: bool = False,
        order_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = list(partition_by)
        self._format = file_format
        self._schema = schema
        self._compact = compact
        self._order_by = order_by
        self._files = FileSystem(spark, path)
        self._head: _Commit | None = None
        self._last_used: dict[str, int] = (
            {}
        )  # path this instance wrote -> last commit using it

    def exists(self) -> bool:
        return self._newest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, so that replays can be skipped."""
        head = self._newest()
        return (
            head is not None and head.batch_id is not None and batch_id <= head.batch_id
        )

    def locations(self) -> dict[Partition, str]:
        """Map each partition to its most recently written directory, relative to ``path``."""
        return {_parse_partition(folder): folder for folder in self._folders()}

    def partitions_in(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows``."""
        partition_exprs = (f"string({quote_name(name)})" for name in self._partition_by)
        return {
            tuple(row) for row in rows.selectExpr(*partition_exprs).distinct().collect()
        }

    def superseded(self) -> list[str]:
        """List directories the table no longer references, for a retention policy to expire."""
        active_ids = set(map(_parse_write_id, self._folders()))
        write_ids = filter(_VERSION_PATTERN.fullmatch, self._files.names(self.path))
        return [
            f"{self.path}/{write_id}"
            for write_id in write_ids
            if write_id not in active_ids
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally scanning only ``partitions``."""
        head = self._newest()
        if head is None:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_local_df(self.spark, [], self._schema)
        folders = (
            f
            for f in head.folders
            if partitions is None or _parse_partition(f) in partitions
        )
        return self._read_folders(list(folders))

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows.schema, [], self._write(rows), batch_id)

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows``, periodically compacting them with recent appends via ``compact_fn``.

        Compaction is tiered, so both the directory count and the number of times a row is
        rewritten grow logarithmically with the number of appends.
        """
        head, folders = self._newest(), self._folders()
        number = head.number + 1 if head else 1
        num_to_merge = 0
        while number % MERGED_APPENDS == 0:
            number = number // MERGED_APPENDS
            num_to_merge = num_to_merge + MERGED_APPENDS - 1
        recent_ids = sorted(set(map(_parse_write_id, folders)), reverse=True)[
            :num_to_merge
        ]
        if recent_ids:
            recent_df = self._read_folders(
                [f for f in folders if _parse_write_id(f) in recent_ids]
            )
            rows = compact_fn(union_by_name([rows, recent_df]))
        kept = [
            folder for folder in folders if _parse_write_id(folder) not in recent_ids
        ]
        self._commit(rows.schema, kept, self._write(rows), batch_id)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        new_folders = self._write(rows)
        replaced = {*partitions, *map(_parse_partition, new_folders)}
        kept = [
            folder
            for folder in self._folders()
            if _parse_partition(folder) not in replaced
        ]
        self._commit(rows.schema, kept, new_folders, batch_id)

    def replace_keys(
        self, rows: DataFrame, keys: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete stored rows matching ``keys`` and insert ``rows``, rewriting the whole table."""
        if self.exists():
            rows = union_by_name(
                [rows, self.read().join(keys, keys.columns, "left_anti")]
            )
        self.overwrite(rows, batch_id)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schemas = self._newest().schemas
        return union_mixed_types(
            self._read(folders, set(schemas[schema]), schema) for schema in schemas
        )

    def _read(
        self, folders: list[str], write_ids: set[str], schema_json: str
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        paths = [
            f"{self.path}/{folder}"
            for folder in folders
            if _parse_write_id(folder) in write_ids
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        options = CSV_READ_OPTIONS if self._format == "csv" else {}
        return self.spark.read.load(paths, self._format, schema, **options)

    def _folders(self) -> list[str]:
        head = self._newest()
        return head.folders if head else []

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/v{number:08}.json"

    def _newest(self) -> _Commit | None:
        if self._head is None or self._files.exists(
            self._commit_path(self._head.number + 1)
        ):
            if commits := self._files.names(f"{self.path}/_commits"):
                commit_json = self._files.read_text(
                    f"{self.path}/_commits/{commits[-1]}"
                )
                self._head = _Commit(**json.loads(commit_json))
        return self._head

    def _write(self, rows: DataFrame) -> list[str]:
        head = self._newest()
        candidate_ids = (
            f"v{number:08}" for number in count(head.number + 1 if head else 1)
        )
        write_id = next(
            write_id
            for write_id in candidate_ids
            if not self._files.exists(f"{self.path}/{write_id}")
        )
        partition_cols = []
        if self._partition_by:
            # Partition by a derived column so each file keeps the originals and is self-contained.
            partition_col = _PARTITION_LABEL
            while partition_col in get_column_types(rows):
                partition_col += "_"
            values = ", ".join(
                f"url_encode(string({quote_name(c)}))" for c in self._partition_by
            )
            rows = rows.selectExpr(
                "*", f"concat_ws('{_PARTITION_SEPARATOR}', {values}) AS {partition_col}"
            )
            partition_cols.append(partition_col)
        if self._compact:
            rows = rows.hint("rebalance", *partition_cols)
        if sort_cols := [name for name in self._order_by if name in rows.columns]:
            rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
        options = CSV_OPTIONS if self._format == "csv" else {}
        rows.write.save(
            f"{self.path}/{write_id}",
            self._format,
            "errorifexists",
            partition_cols,
            **options,
        )
        self._last_used[f"{self.path}/{write_id}"] = 0
        if not partition_cols:
            return [write_id]
        return [
            f"{write_id}/{part}"
            for part in self._files.names(f"{self.path}/{write_id}")
        ]

    def _commit(
        self,
        schema: StructType,
        kept: list[str],
        new_folders: list[str],
        batch_id: int | None,
    ) -> None:
        head = self._newest() or _Commit(0, [], {}, None)
        schemas = {
            schema.toNullable().json(): sorted(set(map(_parse_write_id, new_folders)))
        }
        for schema_json, write_ids in head.schemas.items():
            if active_ids := sorted(
                set(write_ids).intersection(map(_parse_write_id, kept))
            ):
                schemas.setdefault(schema_json, []).extend(active_ids)
        batch_id = head.batch_id if batch_id is None else batch_id
        commit = _Commit(head.number + 1, kept + new_folders, schemas, batch_id)
        self._files.create_text(
            self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._head = commit
        self._clear_own_superseded(commit)

    def _clear_own_superseded(self, commit: _Commit) -> None:
        """Delete only this instance's expired writes, limiting storage for long-running streams."""
        active_paths = {
            f"{self.path}/{_parse_write_id(folder)}" for folder in commit.folders
        }
        for path, last_used in list(self._last_used.items()):
            if path in active_paths:
                self._last_used[path] = commit.number
            elif commit.number - last_used > KEPT_COMMITS:
                self._files.remove_own(path)
                del self._last_used[path]
