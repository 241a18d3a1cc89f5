"""User-defined checks, written as a function of two releases or as a SQL template."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import SNAPSHOT_KEY, Snapshot
from driftgate.functions.text import quote_name, quote_text
from driftgate.session import checkpoint

_SNAPSHOT_NAME_PATTERN = (
    r"{{DB}}\.{{SCHEMA}}\.(?P<table>\w+)_{{(?P<side>REVIEW|LATEST)_SUFFIX}}"
)
_SNAPSHOT_REF_PATTERN = re.compile(
    rf"((?i:IDENTIFIER)\s*\(\s*')?{_SNAPSHOT_NAME_PATTERN}(?(1)'\s*\))"
)
_PLACEHOLDER_PATTERN = re.compile(r"{{(DB|SCHEMA|REVIEW_SUFFIX|LATEST_SUFFIX)}}")
_QUOTED_PATTERN = r"""(?P<quoted>'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.)*"|`[^`]*`)"""
_COMMENT_PATTERN = r"--[^\n]*|/\*(?!\+).*?\*/"
_SELECT_STAR_PATTERN = re.compile(
    r"(?i)(?:SELECT|DISTINCT|ALL|[,.]|(?<!COUNT)\()\s*\*|\A\s*FROM\b"
)
_FINAL_ORDER_BY_PATTERN = re.compile(
    r"(?i)\bORDER\s+BY\b(?P<keys>(?:[^()]|\((?:[^()]++|\([^()]*+\))*+\))*?)"
    r"(?P<limit>\b(?:LIMIT|OFFSET)\s[^()]*)?\Z"
)
_ORDINAL_PATTERN = re.compile(
    r"(?i)(\([^()]*\))|(?:^|(?<=,))\s*(\d+)(?=\s*(?:,|$|ASC\b|DESC\b|NULLS\b))"
)

# Rewrites for warehouse SQL that Spark would reject or interpret differently.
_DIALECT_REWRITES = {
    r"::\s*VARCHAR\b(?!\s*\()": "::STRING",
    r"(?<![\w.])HASH\s*\(": "struct(",
    r"(?<!\*)/(?!\*)": " * 1.0 / ",
}

_VERSIONS = {"REVIEW": "new", "LATEST": "previous"}
_PLACEHOLDER_COLUMNS = {
    "DB": "_db",
    "SCHEMA": "_schema",
    "REVIEW_SUFFIX": "_new",
    "LATEST_SUFFIX": "_previous",
}

# A query input as (table, version), where version is 'new' or 'previous'.
Input = tuple[str, str]


@dataclass(frozen=True)
class ReleasePair:
    """A target's release under review and its baseline, as passed to a user-defined check."""

    spark: SparkSession
    db_name: str
    schema_name: str
    new_suffix: str
    previous_suffix: str
    read_snapshot: Callable[[Snapshot], DataFrame]

    def new(self, table: str) -> DataFrame:
        return self.read_snapshot(self.snapshot(table, "new"))

    def previous(self, table: str) -> DataFrame:
        return self.read_snapshot(self.snapshot(table, "previous"))

    def snapshot(self, table: str, version: str) -> Snapshot:
        """Return the snapshot identifier for a table's 'new' or 'previous' version."""
        suffix = self.new_suffix if version == "new" else self.previous_suffix
        return Snapshot(self.db_name, self.schema_name, table, suffix)


UserCheck = Callable[[ReleasePair], DataFrame]


def _parse_snapshot_ref(use: re.Match[str]) -> Input:
    return use["table"], _VERSIONS[use["side"]]


def _replace_unquoted(pattern: str, replacement: str, text: str) -> str:
    return re.sub(
        f"(?is){_QUOTED_PATTERN}|{pattern}",
        lambda match: match["quoted"] or replacement,
        text,
    )


def _bind_placeholders(literal: re.Match[str]) -> str:
    """Rewrite a string literal with placeholders as an expression over the target's columns."""
    quote = literal[0][0]
    concat_args = _PLACEHOLDER_PATTERN.sub(
        lambda use: f"{quote}, {_PLACEHOLDER_COLUMNS[use[1]]}, {quote}", literal[0]
    )
    return literal[0] if concat_args == literal[0] else f"concat({concat_args})"


@contextmanager
def _register_temp_views(
    frames: Mapping[Hashable, DataFrame],
) -> Iterator[dict[Hashable, str]]:
    """Register a unique temp view per DataFrame for query analysis, and drop the views on exit."""
    views: dict[Hashable, str] = {}
    try:
        for key, df in frames.items():
            views[key] = f"driftgate_{uuid.uuid4().hex}"
            df.createTempView(views[key])
        yield views
    finally:
        for key, view in views.items():
            frames[key].sparkSession.catalog.dropTempView(view)


@dataclass(frozen=True)
class SqlCheck:
    """A check defined by a single Spark SQL query against one target.

    The query refers to a new snapshot as ``{{DB}}.{{SCHEMA}}.<TABLE>_{{REVIEW_SUFFIX}}`` and to
    its baseline as ``{{DB}}.{{SCHEMA}}.<TABLE>_{{LATEST_SUFFIX}}``, either directly or inside
    ``IDENTIFIER('...')``. These references are bound to DataFrames, so the same template works with
    any source. In other string literals, the four placeholders are replaced with their values.

    Templates written for a SQL warehouse run unmodified. ``::VARCHAR`` becomes ``::STRING``.
    Integers are divided as decimals, so that exact halves round away from zero. ``HASH(a, b)``
    becomes a struct, since Spark's hash is 32-bit and ignores nulls: counting and grouping
    by it are exact, and arithmetic on it fails with a type mismatch.

    Attributes:
        file: The template's source file, shown in the detail report.
    """

    text: str
    file: str | None = field(default=None, compare=False)

    @cached_property
    def inputs(self) -> list[Input]:
        """The (table, version) pairs that the query reads."""
        return sorted(
            set(map(_parse_snapshot_ref, _SNAPSHOT_REF_PATTERN.finditer(self._query)))
        )

    def may_read(self, column: str) -> bool:
        """Return whether the query mentions ``column`` (lowercase) or may read all columns."""
        return self._words is None or self._words.issuperset(re.findall(r"\w+", column))

    def __call__(self, pair: ReleasePair) -> DataFrame:
        values = (pair.db_name, pair.schema_name, pair.new_suffix, pair.previous_suffix)
        bindings = dict(zip(_PLACEHOLDER_COLUMNS, values, strict=True))
        snapshots = {
            ref: pair.read_snapshot(pair.snapshot(*ref)) for ref in self.inputs
        }
        with _register_temp_views(snapshots) as views:
            query = self._reading(views.get)
            rendered_query = _PLACEHOLDER_PATTERN.sub(
                lambda use: quote_text(bindings[use[1]])[1:-1], query
            )
            return pair.spark.sql(rendered_query)

    def for_targets(
        self, targets: DataFrame, input_dfs: Mapping[Input, DataFrame]
    ) -> DataFrame:
        """Run the query for multiple targets; the first two result columns identify the target.

        The query runs as a lateral subquery over the targets, which Spark decorrelates into joins
        and aggregations by target. Each reference to a table in ``input_dfs`` is therefore a single
        scan for all targets. A trailing ``ORDER BY`` is applied to the final result, within each
        target. Spark rejects some queries in this form, such as those with a placeholder directly
        beside an aggregate.
        """

        def build_target_subquery(ref: Input) -> str:
            predicate = (
                f"db_name = _db AND schema_name = _schema AND suffix = _{ref[1]}"
            )
            return f"(SELECT * EXCEPT ({', '.join(SNAPSHOT_KEY)}) FROM {views[ref]} WHERE {predicate})"

        spark = targets.sparkSession
        bindings = targets.select(
            "db_name", "schema_name", "new_suffix", "previous_suffix"
        )
        with _register_temp_views(
            {None: bindings.toDF(*_PLACEHOLDER_COLUMNS.values()), **input_dfs}
        ) as views:
            query = re.sub(
                f"(?s){_QUOTED_PATTERN}",
                _bind_placeholders,
                self._reading(build_target_subquery),
            )
            if (order_by := _FINAL_ORDER_BY_PATTERN.search(query)) and not order_by[
                "limit"
            ]:
                query = query[: order_by.start()]
            result = spark.sql(
                f"SELECT _db, _schema, found.* FROM {views[None]}, LATERAL (\n{query}\n) AS found"
            )
        return _sort_target_rows(result, order_by["keys"]) if order_by else result

    @cached_property
    def _query(self) -> str:
        text = _replace_unquoted(_COMMENT_PATTERN, " ", self.text)
        for pattern, replacement in _DIALECT_REWRITES.items():
            text = _replace_unquoted(pattern, replacement, text)
        return text.strip().removesuffix(";")

    @cached_property
    def _words(self) -> set[str] | None:
        if _SELECT_STAR_PATTERN.search(self._query) or re.search(
            r"(?i)\bNATURAL\b", self._query
        ):
            return None
        return set(re.findall(r"\w+", self._query.lower()))

    def _reading(self, resolve_relation: Callable[[Input], str]) -> str:
        return _SNAPSHOT_REF_PATTERN.sub(
            lambda use: resolve_relation(_parse_snapshot_ref(use)), self._query
        )


def _sort_target_rows(rows: DataFrame, sort_keys: str) -> DataFrame:
    """Sort each target's rows, checkpointing first so the sort's sampling won't recompute them."""

    def resolve_ordinal(match: re.Match[str]) -> str:
        return match[1] or quote_name(rows.columns[int(match[2]) + 1])

    def sort(df: DataFrame) -> DataFrame:
        with _register_temp_views({None: df}) as views:
            order_by = (
                f"_db, _schema, {_ORDINAL_PATTERN.sub(resolve_ordinal, sort_keys)}"
            )
            return df.sparkSession.sql(
                f"SELECT * FROM {views[None]} ORDER BY {order_by}"
            )

    # Fail fast on sort keys that are not result columns, before any Spark job runs.
    sort(rows)
    return sort(checkpoint(rows))
