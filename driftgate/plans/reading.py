"""Read event tables for analysis: in full, by release under review, or as a release comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftgate.columns import SNAPSHOT_KEY, TARGET_KEY
from driftgate.failures import MissingColumnError
from driftgate.functions.keys import SNAPSHOT_ID, with_snapshot_id
from driftgate.functions.text import quote_text
from driftgate.operators.catalog import list_catalog_snapshots
from driftgate.operators.comparison import Comparison, unpivot_snapshot_pairs
from driftgate.operators.events import ExtraColumns, normalize_events
from driftgate.operators.frames import (
    MaterializedFrame,
    get_column_types,
    pin,
    union_by_name,
)
from driftgate.operators.gate import get_comparable_tables, get_running_targets
from driftgate.profiles import Table
from driftgate.session import run_concurrently
from driftgate.sources.base import Source, collect_snapshots


def read_tables(source: Source, tables: Sequence[Table]) -> dict[str, DataFrame]:
    """Return one DataFrame of all snapshots per table, listing the tables' files concurrently."""
    names = [table.name for table in tables]
    dfs = run_concurrently(source.spark, lambda name: source.read([name]), names)
    return dict(zip(names, dfs, strict=True))


def read_selected(
    source: Source, table: Table, selection: MaterializedFrame
) -> DataFrame:
    """Read only the snapshots of ``table`` listed in ``selection``."""
    df = source.read([table.name], collect_snapshots(selection))
    return filter_selected_snapshots(df, selection)


def filter_selected_snapshots(df: DataFrame, selection: MaterializedFrame) -> DataFrame:
    """Filter ``df`` to the snapshots in ``selection``, which must have unique snapshot keys."""
    ids_df = selection.for_join(
        with_snapshot_id(selection.frame).selectExpr(*SNAPSHOT_ID)
    )
    return with_snapshot_id(df).join(ids_df, SNAPSHOT_ID).drop(*SNAPSHOT_ID)


def read_events(
    source: Source,
    tables: Sequence[Table],
    pruning_hint: MaterializedFrame | None = None,
    extra_columns: ExtraColumns | None = None,
) -> DataFrame:
    """Normalize event tables to a common schema and union them.

    If ``pruning_hint`` is given, the source skips snapshots not listed in it where possible.
    Raises ``MissingColumnError`` if any snapshot is missing a key or patient column, which would
    make its records look like duplicates, or if a date column is missing from all snapshots.
    """
    snapshots = None if pruning_hint is None else collect_snapshots(pruning_hint)

    def read_table(table: Table) -> DataFrame:
        df = source.read([table.name], snapshots, table.key + table.entity)
        data_columns = get_column_types(df).keys() - SNAPSHOT_KEY
        if data_columns and (
            missing_columns := [
                name for name in table.dates if name.lower() not in data_columns
            ]
        ):
            raise MissingColumnError(
                f"table {table.name} has no column {', '.join(missing_columns)}"
            )
        return normalize_events(df, table, extra_columns)

    return union_by_name(run_concurrently(source.spark, read_table, tables))


def get_new_snapshots(
    gated_df: DataFrame, tables: Sequence[Table]
) -> MaterializedFrame:
    """Return snapshot keys for ``tables`` in the releases under review, cataloged or not."""
    names_sql = ", ".join(quote_text(table.name) for table in tables)
    return pin(
        get_running_targets(gated_df).selectExpr(
            *TARGET_KEY,
            f"explode(array({names_sql})) AS table_name",
            "new_suffix AS suffix",
        )
    )


def get_comparable_snapshots(
    source: Source, gated_df: DataFrame, tables: Sequence[Table]
) -> MaterializedFrame:
    """Return both snapshot keys for each table cataloged in both releases of a running target."""
    return unpivot_snapshot_pairs(
        get_comparable_tables(
            gated_df, list_catalog_snapshots(source.catalog(), tables)
        )
    )


def compare_releases(
    source: Source,
    gated_df: DataFrame,
    tables: Sequence[Table],
    extra_columns: ExtraColumns | None = None,
) -> Comparison:
    """Pair each running target's release under review with its baseline."""
    snapshots = get_comparable_snapshots(source, gated_df, tables)
    return Comparison.of(
        snapshots, read_events(source, tables, snapshots, extra_columns)
    )
