"""Exact metrics used by the checks, for a single table or a union of snapshots.

``group_cols`` are the columns that identify a snapshot. If empty, the metric covers the whole
DataFrame and returns one row, even for empty input. All metrics use partial aggregation before the
shuffle, so even a heavily skewed key is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from driftgate.functions.dates import business_date_sql
from driftgate.functions.numbers import safe_pct
from driftgate.functions.text import quote_name
from driftgate.operators.frames import aggregate, get_column_types


def has_entity_sql(entity_cols: Sequence[str]) -> str:
    """Return a SQL predicate for rows that have an entity: a non-null id or any composite key."""
    if len(entity_cols) == 1:
        return f"{quote_name(entity_cols[0])} IS NOT NULL"
    return "true" if entity_cols else "false"


def row_count(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows, including duplicates."""
    return aggregate(df, group_cols, "count(*) AS row_count")


def count_distinct_entities(
    df: DataFrame,
    entity_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    has_entity_col: str | None = None,
    max_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``row_count`` and ``patient_count``, the distinct count of ``entity_cols``.

    Args:
        has_entity_col: Boolean column marking rows that have an entity, for unions that mix single
            and composite keys. By default, null ids are not counted, but composite keys containing
            nulls are.
        max_cols: Extra max aggregations for the same scan, mapping output name to input column.
    """
    max_cols = max_cols or {}
    per_entity = aggregate(
        df,
        [*group_cols, *entity_cols, *([has_entity_col] if has_entity_col else [])],
        "count(*) AS _rows",
        *(f"max({quote_name(column)}) AS {name}" for name, column in max_cols.items()),
    )
    return aggregate(
        per_entity,
        group_cols,
        "coalesce(sum(_rows), 0) AS row_count",
        f"count_if({has_entity_col or has_entity_sql(entity_cols)}) AS patient_count",
        *(f"max({name}) AS {name}" for name in max_cols),
    )


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``dup_count``. Nulls are treated as equal."""
    return aggregate(df, key_cols, "count(*) AS dup_count").filter("dup_count > 1")


def count_duplicates(
    df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``total_rows``, ``duplicate_keys`` and ``duplicate_rows`` from a single scan.

    ``duplicate_rows`` includes every row of a duplicate key, so a key that occurs twice adds 2.
    """
    return aggregate(
        aggregate(df, [*group_cols, *key_cols], "count(*) AS _rows"),
        group_cols,
        "coalesce(sum(_rows), 0) AS total_rows",
        "count_if(_rows > 1) AS duplicate_keys",
        "coalesce(sum(_rows) FILTER (WHERE _rows > 1), 0) AS duplicate_rows",
    )


def with_duplicate_percentage(counts: DataFrame) -> DataFrame:
    """Add the percentage of rows that are duplicates; null for an empty snapshot."""
    return counts.withColumn(
        "duplicate_percentage", safe_pct("duplicate_rows", "total_rows")
    )


def duplicate_rate(
    df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the output of ``count_duplicates`` with ``duplicate_percentage`` added."""
    return with_duplicate_percentage(count_duplicates(df, key_cols, group_cols))


def date_range(
    df: DataFrame, date_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``min_date`` and ``max_date`` of each row's first non-null value in ``date_cols``."""
    day = expr(
        business_date_sql(
            date_cols, get_column_types(df.select(*map(quote_name, date_cols)))
        )
    )
    return df.groupBy(*group_cols).agg(
        F.min(day).alias("min_date"), F.max(day).alias("max_date")
    )
