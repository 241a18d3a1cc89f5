"""Helpers for creating, unioning and materializing DataFrames."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, LongType, NumericType, StructType

from driftgate.functions.text import quote_name
from driftgate.session import checkpoint

# Spark config key and default for the maximum number of rows ``pin`` collects to the driver.
MAX_PINNED_ROWS_SETTING = "spark.driftgate.maxPinnedRows"
MAX_PINNED_ROWS = 50_000
MAX_PINNED_BYTES = 32 << 20


def string_schema(names: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples, such as settings, without needing Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return _from_arrow(
        spark, pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _from_arrow(
    spark: SparkSession, arrow_table: pa.Table, schema: StructType
) -> DataFrame:
    """Load a small Arrow table as one partition, so grouping, ranking and joins need no shuffle."""
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    # Each union reanalyzes its whole subplan, so a balanced tree is faster than a long chain.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_mixed_types(dfs: Iterable[DataFrame], keep_digits: bool = False) -> DataFrame:
    """Union DataFrames from external sources, casting columns with conflicting types to string.

    By default, Spark would reject the union or cast the strings to the other type. Columns that
    are numeric in every input stay numeric. With ``keep_digits``, a mix of long and floating-point
    types is cast to decimal so that the longs do not lose precision.
    """
    dfs = list(dfs)
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name.lower()].add(field.dataType)
    target_types = {}
    for name, types in types_by_column.items():
        if not all(isinstance(dtype, NumericType) for dtype in types):
            if len({dtype.simpleString() for dtype in types}) > 1:
                target_types[name] = "string"
        elif (
            keep_digits and LongType() in types and types & {DoubleType(), FloatType()}
        ):
            target_types[name] = "decimal(38,18)"

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicting = [name for name in df.columns if name.lower() in target_types]
        casts = {
            name: col(quote_name(name)).cast(target_types[name.lower()])
            for name in conflicting
        }
        return df.withColumns(casts) if casts else df

    return union_by_name(map(cast_conflicting_columns, dfs))


def aggregate(
    df: DataFrame, group_cols: Sequence[Column | str], *agg_exprs: str
) -> DataFrame:
    """Group ``df`` and apply SQL aggregate expressions, such as ``count(*) AS row_count``."""
    return df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Map each lowercase column name to its data type."""
    return {name.lower(): dtype for name, dtype in df.dtypes}


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns in ``types`` as typed nulls. Its keys must be lowercase."""
    existing = get_column_types(df)
    null_exprs = (
        f"CAST(NULL AS {types[name]}) AS {name}"
        for name in types
        if name not in existing
    )
    return df.selectExpr("*", *null_exprs)


def alias_by_type(prefix: str, typed_exprs: Iterable[tuple[str, str]]) -> list[str]:
    """Alias (SQL expression, type) pairs by data type and ordinal within that type.

    Tables whose key columns differ in name, number and type can then be unioned and grouped in a
    single shuffle, without casting or hashing any value.
    """
    type_counts: Counter[str] = Counter()
    aliased = []
    for expr, dtype in typed_exprs:
        type_counts[dtype] += 1
        aliased.append(
            f"{expr} AS {prefix}{re.sub(r'[^a-z0-9]', '_', dtype)}_{type_counts[dtype]}"
        )
    return aliased


def get_typed_aliases(df: DataFrame, prefix: str) -> list[str]:
    """List the columns of ``df`` that ``alias_by_type`` aliased with ``prefix``."""
    return [name for name in df.columns if name.startswith(prefix)]


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame that can be reused without recomputation.

    Attributes:
        frame: The DataFrame.
        local: Its rows as an Arrow table if small enough to collect to the driver, else None.
    """

    frame: DataFrame
    local: pa.Table | None

    def for_join(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return ``frame``, or a similarly sized ``derived_df``, with a broadcast hint if small."""
        df = self.frame if derived_df is None else derived_df
        return df if self.local is None else broadcast(df)

    def records(self) -> Iterator[dict[str, Any]]:
        """Iterate over the rows as dicts, for work that needs a separate query plan per row."""
        if self.local is None:
            return (
                row.asDict(recursive=True) for row in self.frame.toLocalIterator(True)
            )
        return iter(self.local.to_pylist())


def pin(df: DataFrame) -> MaterializedFrame:
    """Checkpoint a control table to shared storage, measuring its size in the same pass.

    The table is collected to the driver, and may then be broadcast, only if it is within the row
    and byte limits. The limits affect the join strategy, not the results.
    """
    spark = df.sparkSession
    observation = Observation()
    size_exprs = (
        "count(*) AS rows",
        "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS bytes",
    )
    checkpointed = checkpoint(df.observe(observation, *map(F.expr, size_exprs)))
    metrics = observation.get
    max_rows = int(spark.conf.get(MAX_PINNED_ROWS_SETTING, str(MAX_PINNED_ROWS)))
    if metrics["rows"] > max_rows or metrics["bytes"] > MAX_PINNED_BYTES:
        return MaterializedFrame(checkpointed, None)
    arrow_table = checkpointed.toArrow()
    return MaterializedFrame(_from_arrow(spark, arrow_table, df.schema), arrow_table)
