"""The detail report: failures and results of any schema, in one sparse table with provenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from driftgate.columns import TARGET_KEY
from driftgate.failures import NO_DEFINITION
from driftgate.functions.dates import timestamp_literal
from driftgate.functions.text import quote_name, quote_text
from driftgate.operators.assignment import CHECK_KEY
from driftgate.operators.skew import add_row_numbers

# Placeholder check name for a target that failed before any check could run.
NO_CHECK = "N/A"

_ROW_LABELS = ["test", "table_name", "version"]
_PROVENANCE_COLUMNS = [
    "tablename",
    "qa_table",
    "prev_table",
    "error",
    "cause",
    "checked_at",
]

# Report columns that check results must not overwrite.
RESERVED_COLUMNS = [*CHECK_KEY, *_PROVENANCE_COLUMNS, "row_no", "sql_file"]

_CSV_COMPATIBLE_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


def _cast_to_string_sql(name: str, data_type: DataType) -> str:
    if isinstance(data_type, _CSV_COMPATIBLE_TYPES):
        return name
    if isinstance(data_type, _NESTED_TYPES):
        return f"to_json({name}) AS {name}"
    return (
        f"{'hex' if isinstance(data_type, BinaryType) else 'string'}({name}) AS {name}"
    )


def normalize_check_result(df: DataFrame, check_name: str) -> DataFrame:
    """Convert a custom check's result, which starts with the two target columns, to report format.

    Column names are lowercased, and duplicate or reserved names get the prefix ``result_``. Types
    that CSV does not support become strings. ``row_no`` records row order for ``with_row_numbers``.
    """
    fields = df.schema.fields[len(TARGET_KEY) :]
    types: dict[str, DataType] = {}
    for field in fields:
        name = field.name.lower()
        while name in types or name in RESERVED_COLUMNS:
            name = f"result_{name}"
        types[name] = field.dataType
    return df.toDF(*TARGET_KEY, *types).selectExpr(
        *TARGET_KEY,
        f"{quote_text(check_name)} AS check_name",
        *(
            _cast_to_string_sql(quote_name(name), data_type)
            for name, data_type in types.items()
        ),
        "monotonically_increasing_id() + 1 AS row_no",
    )


def with_row_numbers(results_df: DataFrame) -> DataFrame:
    """Renumber ``row_no`` consecutively from 1 within each target and check."""
    numbered_df = add_row_numbers(results_df, CHECK_KEY, ["row_no"], name="_row_no")
    return numbered_df.drop("row_no").withColumnRenamed("_row_no", "row_no")


def unresolved_release_errors(gated_df: DataFrame) -> DataFrame:
    """Return one error row for each target whose release suffixes could not be resolved."""
    return gated_df.filter("outcome = 'ERROR_SUFFIX'").selectExpr(
        *TARGET_KEY,
        f"'{NO_CHECK}' AS check_name",
        "outcome AS error",
        "'the log gives the release or its baseline no suffix of letters and digits' AS cause",
    )


def with_provenance(
    results_df: DataFrame, gated_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Add the target, the table lists of both releases and the run timestamp to each row.

    If no check could be attempted, only the timestamp is populated.
    """
    was_attempted = f"coalesce(error NOT IN ('{NO_DEFINITION}', 'ERROR_SUFFIX'), true)"
    releases_df = gated_df.selectExpr(
        *TARGET_KEY, "review_table AS qa_table", "latest_table AS prev_table"
    )
    label_columns = [name for name in _ROW_LABELS if name in results_df.columns]
    value_columns = [
        name
        for name in results_df.columns
        if name not in (*CHECK_KEY, *label_columns, *_PROVENANCE_COLUMNS)
    ]
    return (
        results_df.join(releases_df, TARGET_KEY)
        .withColumn("checked_at", timestamp_literal(run_time))
        .selectExpr(
            *CHECK_KEY,
            *label_columns,
            f"if({was_attempted}, concat(db_name, '.', schema_name), NULL) AS tablename",
            f"if({was_attempted}, qa_table, '') AS qa_table",
            f"if({was_attempted}, prev_table, '') AS prev_table",
            "error",
            "cause",
            "checked_at",
            *map(quote_name, value_columns),
        )
    )
