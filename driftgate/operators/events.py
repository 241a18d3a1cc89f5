"""A common schema for all event tables, so that a single query plan can analyse them together."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from driftgate.columns import PLACEHOLDER_ID, PLACEHOLDER_TOKEN, SNAPSHOT_KEY
from driftgate.functions.dates import business_date_sql
from driftgate.functions.text import quote_name, quote_text
from driftgate.operators.frames import get_column_types, alias_by_type
from driftgate.operators.metrics import has_entity_sql
from driftgate.profiles import Table

ExtraColumns = Callable[[Table, Mapping[str, str]], list[str]]

SHARED_COLUMNS = {
    "patient_id": "bigint",
    "patient_token_1": "string",
    "patient_token_2": "string",
    "feed": "string",
    "provider_id": "bigint",
    "code": "string",
    "paid_cents": "bigint",
    "loaded_at": "timestamp",
}

# Event predicates. Complete: none of the table's patient columns is null.
# Identified: none of them is null or a placeholder.
PATIENT_COMPLETE = "(patient_id IS NOT NULL OR (patient_token_1 IS NOT NULL AND patient_token_2 IS NOT NULL))"
PATIENT_IDENTIFIED = (
    f"(patient_id != {PLACEHOLDER_ID} OR "
    f"(patient_token_1 != '{PLACEHOLDER_TOKEN}' AND patient_token_2 != '{PLACEHOLDER_TOKEN}'))"
)

CONTENT_PREFIX = "content_"
_DIGEST_LENGTH = 64


def normalize_events(
    df: DataFrame, table: Table, extra_columns: ExtraColumns | None = None
) -> DataFrame:
    """Project the unioned snapshots of ``table`` onto the common event schema.

    Missing columns are filled with null. ``event_id``, ``business_date``, ``has_patient``,
    ``id_kind`` and ``is_keyed`` are derived from the table definition.
    """
    types = get_column_types(df)

    def column_or_null_sql(name: str | None, data_type: str) -> str:
        return (
            quote_name(name)
            if name and name.lower() in types
            else f"CAST(NULL AS {data_type})"
        )

    return df.selectExpr(
        *SNAPSHOT_KEY,
        f"{column_or_null_sql(table.event_id, 'bigint')} AS event_id",
        *(
            f"{column_or_null_sql(name, data_type)} AS {name}"
            for name, data_type in SHARED_COLUMNS.items()
        ),
        f"{business_date_sql(table.dates, types)} AS business_date",
        f"{has_entity_sql([name for name in table.entity if name in types])} AS has_patient",
        f"'{'tokens' if len(table.entity) > 1 else 'patient_id'}' AS id_kind",
        f"{bool(table.key)} AS is_keyed",
        *(extra_columns(table, types) if extra_columns else ()),
    )


def own_columns(table: Table, types: Mapping[str, str]) -> list[str]:
    """Return the columns outside the common schema, so that full rows are preserved."""
    return [
        quote_name(name)
        for name in types
        if name not in (*SNAPSHOT_KEY, *SHARED_COLUMNS)
    ]


def content_columns(table: Table, types: Mapping[str, str]) -> list[str]:
    """Return expressions for comparing record content, excluding the key and load time.

    Long strings are replaced by their SHA-256 digest, which bounds the size of a shuffled row.
    """
    content_names = [
        name for name in types if name not in (*SNAPSHOT_KEY, *table.key, "loaded_at")
    ]
    return alias_by_type(
        CONTENT_PREFIX,
        (
            (_comparable_value_sql(name, types[name]), types[name])
            for name in content_names
        ),
    )


def named_cells(table: Table, types: Mapping[str, str]) -> list[str]:
    """Build ``cells``, an array of (name, string value) for all columns except IDs and load time."""
    excluded_columns = (
        *SNAPSHOT_KEY,
        *table.key,
        *table.entity,
        table.event_id,
        "loaded_at",
    )
    cells_sql = ", ".join(
        f"struct({quote_text(name)}, string({_comparable_value_sql(name, data_type)}))"
        for name, data_type in types.items()
        if name not in excluded_columns
    )
    return [
        f"CAST(array({cells_sql}) AS array<struct<name: string, value: string>>) AS cells"
    ]


def _comparable_value_sql(name: str, data_type: str) -> str:
    column = quote_name(name)
    if data_type != "string":
        return column
    return (
        f"if(octet_length({column}) < {_DIGEST_LENGTH}, {column}, sha2({column}, 256))"
    )
