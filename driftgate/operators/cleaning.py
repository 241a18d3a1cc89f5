"""Deduplication and validation that accept or quarantine rows, and merging of releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftgate.columns import (
    PLACEHOLDER_ID,
    PLACEHOLDER_TOKEN,
    RELEASE_KEY,
    SNAPSHOT_KEY,
    TARGET_KEY,
)
from driftgate.functions.dates import business_date_sql
from driftgate.functions.keys import key_hash
from driftgate.functions.text import quote_name
from driftgate.operators.frames import aggregate, get_column_types, pin, union_by_name
from driftgate.profiles import Table
from driftgate.session import get_shuffle_partitions

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Among rows with the same key, the one with the highest values in these columns is kept.
PRIORITY_COLUMNS = ("loaded_at", "paid_cents")

ROW_RULES = (
    "missing_id",
    "missing_patient",
    "missing_date",
    "future_date",
    "reversed_dates",
)

# (start, end) column pairs that define a date range.
DATE_RANGE_COLUMNS = (
    ("admit_date", "discharge_date"),
    ("claim_from_date", "claim_through_date"),
    ("service_from", "service_to"),
)

HOT_KEY_ROWS = 5_000
_MIN_SALT_BUCKETS = 1024


def _deterministic_sort_order(
    df: DataFrame, priority_columns: Sequence[str], exclude: Sequence[str]
) -> list[str]:
    """Return ``priority_columns``, then the rest as tie-breakers for deterministic task retries."""
    types = get_column_types(df)
    names = dict.fromkeys([*priority_columns, *types])
    return [quote_name(name) for name in names if name in types and name not in exclude]


def deduplicate(
    df: DataFrame, table: Table, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Set ``verdict`` to accept one row per snapshot and business key and quarantine the rest.

    On an accepted row, ``removed_rows`` counts the other rows with the same key. Rows are ranked by
    key in one shuffle. A count of key hashes first detects hot keys, which have more than
    ``hot_key_threshold`` rows. These are salted into enough buckets to use all tasks and ranked
    within each bucket; a second pass then ranks the buckets' top rows against each other.
    """
    sort_columns = _deterministic_sort_order(
        df, PRIORITY_COLUMNS, [*SNAPSHOT_KEY, *table.key]
    )
    # Sorting is fastest when the leading column has high cardinality.
    key = [*table.key, *RELEASE_KEY]
    hashed_df = df.withColumn("_hash", key_hash(key))
    hot_keys = pin(
        aggregate(hashed_df, ["_hash"], "count(*) AS _count").filter(
            f"_count > {int(hot_key_threshold)}"
        )
    )

    def rank_within_buckets(
        candidates_df: DataFrame, salt_sql: str, weight_sql: str
    ) -> DataFrame:
        order_sql = ", ".join(f"{name} DESC" for name in [*sort_columns, "_heat"])
        window_sql = f"PARTITION BY {', '.join(map(quote_name, key))}, _heat ORDER BY {order_sql}"
        unbounded_window_sql = (
            f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return candidates_df.withColumn("_heat", expr(salt_sql)).withColumns(
            {
                "_won": expr(f"row_number() OVER ({window_sql}) = 1"),
                "_rows": expr(f"sum({weight_sql}) OVER ({unbounded_window_sql})"),
            }
        )

    ranked_df = rank_within_buckets(
        hashed_df.join(hot_keys.for_join(), "_hash", "left_anti"), "bigint(NULL)", "1"
    )
    if not hot_keys.frame.isEmpty():
        num_buckets = max(
            _MIN_SALT_BUCKETS, 4 * get_shuffle_partitions(df.sparkSession)
        )
        # The input partition ID spreads exact duplicates and is stable across task retries.
        salt_inputs = ", ".join(
            ["spark_partition_id()", *sort_columns[: len(PRIORITY_COLUMNS)]]
        )
        salted_df = hashed_df.selectExpr(
            "*", f"pmod(xxhash64({salt_inputs}), {num_buckets}) AS _heat"
        )
        first_pass_df = rank_within_buckets(
            salted_df.join(hot_keys.for_join(), "_hash", "left_semi"), "_heat", "1"
        )
        ranked_df = union_by_name(
            [
                ranked_df,
                rank_within_buckets(first_pass_df, "if(_won, NULL, _heat)", "_rows"),
            ]
        )
    is_accepted = "_won AND _heat IS NULL"
    return ranked_df.selectExpr(
        *map(quote_name, df.columns),
        f"if({is_accepted}, _rows - 1, NULL) AS removed_rows",
        f"if({is_accepted}, '{ACCEPTED}', '{QUARANTINED}') AS verdict",
    )


def validate(df: DataFrame, table: Table) -> DataFrame:
    """Add ``reasons``, the ``ROW_RULES`` that each row violates, and the resulting ``verdict``."""
    types = get_column_types(df)
    date_sql = business_date_sql(table.dates, types)

    def is_missing_sql(name: str) -> str:
        placeholder = (
            f"'{PLACEHOLDER_TOKEN}'" if types[name] == "string" else PLACEHOLDER_ID
        )
        return f"coalesce({quote_name(name)} = {placeholder}, true)"

    reversed_date_conditions = [
        f"{end} < {start}"
        for start, end in DATE_RANGE_COLUMNS
        if start in types and end in types
    ]
    violation_conditions = {
        "missing_id": table.event_id and f"{quote_name(table.event_id)} IS NULL",
        "missing_patient": " AND ".join(map(is_missing_sql, table.entity)),
        "missing_date": table.dates and f"{date_sql} IS NULL",
        "future_date": f"{date_sql} > {business_date_sql(['loaded_at'], types)}",
        "reversed_dates": " OR ".join(reversed_date_conditions),
    }
    reasons_sql = ", ".join(
        f"if({violation_conditions[rule]}, array('{rule}'), array())"
        for rule in ROW_RULES
        if violation_conditions[rule]
    )
    return df.selectExpr("*", f"concat({reasons_sql}) AS reasons").selectExpr(
        "*", f"if(array_size(reasons) = 0, '{ACCEPTED}', '{QUARANTINED}') AS verdict"
    )


def validation_summary(validated_df: DataFrame) -> DataFrame:
    """Count total rows, violations per rule and valid rows for each snapshot."""
    return aggregate(
        validated_df,
        SNAPSHOT_KEY,
        "count(*) AS total_rows",
        *(
            f"count_if(array_contains(reasons, '{rule}')) AS {rule}"
            for rule in ROW_RULES
        ),
        "count_if(array_size(reasons) = 0) AS valid_rows",
    )


def merge_release(
    current_df: DataFrame | None,
    release_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Upsert one release of each target into its current rows, leaving one row per key.

    ``state`` is 'inserted', 'updated' if any of ``compare_columns`` differs, 'unchanged', or
    'deleted' for a row missing from the release (a soft delete). Without ``current_df``, the
    release is the initial load and every row is 'unchanged'. The merge is idempotent. Duplicate
    keys in the release are resolved by the highest ``PRIORITY_COLUMNS``, then ``compare_columns``.

    Deduplication and merging share one aggregation, so each row is shuffled at most once.
    """
    merge_key = [*key, *TARGET_KEY]
    sort_columns = _deterministic_sort_order(
        release_df, [*PRIORITY_COLUMNS, *compare_columns], [*merge_key, "table_name"]
    )
    merge_key = list(map(quote_name, merge_key))
    values_sql = f"struct({', '.join(sort_columns)})"
    incoming_df = release_df.selectExpr(*merge_key, f"{values_sql} AS arrived")
    if current_df is None:
        deduplicated_df = aggregate(incoming_df, merge_key, "max(arrived) AS arrived")
        return deduplicated_df.selectExpr(
            *merge_key, "arrived.*", "'unchanged' AS state"
        )

    combined_df = aggregate(
        union_by_name(
            [
                incoming_df,
                current_df.selectExpr(*merge_key, f"{values_sql} AS held", "state"),
            ]
        ),
        merge_key,
        "max(arrived) AS arrived",
        "max(held) AS held",
        "max(state) AS state",
    )
    is_unchanged = " AND ".join(
        f"arrived.{name} <=> held.{name}" for name in map(quote_name, compare_columns)
    )
    state_sql = f"""CASE WHEN arrived IS NULL THEN 'deleted'
                     WHEN held IS NULL OR state = 'deleted' THEN 'inserted'
                     WHEN NOT ({is_unchanged}) THEN 'updated'
                     WHEN arrived.suffix = held.suffix THEN state
                     ELSE 'unchanged' END AS state"""
    merged_df = combined_df.selectExpr(
        *merge_key, "coalesce(arrived, held) AS newest", state_sql
    )
    return merged_df.selectExpr(*merge_key, "newest.*", "state")
