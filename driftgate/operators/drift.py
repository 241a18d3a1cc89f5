"""Root-cause analysis of volume drift between the new release and its baseline."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS, SERIES_KEY
from driftgate.functions.numbers import change_pct, safe_pct
from driftgate.operators.alerts import DEFAULT_THRESHOLD
from driftgate.operators.comparison import (
    PAIR_KEY,
    ROW_COUNTS_PER_SIDE,
    ROW_SUMS_PER_SIDE,
    Comparison,
)
from driftgate.operators.frames import aggregate
from driftgate.operators.skew import top_n_per_group

_SLICE_DIMENSIONS = ("feed", "code", "year")

# Patient rollup levels, indexed by how many of database, schema and table they group by.
_ROLLUP_LEVELS = ("all", "database", "target", "table")


def _count_rows_per_patient(comparison: Comparison) -> DataFrame:
    return aggregate(
        comparison.rows.filter("has_patient"),
        [*PAIR_KEY, *PATIENT_COLUMNS],
        *ROW_COUNTS_PER_SIDE,
    )


def patient_churn(comparison: Comparison) -> DataFrame:
    """Count each table's ``kept``, ``added`` and ``lost`` patients between the two snapshots."""
    counts_df = aggregate(
        _count_rows_per_patient(comparison),
        PAIR_KEY,
        "count_if(new_rows > 0 AND previous_rows > 0) AS kept",
        "count_if(previous_rows = 0) AS added",
        "count_if(new_rows = 0) AS lost",
    )
    lost_pct = safe_pct("lost", expr("kept + lost"))
    return comparison.for_every_pair(counts_df).withColumn("lost_pct", lost_pct)


def top_patient_movers(comparison: Comparison, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` patients per table by absolute change in row count."""
    changed_df = (
        _count_rows_per_patient(comparison)
        .selectExpr("*", "new_rows - previous_rows AS row_delta")
        .filter("row_delta != 0")
    )
    top_df = top_n_per_group(
        changed_df, PAIR_KEY, [F.abs("row_delta").desc(), *PATIENT_COLUMNS], top_n
    )
    return comparison.named(
        top_df.selectExpr(
            *PAIR_KEY,
            "position",
            *PATIENT_COLUMNS,
            "new_rows",
            "previous_rows",
            "row_delta",
        )
    )


def monthly_volume_drift(comparison: Comparison) -> DataFrame:
    """Count both snapshots' rows and patients by business month; undated rows have a null month."""
    with_month_df = comparison.rows.selectExpr(
        "*", "trunc(business_date, 'month') AS month"
    )
    monthly_df = aggregate(
        aggregate(
            with_month_df,
            [*PAIR_KEY, "month", "has_patient", *PATIENT_COLUMNS],
            *ROW_COUNTS_PER_SIDE,
        ),
        [*PAIR_KEY, "month"],
        *ROW_SUMS_PER_SIDE,
        "count_if(has_patient AND new_rows > 0) AS new_patients",
        "count_if(has_patient AND previous_rows > 0) AS previous_patients",
    )
    delta_pct = change_pct("new_rows", "previous_rows")
    return comparison.named(monthly_df.withColumn("row_delta_pct", delta_pct))


def feed_volume_drift(comparison: Comparison) -> DataFrame:
    """Compute each feed's contribution to its table's row count change and flag ``stale`` feeds."""
    feeds_df = aggregate(
        comparison.rows,
        [*PAIR_KEY, "feed"],
        *ROW_COUNTS_PER_SIDE,
        "max(business_date) FILTER (WHERE is_new) AS new_date",
        "max(business_date) FILTER (WHERE is_previous) AS previous_date",
    )
    total_previous_rows = expr("sum(previous_rows) OVER (PARTITION BY pair_id)")
    return comparison.named(
        feeds_df.select(
            *PAIR_KEY,
            "feed",
            "new_rows",
            "previous_rows",
            safe_pct(expr("new_rows - previous_rows"), total_previous_rows).alias(
                "contribution_pct"
            ),
            "new_date",
            "previous_date",
            expr("coalesce(new_date = previous_date, false) AS stale"),
        )
    )


def drift_slices(comparison: Comparison, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slices per table by absolute change in row count.

    A slice groups by one or two of feed, code and year. Rows are pre-aggregated by all three, so
    the grouping sets expand only the aggregated counts.
    """
    with_year_df = comparison.rows.selectExpr("*", "year(business_date) AS year")
    counts_df = aggregate(
        with_year_df, [*PAIR_KEY, *_SLICE_DIMENSIONS], *ROW_COUNTS_PER_SIDE
    )
    grouping_sets = [
        [*PAIR_KEY, *names]
        for size in (1, 2)
        for names in combinations(_SLICE_DIMENSIONS, size)
    ]
    dimension_names_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in _SLICE_DIMENSIONS
    )
    slices_df = (
        counts_df.groupingSets(grouping_sets, *PAIR_KEY, *_SLICE_DIMENSIONS)
        .agg(
            expr(f"concat_ws('+', {dimension_names_sql}) AS dimensions"),
            *map(expr, ROW_SUMS_PER_SIDE),
        )
        .filter("new_rows != previous_rows")
    )
    slice_key = ["dimensions", *_SLICE_DIMENSIONS]
    top_df = top_n_per_group(
        slices_df,
        PAIR_KEY,
        [expr("abs(new_rows - previous_rows)").desc(), *slice_key],
        top_n,
    )
    return comparison.named(
        top_df.selectExpr(
            *PAIR_KEY, "position", *slice_key, "new_rows", "previous_rows"
        )
    )


def undetected_breaches(
    comparison: Comparison, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report data quality issues that the alert rules miss, with their new and previous values.

    These are latest dates that regressed or became null, growth from zero rows, and row deltas and
    duplicates that stay within their threshold only because percentages are rounded to two decimals.
    """
    is_checked = "is_new AND is_keyed"
    key_columns = [
        expr(f"if({is_checked}, {name}, NULL) AS {name}") for name in BUSINESS_KEY
    ]
    per_key_df = aggregate(
        comparison.rows,
        [*PAIR_KEY, "is_new", "is_previous", "is_keyed", *key_columns],
        "count(*) AS copies",
        "max(business_date) AS day",
    )
    metrics_df = aggregate(
        per_key_df,
        PAIR_KEY,
        "sum(if(is_new, copies, 0)) AS new_rows",
        "sum(if(is_previous, copies, 0)) AS previous_rows",
        f"sum(if({is_checked} AND copies > 1, copies, 0)) AS repeated",
        "max(day) FILTER (WHERE is_new) AS new_date",
        "max(day) FILTER (WHERE is_previous) AS previous_date",
    )
    threshold_pct = Decimal(str(threshold))
    # The smallest change that still exceeds the threshold after rounding.
    min_alert_pct = (threshold_pct * 100 // 1 + Decimal("0.5")) / 100
    scaled_delta_sql = "100 * abs(new_rows - previous_rows)"
    date_columns = ("new_date", "previous_date")
    count_columns = ("new_rows", "previous_rows")
    rules = {
        "DATE_BACKWARDS": ("new_date < previous_date", *date_columns),
        "DATE_LOST": ("new_date IS NULL AND previous_date IS NOT NULL", *date_columns),
        "GROWTH_FROM_ZERO": ("previous_rows = 0", *count_columns),
        "ROUNDED_ROW_DELTA": (
            f"{scaled_delta_sql} > {threshold_pct:f} * previous_rows AND {scaled_delta_sql} < {min_alert_pct:f} * previous_rows",
            *count_columns,
        ),
        "ROUNDED_DUPLICATES": (
            "repeated > 0 AND 20000 * repeated < new_rows",
            "repeated",
            "NULL",
        ),
    }
    candidates_sql = ", ".join(
        f"struct('{name}' AS finding, {condition} AS holds, "
        f"string({new}) AS new_value, string({previous}) AS previous_value)"
        for name, (condition, new, previous) in rules.items()
    )
    breaches_df = (
        metrics_df.selectExpr(*PAIR_KEY, f"inline(array({candidates_sql}))")
        .filter("holds")
        .drop("holds")
    )
    return comparison.named(breaches_df)


def patient_rollup(events: DataFrame) -> DataFrame:
    """Count rows and distinct patients per table, target, database and overall, by ``id_kind``.

    Events are pre-aggregated to one row per table and patient before the grouping sets expand them.
    """
    patient_key = ["id_kind", "has_patient", *PATIENT_COLUMNS]
    per_table_df = aggregate(events, [*patient_key, *SERIES_KEY], "count(*) AS events")
    grouping_sets = [
        [*patient_key, *SERIES_KEY[:depth]] for depth in range(len(_ROLLUP_LEVELS))
    ]
    depth_sql = " + ".join(f"(1 - grouping({name}))" for name in SERIES_KEY)
    per_level_df = per_table_df.groupingSets(
        grouping_sets, *patient_key, *SERIES_KEY
    ).agg(
        expr(f"array{_ROLLUP_LEVELS}[{depth_sql}] AS level"),
        expr("sum(events) AS events"),
    )
    return aggregate(
        per_level_df,
        ["id_kind", "level", *SERIES_KEY],
        "sum(events) AS row_count",
        "count_if(has_patient) AS patient_count",
    )
