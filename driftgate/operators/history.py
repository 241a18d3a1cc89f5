"""Data quality checks backfilled over all retained releases.

Throughout this module, ``series`` is the catalog's ``snapshot_series``. It defines which snapshots
are included: empty snapshots still get a row, and snapshots missing from the catalog are ignored.
Window functions run over one row per snapshot, never over events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS, SERIES_KEY, SNAPSHOT_KEY
from driftgate.functions.dates import utc_day_sql
from driftgate.functions.keys import SNAPSHOT_ID, with_snapshot_id
from driftgate.functions.numbers import exceeds_threshold, safe_pct
from driftgate.functions.text import normalize_code, quote_name
from driftgate.operators.catalog import SERIES_WINDOW_SQL
from driftgate.operators.checks import VOLUME_MEASURES, with_deltas
from driftgate.operators.frames import aggregate, create_local_df, union_by_name
from driftgate.operators.metrics import (
    date_range,
    count_distinct_entities,
    duplicate_rate,
)
from driftgate.operators.skew import lookup

BACKTEST_THRESHOLDS = (0.5, 1.0, 2.0, 3.0, 5.0, 10.0)


def join_series_metrics(
    series: DataFrame, metrics: DataFrame, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join ``metrics`` to the series on ``SNAPSHOT_ID``; ``count_cols`` default to 0."""
    joined = with_snapshot_id(series).join(metrics, SNAPSHOT_ID, "left")
    return joined.fillna(0, list(count_cols)) if count_cols else joined


def volume_history(series: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each snapshot's row and patient counts with those of the previous snapshot."""
    counts = count_distinct_entities(
        with_snapshot_id(events), PATIENT_COLUMNS, SNAPSHOT_ID, "has_patient"
    )
    lagged_counts = join_series_metrics(
        series, counts, ["row_count", "patient_count"]
    ).selectExpr(
        "*",
        f"lag(row_count) {SERIES_WINDOW_SQL} AS previous_rows",
        f"lag(patient_count) {SERIES_WINDOW_SQL} AS previous_patients",
    )
    return with_deltas(lagged_counts).selectExpr(
        *SNAPSHOT_KEY, "previous_suffix", *VOLUME_MEASURES
    )


def duplicate_rate_history(series: DataFrame, events: DataFrame) -> DataFrame:
    """Compute duplicate rates per snapshot; ``since_suffix`` is the release where duplicates began."""
    count_cols = ["total_rows", "duplicate_keys", "duplicate_rows"]
    metrics = duplicate_rate(with_snapshot_id(events), BUSINESS_KEY, SNAPSHOT_ID)
    counts = join_series_metrics(series, metrics, count_cols)
    after_clean_sql = (
        f"lag(duplicate_rows, 1, 0) {SERIES_WINDOW_SQL} = 0 AS after_clean"
    )
    streak_start_sql = (
        f"last(if(after_clean, suffix, NULL)) IGNORE NULLS {SERIES_WINDOW_SQL}"
    )
    return counts.selectExpr("*", after_clean_sql).selectExpr(
        *SNAPSHOT_KEY,
        *count_cols,
        "duplicate_percentage",
        f"if(duplicate_rows > 0, {streak_start_sql}, NULL) AS since_suffix",
    )


def freshness_history(series: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each snapshot's date range, delivery lag, change in max date and stale streak."""
    date_ranges = date_range(with_snapshot_id(events), ["business_date"], SNAPSHOT_ID)
    freshness = join_series_metrics(series, date_ranges).selectExpr(
        "*",
        f"datediff({utc_day_sql('created_at')}, max_date) AS lag_days",
        f"datediff(max_date, lag(max_date) {SERIES_WINDOW_SQL}) AS advance_days",
    )
    last_change_sql = f"max(if(advance_days <=> 0, NULL, position)) {SERIES_WINDOW_SQL}"
    return freshness.selectExpr(
        *SNAPSHOT_KEY,
        "min_date",
        "max_date",
        "lag_days",
        "advance_days",
        f"position - {last_change_sql} AS stale_streak",
    )


def threshold_backtest(
    volumes: DataFrame, thresholds: Sequence[float] = BACKTEST_THRESHOLDS
) -> DataFrame:
    """Count the volume alerts that ``volume_history`` would have raised at each threshold."""
    threshold = col("threshold")
    alert_flags = (
        volumes.filter("previous_suffix IS NOT NULL")
        .withColumn("threshold", explode(lit([float(limit) for limit in thresholds])))
        .withColumn("by_rows", exceeds_threshold("row_delta_pct", threshold))
        .withColumn("by_patients", exceeds_threshold("patient_delta_pct", threshold))
    )
    return aggregate(
        alert_flags,
        ["table_name", "threshold"],
        "count(*) AS comparisons",
        "count_if(by_rows) AS row_alerts",
        "count_if(by_patients) AS patient_alerts",
        "count_if(by_rows OR by_patients) AS any_alerts",
        "count(DISTINCT if(by_rows OR by_patients, db_name, NULL), schema_name) AS targets_alerted",
    )


def null_rate_drift(series: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null rate per snapshot, alongside the previous snapshot's rate.

    ``tables`` maps each table name to the union of its snapshots. All columns are counted in one
    pass, and only the aggregated counts are unpivoted to one row per column.
    """
    columns = {
        table: [name for name in df.columns if name not in SNAPSHOT_KEY]
        for table, df in tables.items()
    }
    null_flags = union_by_name(
        df.selectExpr(
            *SNAPSHOT_KEY,
            *(
                f"isnull({quote_name(name)}) AS null_{i}"
                for i, name in enumerate(columns[table])
            ),
        )
        for table, df in tables.items()
    )
    null_counts_sql = ", ".join(
        f"count_if(null_{i})" for i in range(max(map(len, columns.values())))
    )
    counts = aggregate(
        with_snapshot_id(null_flags),
        SNAPSHOT_ID,
        "count(*) AS total",
        f"array({null_counts_sql}) AS nulls",
    )
    column_positions = create_local_df(
        series.sparkSession,
        (
            (table, name, i)
            for table, names in columns.items()
            for i, name in enumerate(names)
        ),
        "table_name string, column_name string, place int",
    )
    return (
        join_series_metrics(series, counts)
        .selectExpr("*", f"lag(struct(total, nulls)) {SERIES_WINDOW_SQL} AS before")
        .join(column_positions, "table_name")
        .select(
            *SNAPSHOT_KEY,
            "column_name",
            expr("coalesce(nulls[place], 0) AS null_rows"),
            safe_pct(expr("nulls[place]"), "total").alias("null_pct"),
            safe_pct(expr("before.nulls[place]"), "before.total").alias(
                "previous_null_pct"
            ),
        )
    )


def join_predecessor_counts(
    series: DataFrame, counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pair each snapshot's ``events`` counts by ``group_cols`` with the previous snapshot's.

    Returns one row per snapshot and group, with the counts in ``later`` and ``earlier``. Snapshots
    without a predecessor are omitted.
    """
    pair_sides = series.filter("previous_suffix IS NOT NULL").selectExpr(
        *SERIES_KEY,
        "struct(suffix, previous_suffix) AS step",
        "posexplode(array(previous_suffix, suffix)) AS (is_later, suffix)",
    )
    side_counts = counts.join(with_snapshot_id(pair_sides).drop("suffix"), SNAPSHOT_ID)
    return aggregate(
        side_counts.selectExpr("*", "step.*"),
        [*SNAPSHOT_KEY, "previous_suffix", *group_cols],
        "sum(events * is_later) AS later",
        "sum(events * (1 - is_later)) AS earlier",
    )


def total_variation_distance(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the total variation distance between the ``later`` and ``earlier`` distributions.

    Proportions are cross-multiplied as integers, so identical distributions give exactly 0. Groups
    with an empty side are omitted because their distance is undefined.
    """
    totals = aggregate(
        counts,
        group_cols,
        "CAST(sum(later) AS decimal(18,0)) AS all_later",
        "CAST(sum(earlier) AS decimal(18,0)) AS all_earlier",
    )
    return aggregate(
        lookup(counts, totals.filter("all_later > 0 AND all_earlier > 0"), group_cols),
        group_cols,
        """double(sum(abs(later * all_earlier - earlier * all_later)))
           / double(max(2 * all_later * all_earlier)) AS distance""",
        "count_if(earlier = 0) AS new_values",
        "count_if(later = 0) AS lost_values",
    )


def code_mix_drift(series: DataFrame, events: DataFrame) -> DataFrame:
    """Measure code distribution drift between consecutive snapshots, on a scale of 0 to 1."""
    raw_counts = aggregate(
        with_snapshot_id(events), [*SNAPSHOT_ID, "code"], "count(*) AS events"
    )
    normalized = raw_counts.withColumn("code", normalize_code("code"))
    paired_counts = join_predecessor_counts(series, normalized, ["code"])
    return total_variation_distance(
        paired_counts, [*SNAPSHOT_KEY, "previous_suffix"]
    ).withColumnsRenamed({"new_values": "new_codes", "lost_values": "lost_codes"})
