"""Baselines for the latest release, fitted on earlier ones. Both models use one row per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftgate.columns import SERIES_KEY, SNAPSHOT_KEY
from driftgate.functions.dates import utc_day_sql
from driftgate.functions.keys import SNAPSHOT_ID, with_snapshot_id
from driftgate.functions.numbers import change_pct
from driftgate.operators.catalog import SERIES_WINDOW_SQL
from driftgate.operators.frames import aggregate
from driftgate.operators.history import join_series_metrics
from driftgate.operators.metrics import row_count

# Three standard deviations of a normal distribution, in median absolute deviations (MADs).
MAD_MULTIPLIER = 4.4478

_EPSILON = 1e-6


def _count_snapshot_rows(series: DataFrame, events: DataFrame) -> DataFrame:
    return join_series_metrics(
        series, row_count(with_snapshot_id(events), SNAPSHOT_ID), ["row_count"]
    )


def volume_forecast(
    series: DataFrame, events: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Forecast each series' latest row count by linear regression on its earlier snapshots.

    The predictor is the delivery date, so uneven gaps between releases do not distort the fit.
    Releases marked as rejected by ``release_statuses`` are excluded from training. The
    least-squares sums are exact integers.
    """
    counts = _count_snapshot_rows(series, events)
    points = counts.join(statuses, ["db_name", "suffix"], "left").selectExpr(
        "*",
        f"CAST(unix_date({utc_day_sql('created_at')}) AS decimal(7,0)) AS day",
        "NOT is_last AND ever_rejected IS NOT TRUE AS trains",
    )
    regression_sums = aggregate(
        points,
        SERIES_KEY,
        "max(struct(suffix, row_count, day)) FILTER (WHERE is_last) AS newest",
        "count_if(trains) AS n",
        "sum(day) FILTER (WHERE trains) AS x",
        "sum(row_count) FILTER (WHERE trains) AS y",
        "sum(day * day) FILTER (WHERE trains) AS xx",
        "sum(day * row_count) FILTER (WHERE trains) AS xy",
    )
    forecasts = regression_sums.filter("n * xx > x * x").selectExpr(
        "*",
        "double(n * xy - x * y) / double(n * xx - x * x) AS slope",
        "(y + slope * double(n * newest.day - x)) / n AS expected",
    )
    return forecasts.selectExpr(
        *SERIES_KEY,
        "newest.suffix",
        "newest.row_count",
        "n AS training_points",
        f"if(abs(slope) < {_EPSILON}, 0, slope) AS rows_per_day",
        f"if(abs(expected) < {_EPSILON}, 0, expected) AS expected_rows",
    )


def learned_delta_limits(
    series: DataFrame, events: DataFrame, mad_multiplier: float = MAD_MULTIPLIER
) -> DataFrame:
    """Check each series' latest row count change against limits learned from the table's history.

    The limits are the median plus or minus ``mad_multiplier`` MADs across all targets, which makes
    them robust to past outliers. Medians are computed in basis points so that they are exact.
    """
    changes = (
        _count_snapshot_rows(series, events)
        .selectExpr("*", f"lag(row_count) {SERIES_WINDOW_SQL} AS previous_rows")
        .withColumn("row_delta_pct", change_pct("row_count", "previous_rows"))
        .filter("row_delta_pct IS NOT NULL")
        .selectExpr(
            *SNAPSHOT_KEY,
            "is_last",
            "row_delta_pct",
            "round(100 * row_delta_pct) AS change",
        )
    )
    table_window = "OVER (PARTITION BY table_name)"
    mad_sql = f"CAST(median(abs(past - centre)) {table_window} AS decimal(24,3))"
    limits = (
        changes.selectExpr("*", "if(is_last, NULL, change) AS past")
        .selectExpr("*", f"count(past) {table_window} AS training_values")
        .selectExpr("*", f"median(past) {table_window} AS centre")
        .selectExpr("*", f"double({mad_multiplier!r} * {mad_sql}) AS margin")
    )
    return limits.filter("is_last AND training_values > 0").selectExpr(
        *SNAPSHOT_KEY,
        "row_delta_pct",
        "training_values",
        "(centre - margin) / 100 AS lower_pct",
        "(centre + margin) / 100 AS upper_pct",
        "abs(change - centre) > margin AS unusual",
    )
