"""Alert rules for stale dates, duplicates, and changes in row and patient counts.

The rules match their inputs by column name, so they apply to both standard and user-defined
checks. They read result rows as *cells*: a ``cells`` column of (``col``, ``val``) string pairs,
alongside the target key and a ``row_id`` that increases in row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    get,
    inline,
    lit,
    lower,
    struct,
    translate,
    upper,
)

from driftgate.columns import TARGET_KEY
from driftgate.functions.dates import lenient_date
from driftgate.functions.labels import (
    cell_values,
    duplicate_column_table,
    freshness_bucket,
    freshness_side,
    result_table_name,
)
from driftgate.functions.numbers import lenient_number, two_decimals
from driftgate.functions.text import quote_name, quote_text, lookup_value, trimmed
from driftgate.operators.frames import aggregate, union_by_name
from driftgate.profiles import BUILT_IN_PROFILES, Profile

DEFAULT_THRESHOLD = 2.0

ALERT_COLUMNS = ["alert_type", "message", "table_name"]

# Upper-case cell names matched by the rules, and the alert labels for the two delta metrics.
_LABEL_CELL, _DATE_CELL = "TEST", "RESULT"
_TABLE_NAME_CELLS = ("TABLE_NAME", "TABLE")
_DUPLICATE_SUFFIX = "DUPLICATE_PERCENTAGE"
_DELTA_CELLS = {"ROW_DELTA_PCT": "ROW DELTA", "PATIENT_DELTA_PCT": "PATIENT DELTA"}


@dataclass(frozen=True)
class AlertRules:
    """Configuration for the alert rules.

    Attributes:
        threshold: The absolute percentage change in a count above which an alert is raised.
        buckets: Freshness bucket by exact upper-case label. Overrides keyword matching.
        sides: 'latest' or 'previous' by exact upper-case label. Overrides keyword matching.
        scorecard_tables: Table name by exact upper-case column name. Overrides keyword matching.
    """

    threshold: float = DEFAULT_THRESHOLD
    buckets: Mapping[str, str] = field(default_factory=dict)
    sides: Mapping[str, str] = field(default_factory=dict)
    scorecard_tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def covering(
        cls, profiles: Iterable[Profile], threshold: float = DEFAULT_THRESHOLD
    ) -> AlertRules:
        """Build rules that report alerts for custom profiles under their own table names.

        Labels and prefixes used by a built-in profile are not overridden.
        """
        built_in = [table for profile in BUILT_IN_PROFILES for table in profile.tables]
        reserved = {
            name
            for table in built_in
            for name in (table.duplicate_prefix, table.date_label)
        }
        buckets, sides, tables = {}, {}, {}
        for profile in profiles:
            suffixes = {"latest": profile.new_label, "previous": profile.previous_label}
            for table in profile.tables:
                if table.key and table.prefix not in reserved:
                    tables[f"{table.prefix}_{_DUPLICATE_SUFFIX}".upper()] = table.name
                if table.dates and table.label not in reserved:
                    labels = {
                        f"{table.label} {suffixes[side]}".upper(): side
                        for side in suffixes
                    }
                    buckets |= dict.fromkeys(labels, f"{table.name} DATE")
                    sides |= labels
        return cls(threshold, buckets, sides, tables)

    def bucket_of(self, label: Column) -> Column:
        """Return the freshness bucket for an upper-case label, or null if unknown."""
        return coalesce(lookup_value(label, self.buckets), freshness_bucket(label))

    def table_of(self, metric: Column) -> Column:
        """Return the table name for an upper-case scorecard column, or null if unknown."""
        return coalesce(
            lookup_value(metric, self.scorecard_tables), duplicate_column_table(metric)
        )

    def table_of_prefix(self, prefix: Column) -> Column:
        return self.table_of(concat_ws("_", upper(prefix), lit(_DUPLICATE_SUFFIX)))


def as_cells(details: DataFrame) -> DataFrame:
    """Pack the detail report columns used by the alert rules into a ``cells`` array."""
    rule_columns = (_LABEL_CELL, _DATE_CELL, *_TABLE_NAME_CELLS, *_DELTA_CELLS)
    cells_sql = ", ".join(
        f"struct({quote_text(name)}, string({quote_name(name)}))"
        for name in details.columns
        if name.upper() in rule_columns or name.upper().endswith(_DUPLICATE_SUFFIX)
    )
    row_no_sql = "row_no" if "row_no" in details.columns else "bigint(NULL) AS row_no"
    return details.selectExpr(
        *TARGET_KEY,
        f"struct(check_name, {row_no_sql}) AS row_id",
        f"CAST(array({cells_sql}) AS array<struct<col: string, val: string>>) AS cells",
    )


def freshness_pairs(
    df: DataFrame,
    group_by: Sequence[str] = TARGET_KEY,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Pair the labelled dates of both releases by ``bucket``, with a ``message`` if they are equal.

    Rows lacking a parseable date, a known bucket or a side are ignored. If a side has multiple
    rows, the last one is used. ``row_id`` identifies the row with the new release's date.
    """
    labelled = df.select(
        *group_by,
        "row_id",
        upper(get(cell_values("cells", _LABEL_CELL), 0)).alias("label"),
        get(cell_values("cells", _DATE_CELL), 0).alias("value"),
    )
    label = col("label")
    parsed_fields = struct(
        rules.bucket_of(label).alias("bucket"),
        coalesce(lookup_value(label, rules.sides), freshness_side(label)).alias("side"),
        lenient_date("value").alias("day"),
    )
    # The generator blocks predicate pushdown, so cell lookups run once rather than per reference.
    valid_dates = labelled.select(
        *group_by, "row_id", inline(array(parsed_fields))
    ).filter("bucket IS NOT NULL AND side IS NOT NULL AND day IS NOT NULL")
    pairs = aggregate(
        valid_dates,
        [*group_by, "bucket"],
        "max_by(day, row_id) FILTER (WHERE side = 'latest') AS latest_date",
        "max_by(day, row_id) FILTER (WHERE side = 'previous') AS previous_date",
        "max(row_id) FILTER (WHERE side = 'latest') AS row_id",
    )
    message_sql = (
        "if(latest_date = previous_date, concat(bucket, ' SAME → ', latest_date), NULL)"
    )
    return pairs.selectExpr("*", f"{message_sql} AS message")


def stale_alerts(pairs: DataFrame) -> DataFrame:
    """Alert on each ``freshness_pairs`` row whose latest date is unchanged between releases."""
    return pairs.filter("message IS NOT NULL").selectExpr(
        "*", "concat(bucket, ' STALE') AS alert_type", "bucket AS table_name"
    )


def unpivot_percentages(df: DataFrame, predicate: Column) -> DataFrame:
    """Return a row per cell matching ``predicate``, with ``pct`` and upper-case name ``metric``."""
    cells = df.selectExpr("*", "posexplode(cells) AS (cell_index, cell)")
    metrics = cells.selectExpr(
        "*", "cell_index + 1 AS cell_no", "upper(cell.col) AS metric"
    )
    return metrics.filter(predicate).withColumn("pct", lenient_number("cell.val"))


def _build_alerts(
    breaches: DataFrame, source_df: DataFrame, alert_label: Column, message: Column
) -> DataFrame:
    return breaches.select(
        *(quote_name(name) for name in source_df.columns if name != "cells"),
        "cell_no",
        "pct",
        "table_name",
        concat_ws(" ", "table_name", alert_label).alias("alert_type"),
        message.alias("message"),
    )


def duplicate_alerts(df: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Alert on each cell whose name ends in DUPLICATE_PERCENTAGE and whose value is above 0."""
    metric = col("metric")
    table = coalesce(rules.table_of(metric), result_table_name("cells"))
    breaches = unpivot_percentages(df, metric.endswith(_DUPLICATE_SUFFIX)).filter(
        "pct > 0"
    )
    message = format_string("Duplicates detected -> %s%%", two_decimals("cell.val"))
    return _build_alerts(
        breaches.withColumn("table_name", table), df, lit("DUPLICATES"), message
    )


def delta_alerts(df: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Alert on each ROW_DELTA_PCT or PATIENT_DELTA_PCT whose absolute value exceeds the threshold."""
    metric = col("metric")
    breaches = (
        unpivot_percentages(df, metric.isin(*_DELTA_CELLS))
        .filter(F.abs("pct") > rules.threshold)
        .withColumn("table_name", result_table_name("cells"))
    )
    alert_label = lookup_value(metric, _DELTA_CELLS)
    message = format_string(
        f"%s %s > ±{rules.threshold:.15g}%% → %s%%",
        trimmed(translate("table_name", "_", " ")),
        lower(alert_label),
        two_decimals("cell.val"),
    )
    return _build_alerts(breaches, df, alert_label, message)


def combine_alerts(details: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Apply all rules to a detail report.

    ``check_name``, ``row_no`` and ``cell_no`` identify the row and cell that raised each alert.
    Dates are paired within a check, so one check cannot suppress another's alert.
    """
    cells_df = as_cells(details)
    by_check = cells_df.selectExpr("*", "row_id.check_name")
    alert_dfs = [
        stale_alerts(freshness_pairs(by_check, [*TARGET_KEY, "check_name"], rules)),
        duplicate_alerts(cells_df, rules),
        delta_alerts(cells_df, rules),
    ]
    return union_by_name(alert_dfs).selectExpr(
        *TARGET_KEY, *ALERT_COLUMNS, "row_id.*", "cell_no"
    )


def with_alert_types(details: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the ``alert_types`` raised by each row of a user-defined check, in column order."""
    join_keys = [*TARGET_KEY, "check_name", "row_no"]
    alert_types_sql = "sort_array(collect_list(struct(cell_no, alert_type))).alert_type AS alert_types"
    return details.join(
        aggregate(alerts, join_keys, alert_types_sql), join_keys, "left"
    ).withColumn("alert_types", expr("coalesce(alert_types, array())"))
