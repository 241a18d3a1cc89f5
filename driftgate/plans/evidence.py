"""Trace standard check alerts to the rows, patients or keys that caused them.

Each alert compares the two snapshots of its table as *items*: full rows for row count and
freshness alerts, distinct patients for patient count alerts, and duplicated business keys for
duplicate alerts. Items are serialized as JSON, so a single shuffle counts them across all alerts
and tables, and the output is human-readable for data owners.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    upper,
)

from driftgate.checkbook import DUPLICATES, FRESHNESS, VOLUME
from driftgate.columns import SNAPSHOT_KEY, TARGET_KEY, Snapshot
from driftgate.functions.keys import SNAPSHOT_ID, as_json_sql, with_snapshot_id
from driftgate.functions.text import quote_name
from driftgate.operators.assignment import (
    CHECK_KEY,
    resolve_check_inputs,
    numbered_tables,
)
from driftgate.operators.frames import (
    aggregate,
    get_column_types,
    create_local_df,
    pin,
    union_by_name,
    string_schema,
)
from driftgate.operators.gate import get_running_targets
from driftgate.plans.review import Review
from driftgate.profiles import Table
from driftgate.session import checkpoint
from driftgate.sources.base import Scan
from driftgate.sources.reports import Reports

ROWS, PATIENTS, KEYS = "rows", "patients", "keys"

_ALERT_KEY = [*TARGET_KEY, "alert_type", "source_table"]
_SIDES = ("only_new", "only_previous", "in_both")


class _EvidenceSpec(NamedTuple):
    """Describes which items to extract from a snapshot for one side of an alert."""

    alert_id: int
    is_new: bool
    items: str
    columns: tuple[str, ...]


def write_evidence(review: Review, reports: Reports) -> DataFrame:
    """Write evidence for each alert and return its new-only, previous-only and shared item counts.

    The evidence lists every unmatched item with its ``side`` and ``copies``. For duplicate alerts,
    it also lists keys duplicated on ``both`` sides. Only snapshots of tables with alerts are read.
    """
    alerts = pin(
        _with_alert_sources(review).selectExpr(
            "*", "monotonically_increasing_id() AS alert_id"
        )
    )
    tables = numbered_tables(review.book)
    specs = defaultdict(list)
    for alert in alerts.records():
        for snapshot, spec in _iter_evidence_specs(alert, tables[alert["number"]]):
            specs[snapshot].append(spec)
    spark = review.source.spark
    empty_df = create_local_df(
        spark, [], "alert_id long, is_new boolean, items string, item string"
    )
    items_df = union_by_name(
        [
            empty_df,
            *(
                _extract_evidence_items(scan, specs)
                for scan in review.source.scans(specs)
            ),
        ]
    )
    diff_df = checkpoint(_compared(items_df))

    alert_keys_df = alerts.frame.select("alert_id", *_ALERT_KEY)
    unpivot_sql = (
        "stack(3, 'new', only_new, 'previous', only_previous, 'both', in_both)"
    )
    alert_items_df = diff_df.filter("item IS NOT NULL").join(
        alerts.for_join(alert_keys_df), "alert_id"
    )
    evidence_df = alert_items_df.selectExpr(
        *_ALERT_KEY, "items", "item", f"{unpivot_sql} AS (side, copies)"
    )
    evidence_filter = f"copies > 0 AND (side != 'both' OR items = '{KEYS}')"
    reports.write_evidence(
        evidence_df.filter(evidence_filter).drop("items"), review.gated
    )
    totals_df = aggregate(
        diff_df, ["alert_id"], *(f"sum({side}) AS {side}" for side in _SIDES)
    )
    return alert_keys_df.join(totals_df, "alert_id", "left").drop("alert_id").fillna(0)


def _with_alert_sources(review: Review) -> DataFrame:
    """Return each alert with its source table, item type and the columns of both snapshots."""
    targets_df = get_running_targets(review.gated.frame)
    catalog_df = review.source.catalog_for(targets_df)
    rules = review.rules
    table_col = col("table_name")
    alert_types = [
        (VOLUME, table_col, "ROW DELTA", ROWS),
        (VOLUME, table_col, "PATIENT DELTA", PATIENTS),
        (FRESHNESS, rules.bucket_of(upper("spec.test")), "STALE", ROWS),
        (DUPLICATES, rules.table_of_prefix(col("spec.prefix")), "DUPLICATES", KEYS),
    ]
    alert_types_col = array(
        *(
            array(lit(check), concat_ws(" ", subject, lit(kind)), lit(item_type))
            for check, subject, kind, item_type in alert_types
        )
    )
    candidates_df = (
        resolve_check_inputs(targets_df, catalog_df, review.book)
        .filter("version = 'new'")
        .select("*", explode(alert_types_col).alias("raised"))
        .filter("raised[0] = check_name")
        .selectExpr(
            *CHECK_KEY,
            "raised[1] AS alert_type",
            "raised[2] AS items",
            "table_name AS source_table",
            "spec.number",
            "new_suffix",
            "previous_suffix",
            "column_names AS new_columns",
            "concat(table_name, '_', previous_suffix) AS object_name",
        )
    )
    baselines_df = catalog_df.selectExpr(
        *TARGET_KEY, "object_name", "column_names AS previous_columns"
    )
    alerts_df = candidates_df.join(
        review.breaches, [*CHECK_KEY, "alert_type"], "left_semi"
    )
    return alerts_df.join(baselines_df, [*TARGET_KEY, "object_name"], "left")


def _iter_evidence_specs(
    alert: Mapping[str, Any], table: Table
) -> Iterator[tuple[Snapshot, _EvidenceSpec]]:
    columns_by_side = {
        side: set(alert[f"{side}_columns"] or ()) for side in ("new", "previous")
    }
    common_columns = (columns_by_side["new"] & columns_by_side["previous"]) - {
        None,
        "loaded_at",
        *SNAPSHOT_KEY,
    }
    names = {ROWS: sorted(common_columns), PATIENTS: table.entity, KEYS: table.key}[
        alert["items"]
    ]
    columns = tuple(name.lower() for name in names)
    for side in columns_by_side:
        if columns_by_side[side].issuperset(columns):
            snapshot = Snapshot(
                *map(alert.get, TARGET_KEY), table.name, alert[f"{side}_suffix"]
            )
            yield snapshot, _EvidenceSpec(
                alert["alert_id"], side == "new", alert["items"], columns
            )


def _extract_evidence_items(
    scan: Scan, specs: Mapping[Snapshot, Sequence[_EvidenceSpec]]
) -> DataFrame:
    """Convert each scanned row into one item per alert that references its snapshot."""
    column_types = get_column_types(scan.rows)
    expr_ids = {}
    lookup_rows = []
    for snapshot in scan.snapshots:
        for spec in specs[snapshot]:
            item_sql = as_json_sql(
                [name for name in spec.columns if name in column_types]
            )
            if spec.items == PATIENTS and len(spec.columns) == 1:
                item_sql = (
                    f"if({quote_name(spec.columns[0])} IS NULL, NULL, {item_sql})"
                )
            lookup_rows.append(
                (*snapshot, *spec[:3], expr_ids.setdefault(item_sql, len(expr_ids)))
            )
    schema = f"{string_schema(SNAPSHOT_KEY)}, alert_id long, is_new boolean, items string, form int"
    lookup_df = with_snapshot_id(
        create_local_df(scan.rows.sparkSession, lookup_rows, schema)
    )
    lookup_df = lookup_df.selectExpr(
        *SNAPSHOT_ID, "struct(alert_id, is_new, items, form) AS _mark"
    )
    item_sql = f"CASE _mark.form {' '.join(f'WHEN {expr_id} THEN {sql}' for sql, expr_id in expr_ids.items())} END"
    # Safe to broadcast: the lookup has at most eight rows per snapshot in this scan.
    joined_df = with_snapshot_id(scan.rows).join(broadcast(lookup_df), SNAPSHOT_ID)
    return joined_df.selectExpr(
        "_mark.alert_id", "_mark.is_new", "_mark.items", f"{item_sql} AS item"
    )


def _compared(items_df: DataFrame) -> DataFrame:
    """Compare item counts between sides, aggregating non-evidence items into one row per alert."""
    count_exprs = "count_if(is_new) AS new", "count_if(NOT is_new) AS old"
    counts_df = aggregate(items_df, ["alert_id", "items", "item"], *count_exprs).filter(
        "item IS NOT NULL"
    )
    copies_template = f"CASE items WHEN '{ROWS}' THEN {{0}} ELSE bigint({{0}} > int(items = '{KEYS}')) END"
    normalized_df = counts_df.withColumns(
        {side: expr(copies_template.format(side)) for side in ("new", "old")}
    )
    is_evidence = f"new != old OR (items = '{KEYS}' AND new > 0)"
    return aggregate(
        normalized_df,
        ["alert_id", "items", expr(f"if({is_evidence}, item, NULL) AS item")],
        "sum(greatest(new - old, 0)) AS only_new",
        "sum(greatest(old - new, 0)) AS only_previous",
        "sum(least(new, old)) AS in_both",
    )
