"""Target registry: select the lines to process and update their statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lower, row_number, when

from driftgate.columns import TARGET_KEY
from driftgate.functions.text import (
    normalize_profile,
    quote_name,
    lookup_value,
    trimmed,
    trimmed_or_empty,
)
from driftgate.operators.skew import top_n_per_group

REGISTRY_SCHEMA = "line_no bigint, db_name string, schema_name string, fabric string, status string, email string"

DONE = "QA done"

# Registry status to write for each release gate outcome.
STATUS_BY_OUTCOME = {
    "ERROR": "ERROR",
    "NO_METADATA": "NO_METADATA",
    "SKIPPED_RELEASED": "Released",
    "ERROR_SUFFIX": "ERROR",
    "RUN": DONE,
}


def _is_duplicate_target() -> Column:
    return row_number().over(Window.partitionBy(*TARGET_KEY).orderBy("line_no")) > 1


def _is_done() -> Column:
    return lower(trimmed("status")).eqNullSafe(DONE.lower())


def _normalized_columns() -> list[Column | str]:
    return [
        "line_no",
        *TARGET_KEY,
        normalize_profile("fabric").alias("profile"),
        trimmed_or_empty("email").alias("recipient"),
    ]


def classify_lines(registry: DataFrame) -> DataFrame:
    """Derive ``profile``, ``recipient`` and ``disposition`` for each registry line.

    A line is REPEATED if an earlier line has the same target, DONE if its status is 'QA done', and
    otherwise PENDING.
    """
    disposition = (
        when(_is_duplicate_target(), "REPEATED")
        .when(_is_done(), "DONE")
        .otherwise("PENDING")
    )
    return registry.select(*_normalized_columns(), disposition.alias("disposition"))


def get_pending_targets(registry: DataFrame) -> DataFrame:
    """Return the lines that ``classify_lines`` marks as PENDING, at most one per target."""
    return (
        top_n_per_group(registry, TARGET_KEY, ["line_no"], 1)
        .filter(~_is_done())
        .select(*_normalized_columns())
    )


def update_target_status(
    registry: DataFrame,
    gate_results: DataFrame,
    failed_targets: DataFrame | None = None,
) -> DataFrame:
    """Update the status on the first registry line of each target in ``gate_results``.

    Targets in ``failed_targets`` get 'ERROR' regardless of outcome. All other values are unchanged.
    """
    status = lookup_value(col("outcome"), STATUS_BY_OUTCOME)
    if failed_targets is not None:
        overrides = failed_targets.selectExpr(
            *TARGET_KEY, "'ERROR' AS verdict"
        ).distinct()
        gate_results = gate_results.join(overrides, TARGET_KEY, "left")
        status = coalesce("verdict", status)
    joined = registry.join(
        gate_results.select(*TARGET_KEY, status.alias("_status")), TARGET_KEY, "left"
    )
    new_status = coalesce(when(~_is_duplicate_target(), col("_status")), "status")
    return joined.withColumn("status", new_status).select(
        *map(quote_name, registry.columns)
    )
