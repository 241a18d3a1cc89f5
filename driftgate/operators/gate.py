"""Release gate: determine whether each target has a release to review and select its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform

from driftgate.columns import SERIES_KEY, TARGET_KEY
from driftgate.functions.manifests import (
    first_suffix,
    parse_table_info,
    join_table_names,
)
from driftgate.functions.text import trimmed_or_empty
from driftgate.operators.registry import get_pending_targets
from driftgate.operators.releases import release_head

# Suffixes become part of table names, so only ASCII letters and digits are allowed.
_OUTCOME_SQL = r"""
    CASE WHEN log_exists IS NULL THEN 'ERROR'
         WHEN newest_status IS NULL THEN 'NO_METADATA'
         WHEN newest_status != 'QA' THEN 'SKIPPED_RELEASED'
         WHEN new_suffix RLIKE r'^[A-Za-z0-9]+\z' AND previous_suffix RLIKE r'^[A-Za-z0-9]+\z'
              THEN 'RUN'
         ELSE 'ERROR_SUFFIX'
    END AS outcome"""

UNDER_REVIEW = "outcome IN ('RUN', 'ERROR_SUFFIX')"


def join_release_head(targets: DataFrame, release_log: DataFrame) -> DataFrame:
    """Left join each target to the head of its database's release log; null if the log is empty."""
    manifests = expr(
        "array(newest.table_info, following.table_info, baseline.entry.table_info)"
    )
    parsed = release_head(release_log).withColumn(
        "names", transform(manifests, parse_table_info)
    )
    newest, following, baseline = (expr(f"names[{index}]") for index in range(3))
    heads = parsed.select(
        "db_name",
        trimmed_or_empty("newest.status").alias("newest_status"),
        expr("newest.cohort_id AS newest_id"),
        expr("following.cohort_id AS following_id"),
        newest.alias("declared_names"),
        join_table_names(newest).alias("newest_tables"),
        join_table_names(following).alias("following_tables"),
        first_suffix("newest.table_info", newest).alias("new_suffix"),
        first_suffix("baseline.entry.table_info", baseline).alias("previous_suffix"),
    )
    return targets.join(heads, "db_name", "left")


def _describe_entry_sql(entry: str) -> str:
    return f"""coalesce(
        CASE WHEN {UNDER_REVIEW} THEN {entry}_tables
             WHEN outcome = 'SKIPPED_RELEASED' THEN concat('cohort:', {entry}_id) END, '')"""


def apply_release_gate(
    registry: DataFrame, release_log: DataFrame, readable_logs: DataFrame
) -> DataFrame:
    """Assign an ``outcome`` to each pending target in the registry.

    - ERROR: the target's database has no readable log.
    - NO_METADATA: the log is empty.
    - SKIPPED_RELEASED: the latest release is not awaiting review.
    - ERROR_SUFFIX: the release is awaiting review, but it or its baseline has no valid suffix.
    - RUN: ``new_suffix`` should be checked against ``previous_suffix``.

    ``review_table`` and ``latest_table`` describe the two most recent log entries for reporting.
    ``declared_names`` holds the table names in the most recent entry.
    """
    registered_log = release_log.join(
        registry.select("db_name"), "db_name", "left_semi"
    )
    log_flags = readable_logs.selectExpr("db_name", "true AS log_exists")
    return (
        join_release_head(get_pending_targets(registry), registered_log)
        .join(log_flags, "db_name", "left")
        .selectExpr("*", _OUTCOME_SQL)
        .selectExpr(
            "line_no",
            *TARGET_KEY,
            "profile",
            "recipient",
            "outcome",
            "if(outcome = 'RUN', new_suffix, NULL) AS new_suffix",
            "if(outcome = 'RUN', previous_suffix, NULL) AS previous_suffix",
            f"{_describe_entry_sql('newest')} AS review_table",
            f"{_describe_entry_sql('following')} AS latest_table",
            "declared_names",
        )
    )


def get_running_targets(gate_results: DataFrame) -> DataFrame:
    """Return the targets with outcome RUN and the two release suffixes to compare."""
    return gate_results.filter("outcome = 'RUN'").selectExpr(
        *TARGET_KEY, "profile", "new_suffix", "previous_suffix"
    )


def get_comparable_tables(gate_results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each running target's tables that appear in the catalog under both suffixes."""
    new_tables, previous_tables = (
        catalog.selectExpr(*SERIES_KEY, f"suffix AS {side}_suffix")
        for side in ("new", "previous")
    )
    return (
        get_running_targets(gate_results)
        .join(new_tables, [*TARGET_KEY, "new_suffix"])
        .join(previous_tables, [*SERIES_KEY, "previous_suffix"])
        .selectExpr(*SERIES_KEY, "new_suffix", "previous_suffix")
    )
