"""Release logs: their order, the release under review and its baseline.

A log has the columns ``db_name``, ``cohort_id``, ``status``, ``table_info`` and
``run_start_time``. Apart from the full history, everything here is found by aggregates that
reduce in each task, and only the manifests of the chosen entries are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    desc_nulls_last,
    explode,
    expr,
    posexplode,
)

from driftgate.functions.manifests import (
    first_suffix,
    has_suffix,
    parse_table_info,
    join_table_names,
    table_suffix,
)
from driftgate.functions.text import trimmed_or_empty
from driftgate.operators.frames import aggregate
from driftgate.operators.registry import get_pending_targets
from driftgate.operators.skew import lookup, add_row_numbers, spread, top_n_per_group

LOG_SCHEMA = "db_name string, cohort_id string, status string, table_info string, run_start_time timestamp"

# Entries are ordered by these columns. As a struct, the greater entry is the newer, nulls oldest.
ENTRY_ORDER = ["run_start_time", "cohort_id", "status", "table_info"]

_FALLBACK_AGGREGATES = (
    "max(entry) FILTER (WHERE role = 'live') AS live",
    "max(entry) FILTER (WHERE role = 'retired') AS retired",
)

# The baseline is the newest live release, else the entry after the one under review, else the
# newest entry that is not itself under review. Only entries with a suffix qualify.
_BASELINE_SQL = """
    CASE WHEN live IS NOT NULL THEN struct(1 AS rule, live AS entry)
         WHEN following.has_suffix THEN struct(2 AS rule, following AS entry)
         WHEN retired IS NOT NULL THEN struct(3 AS rule, retired AS entry)
    END AS baseline"""


def _newest_first() -> list[Column]:
    return [desc_nulls_last(name) for name in ENTRY_ORDER]


def _is_in_review() -> Column:
    return trimmed_or_empty("status") == "QA"


def _classify_entries(log: DataFrame) -> DataFrame:
    """Pack each entry into one comparable value, and say what role it can play in a comparison."""
    described = log.withColumns(
        {"state": trimmed_or_empty("status"), "has_suffix": has_suffix("table_info")}
    )
    return described.selectExpr(
        "db_name",
        f"struct({', '.join(ENTRY_ORDER)}, has_suffix) AS entry",
        """CASE WHEN state = 'QA' THEN 'review'
                WHEN NOT has_suffix THEN 'unusable'
                WHEN state = 'LATEST' THEN 'live'
                ELSE 'retired' END AS role""",
    )


def _latest_entries_per_role(log: DataFrame) -> DataFrame:
    """Keep the two newest entries of each role, at most eight for a database."""
    return top_n_per_group(
        _classify_entries(log), ["db_name", "role"], [desc("entry")], 2
    )


def explode_manifest_tables(log: DataFrame) -> DataFrame:
    """Return one row per table name in each entry's manifest, with its place and its suffix."""
    names = posexplode(parse_table_info("table_info")).alias("index", "object_name")
    return (
        spread(log)
        .select("db_name", "cohort_id", names)
        .select(
            "db_name",
            "cohort_id",
            expr("index + 1 AS ordinal"),
            "object_name",
            table_suffix("object_name").alias("suffix"),
        )
    )


def rank_releases(log: DataFrame) -> DataFrame:
    """Number each database's entries in ``position``, newest first."""
    return add_row_numbers(log, ["db_name"], _newest_first())


def release_history(log: DataFrame) -> DataFrame:
    """List every entry with its position, trimmed status, table list and suffix."""
    parsed = rank_releases(log).withColumn("names", parse_table_info("table_info"))
    return parsed.select(
        "db_name",
        "position",
        "cohort_id",
        "run_start_time",
        trimmed_or_empty("status").alias("status"),
        join_table_names("names").alias("table_list"),
        first_suffix("table_info", "names").alias("suffix"),
    )


def release_statuses(log: DataFrame) -> DataFrame:
    """Return by ``db_name`` and ``suffix`` the newest entry's ``status``, and ``ever_rejected``."""
    # A join on the suffix implies a filter on it. The generator keeps that filter, and with it the
    # parsing, from moving below whatever narrowed the log.
    entries = log.select(
        "*",
        explode(array(first_suffix("table_info"))).alias("suffix"),
        trimmed_or_empty("status").alias("state"),
    )
    return aggregate(
        entries,
        ["db_name", "suffix"],
        "max_by(state, struct(run_start_time, cohort_id, status)) AS status",
        "bool_or(state = 'REJECTED') AS ever_rejected",
    )


def deciding_entries(log: DataFrame) -> DataFrame:
    """Reduce a log to the few entries that ``release_head`` can ever need, whatever is added."""
    return _latest_entries_per_role(log).select(
        "db_name", *(f"entry.{name}" for name in ENTRY_ORDER)
    )


def release_head(log: DataFrame) -> DataFrame:
    """Return each database's ``newest`` and ``following`` entry, and the newest's ``baseline``."""
    heads = aggregate(
        _latest_entries_per_role(log),
        ["db_name"],
        "sort_array(collect_list(entry), false) AS head",
        *_FALLBACK_AGGREGATES,
    )
    return heads.selectExpr(
        "*", "head[0] AS newest", "get(head, 1) AS following"
    ).selectExpr("db_name", "newest", "following", _BASELINE_SQL)


def review_release(log: DataFrame) -> DataFrame:
    """Return as ``review`` the newest entry with status QA of each database that has one."""
    return aggregate(
        _classify_entries(log.filter(_is_in_review())),
        ["db_name"],
        "max(entry) AS review",
    )


def baseline_release(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add to ``review_release`` the ``review_position``, ``following`` entry and ``baseline``."""
    around = aggregate(
        lookup(_classify_entries(log), reviews, ["db_name"]),
        ["db_name"],
        "first(review) AS review",
        "int(count_if(entry > review) + 1) AS review_position",
        """if(count_if(entry = review) > 1, first(review),
              max(entry) FILTER (WHERE entry < review)) AS following""",
        *_FALLBACK_AGGREGATES,
    )
    return around.selectExpr(
        "db_name", "review", "review_position", "following", _BASELINE_SQL
    )


def release_pairs(log: DataFrame) -> DataFrame:
    """Name the release under review and its baseline for each database that has a QA entry."""
    return baseline_release(log, review_release(log)).select(
        "db_name",
        "review_position",
        expr("review.cohort_id AS new_cohort_id"),
        first_suffix("review.table_info").alias("new_suffix"),
        expr("baseline.entry.cohort_id AS previous_cohort_id"),
        first_suffix("baseline.entry.table_info").alias("previous_suffix"),
        expr("baseline.rule AS baseline_rule"),
    )


def baseline_warnings(log: DataFrame) -> DataFrame:
    """List the reasons to distrust the comparison that ``release_pairs`` chose for a database.

    The baseline may be the 'SAME_RELEASE', 'NEWER' than the release under review, 'NEVER_LIVE' as
    far as the log tells, or 'NOT_AS_REPORTED': reports name the entry after the one under review.
    """
    pairs = baseline_release(log, review_release(log)).filter("baseline IS NOT NULL")
    described = pairs.withColumns(
        {
            "new_suffix": first_suffix("review.table_info"),
            "previous_suffix": first_suffix("baseline.entry.table_info"),
            "previous_status": trimmed_or_empty("baseline.entry.status"),
        }
    )
    warnings = """explode(array_compact(array(
        if(new_suffix = previous_suffix, 'SAME_RELEASE', NULL),
        if(baseline.entry > review, 'NEWER', NULL),
        if(previous_status NOT IN ('LATEST', 'ARCHIVED'), 'NEVER_LIVE', NULL),
        if(baseline.entry IS DISTINCT FROM following, 'NOT_AS_REPORTED', NULL)))) AS warning"""
    return described.selectExpr(
        "db_name", warnings, "new_suffix", "previous_suffix", "previous_status"
    )


def review_queue(log: DataFrame) -> DataFrame:
    """Describe the unbroken run of QA entries at the head of each log that starts with one."""
    # A QA entry and any other differ in status at the latest, so the manifest never decides.
    age = "struct(run_start_time, cohort_id, status)"
    settled = aggregate(
        log.filter(~_is_in_review()), ["db_name"], f"max({age}) AS settled"
    )
    waiting = lookup(log.filter(_is_in_review()), settled, ["db_name"], "left").filter(
        f"settled IS NULL OR {age} > settled"
    )
    queues = aggregate(
        waiting,
        ["db_name"],
        f"max(struct({', '.join(ENTRY_ORDER)})) AS newest",
        "count(*) AS waiting_entries",
        "min(run_start_time) AS waiting_since",
    )
    return queues.select(
        "db_name",
        "newest.cohort_id",
        first_suffix("newest.table_info").alias("suffix"),
        "waiting_entries",
        "waiting_since",
    )


def unchecked_releases(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Find releases that wait for review in a database for which no line is pending."""
    registered = registry.selectExpr("db_name", "true AS registered").distinct()
    return (
        review_queue(log)
        .join(get_pending_targets(registry), "db_name", "left_anti")
        .join(registered, "db_name", "left")
        .selectExpr(
            "db_name",
            "if(registered, 'MARKED_DONE', 'UNREGISTERED') AS reason",
            "cohort_id",
            "suffix",
            "waiting_entries",
            "waiting_since",
        )
    )
