"""Record-level analysis: diffs, duplicates and their causes, and samples for release review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS, SERIES_KEY, SNAPSHOT_KEY
from driftgate.functions.dates import utc_day_sql
from driftgate.functions.keys import SNAPSHOT_ID, key_hash, with_snapshot_id
from driftgate.functions.numbers import safe_pct
from driftgate.functions.text import normalize_code, quote_name
from driftgate.operators.comparison import (
    PAIR_KEY,
    ROW_COUNTS_PER_SIDE,
    ROW_SUMS_PER_SIDE,
    Comparison,
)
from driftgate.operators.events import CONTENT_PREFIX, PATIENT_IDENTIFIED
from driftgate.operators.frames import aggregate, pin, get_typed_aliases, union_by_name
from driftgate.operators.skew import (
    TASK_ROWS,
    split_by_group_key,
    lookup,
    top_n_per_group,
)

_RECORD_KEY = [*PAIR_KEY, *BUSINESS_KEY]


def record_diff(comparison: Comparison) -> DataFrame:
    """List the business keys that were 'added', 'removed' or 'changed' relative to the baseline.

    A key is changed if its rows differ as multisets, ignoring load timestamps. The comparison must
    have been read with ``content_columns``.
    """
    content_cols = get_typed_aliases(comparison.rows, CONTENT_PREFIX)
    per_key = aggregate(
        aggregate(comparison.rows, [*_RECORD_KEY, *content_cols], *ROW_COUNTS_PER_SIDE),
        _RECORD_KEY,
        "bool_or(new_rows != previous_rows) AS differs",
        *ROW_SUMS_PER_SIDE,
    )
    change_sql = """CASE WHEN previous_rows = 0 THEN 'added'
                     WHEN new_rows = 0 THEN 'removed'
                     ELSE 'changed' END AS change"""
    return comparison.named(
        per_key.filter("differs").selectExpr(
            *_RECORD_KEY, change_sql, "new_rows", "previous_rows"
        )
    )


def restated_columns(comparison: Comparison) -> DataFrame:
    """For each column, count the records whose value was ``filled``, ``emptied`` or ``altered``.

    Only keys with exactly one row in each release (``matched_records``) are compared. The
    comparison must have been read with ``named_cells``.
    """
    matched = aggregate(
        comparison.rows,
        [*BUSINESS_KEY, *PAIR_KEY],
        "any_value(cells) FILTER (WHERE is_new) AS now",
        "any_value(cells.value) FILTER (WHERE is_previous) AS was",
        *ROW_COUNTS_PER_SIDE,
    ).filter("new_rows = 1 AND previous_rows = 1")
    counts = aggregate(
        matched.selectExpr(*PAIR_KEY, "inline(arrays_zip(now, was))"),
        [*PAIR_KEY, expr("now.name AS column_name")],
        "count_if(was IS NULL AND now.value IS NOT NULL) AS filled",
        "count_if(was IS NOT NULL AND now.value IS NULL) AS emptied",
        "count_if(was != now.value) AS altered",
        "count(*) AS matched_records",
    )
    restated_pct = safe_pct(expr("filled + emptied + altered"), "matched_records")
    return comparison.named(counts.withColumn("restated_pct", restated_pct))


def claim_runout(comparison: Comparison) -> DataFrame:
    """Count a release's added records by load lag in calendar months.

    ``cumulative_pct`` shows how many months of runout are needed before a month can be considered
    complete. Each record uses its earliest business date and load timestamp, and is excluded if
    either is missing.
    """
    records = aggregate(
        comparison.rows,
        _RECORD_KEY,
        "bool_or(is_previous) AS known",
        "min(business_date) AS day",
        "min(loaded_at) AS loaded_at",
    )
    load_date_sql = utc_day_sql("loaded_at")
    lag_sql = f"12 * (year({load_date_sql}) - year(day)) + month({load_date_sql}) - month(day)"
    lag_counts = aggregate(
        records.filter("NOT known AND day IS NOT NULL AND loaded_at IS NOT NULL"),
        [*PAIR_KEY, expr(f"{lag_sql} AS months_late")],
        "count(*) AS added_records",
    )
    running_total = expr(
        "sum(added_records) OVER (PARTITION BY pair_id ORDER BY months_late)"
    )
    total = expr("sum(added_records) OVER (PARTITION BY pair_id)")
    return comparison.named(
        lag_counts.withColumn("cumulative_pct", safe_pct(running_total, total))
    )


def duplicate_causes(comparison: Comparison) -> DataFrame:
    """Count the new release's duplicate keys by ``cause`` and whether they are ``inherited``.

    The causes are 'missing_id' (null event id), 'identical' (exact copies), 'reloaded' (different
    load timestamps) and 'conflicting' (different content). The comparison must have been read with
    ``content_columns``.
    """
    new_content_cols = [
        expr(f"if(is_new, {name}, NULL) AS {name}")
        for name in get_typed_aliases(comparison.rows, CONTENT_PREFIX)
    ]
    variants = aggregate(
        comparison.rows,
        [*_RECORD_KEY, *new_content_cols],
        *ROW_COUNTS_PER_SIDE,
        "count(loaded_at) FILTER (WHERE is_new) AS timed_rows",
        "min(loaded_at) FILTER (WHERE is_new) < max(loaded_at) FILTER (WHERE is_new) AS spread",
    )
    per_key = aggregate(
        variants,
        _RECORD_KEY,
        "count_if(new_rows > 0) AS variants",
        "bool_or(spread OR timed_rows NOT IN (0, new_rows)) AS times_differ",
        *ROW_SUMS_PER_SIDE,
    )
    classified = per_key.filter("new_rows > 1").selectExpr(
        *PAIR_KEY,
        """CASE WHEN event_id IS NULL THEN 'missing_id'
                WHEN variants > 1 THEN 'conflicting'
                WHEN times_differ THEN 'reloaded'
                ELSE 'identical' END AS cause""",
        "previous_rows > 1 AS inherited",
        "new_rows",
    )
    return comparison.named(
        aggregate(
            classified,
            [*PAIR_KEY, "cause", "inherited"],
            "count(*) AS duplicate_keys",
            "sum(new_rows) AS duplicate_rows",
        )
    )


def rekeyed_duplicates(events: DataFrame) -> DataFrame:
    """Find claims in a snapshot with the same patient, date, provider and code but different ids.

    Rows with any of these missing, or with a placeholder patient, are inconclusive and excluded.
    """
    not_null_sql = (
        "event_id IS NOT NULL AND business_date IS NOT NULL AND provider_id IS NOT NULL"
    )
    claims = (
        events.filter(f"{not_null_sql} AND {PATIENT_IDENTIFIED}")
        .withColumn("code", normalize_code("code"))
        .filter("code != ''")
    )
    return aggregate(
        claims,
        [*SNAPSHOT_KEY, *PATIENT_COLUMNS, "business_date", "provider_id", "code"],
        "count(DISTINCT event_id) AS event_ids",
        "min(event_id) AS first_event_id",
        "count(*) AS row_count",
    ).filter("event_ids > 1")


def shared_event_ids(events: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Find event ids shared by multiple identified patients within a snapshot.

    The business key includes the patient, so the duplicate check treats these as distinct claims.
    Each task processes about ``task_rows`` events, which bounds memory without changing the result.
    """
    event_key = [*SNAPSHOT_KEY, "event_id"]
    identified = events.filter(f"event_id IS NOT NULL AND {PATIENT_IDENTIFIED}")
    return union_by_name(
        aggregate(
            aggregate(split_df, [*event_key, *PATIENT_COLUMNS], "count(*) AS copies"),
            event_key,
            "count(*) AS patients",
            "sum(copies) AS row_count",
        )
        for split_df in split_by_group_key(
            identified.select(*event_key, *PATIENT_COLUMNS), ["event_id"], task_rows
        )
    ).filter("patients > 1")


def sample_new_keys(
    comparison: Comparison, sample_size: int = 5, seed: str = "review"
) -> DataFrame:
    """Sample ``sample_size`` new business keys per ``pair_id`` and feed, with a ``candidates`` count.

    The keys with the smallest hashes are selected, so the sample is deterministic and every key is
    equally likely regardless of its row count.
    """
    distinct_keys = comparison.rows.selectExpr(
        *_RECORD_KEY, "if(is_previous, NULL, feed) AS feed", "is_previous"
    ).distinct()
    in_baseline_sql = (
        f"bool_or(is_previous) OVER (PARTITION BY {', '.join(BUSINESS_KEY + PAIR_KEY)})"
    )
    new_keys = distinct_keys.selectExpr(
        "*", f"{in_baseline_sql} AS in_baseline"
    ).filter("NOT in_baseline")
    feed_key = [*PAIR_KEY, "feed"]
    sample = top_n_per_group(
        new_keys,
        feed_key,
        [key_hash(["feed", *BUSINESS_KEY], seed), *BUSINESS_KEY],
        sample_size,
    )
    sample_with_counts = lookup(
        sample, aggregate(new_keys, feed_key, "count(*) AS candidates"), feed_key
    )
    return sample_with_counts.selectExpr(*feed_key, *BUSINESS_KEY, "candidates")


def build_version_history(
    df: DataFrame, series: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version and run of consecutive releases.

    Each version is shuffled once, with the set of release positions it appears in. That set is
    bounded by the length of the series, however many duplicate rows the version has.
    """
    materialized = pin(series)
    positions = materialized.for_join(
        with_snapshot_id(materialized.frame).selectExpr(*SNAPSHOT_ID, "position")
    )
    version_positions = aggregate(
        with_snapshot_id(df).join(positions, SNAPSHOT_ID),
        [*version_cols, *SERIES_KEY],
        "sort_array(collect_set(position)) AS held",
    )
    intervals = version_positions.selectExpr(
        "*",
        "filter(held, (position, i) -> get(held, i - 1) IS DISTINCT FROM position - 1) AS opens",
        "filter(held, (position, i) -> get(held, i + 1) IS DISTINCT FROM position + 1) AS closes",
    ).selectExpr(
        *SERIES_KEY, *map(quote_name, version_cols), "inline(arrays_zip(opens, closes))"
    )
    suffixes_sql = (
        "sort_array(collect_list(struct(position, suffix))).suffix AS suffixes"
    )
    return intervals.join(
        materialized.for_join(aggregate(materialized.frame, SERIES_KEY, suffixes_sql)),
        SERIES_KEY,
    ).selectExpr(
        *SERIES_KEY,
        *map(quote_name, version_cols),
        "element_at(suffixes, opens) AS first_suffix",
        "element_at(suffixes, closes) AS last_suffix",
        "closes - opens + 1 AS releases",
        "closes = array_size(suffixes) AS is_current",
    )
