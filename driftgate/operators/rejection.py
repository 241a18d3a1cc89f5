"""Estimate the probability that a release will be rejected, based on past review decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS, RELEASE_KEY
from driftgate.functions.dates import utc_day_sql
from driftgate.functions.keys import SNAPSHOT_ID, key_hash, with_snapshot_id
from driftgate.operators.catalog import SERIES_WINDOW_SQL
from driftgate.operators.estimates import THETA_BITS
from driftgate.operators.frames import aggregate
from driftgate.operators.history import join_series_metrics

_NULL_CHECK_COLUMNS = [
    *BUSINESS_KEY,
    "business_date",
    "feed",
    "provider_id",
    "code",
    "paid_cents",
]

# Degradation relative to the previous snapshot (``was``), from 0 to 1. Features are one-sided
# because a release that fixes a defect shows the same change in the opposite direction.
RISK_FEATURES = {
    "rows_lost": "1 - try_divide(now.events, was.events)",
    "patients_lost": "1 - try_divide(now.patients, was.patients)",
    "feeds_lost": "1 - try_divide(now.feeds, was.feeds)",
    "duplicates_gained": "now.repeated - was.repeated",
    "nulls_gained": "array_max(zip_with(now.nulls, was.nulls, (a, b) -> a - b))",
    "amounts_moved": "1 - exp(-abs(now.log_amount - was.log_amount))",
    "dates_stalled": "int(now.newest <= was.newest)",
}

# Feature values below the first edge are negligible; values at or above the second are severe.
FEATURE_BIN_EDGES = (0.02, 0.1)


def _compute_snapshot_stats(series: DataFrame, events: DataFrame) -> DataFrame:
    """Compute per-snapshot statistics in one scan, independent of row order.

    Theta sketches are accurate enough for ``FEATURE_BIN_EDGES``, and logarithms are summed as
    integers to keep the result deterministic.
    """

    def approx_distinct_sql(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {THETA_BITS}))"

    hashed = with_snapshot_id(events).withColumns(
        {"patient_hash": key_hash(PATIENT_COLUMNS), "key_hash": key_hash(BUSINESS_KEY)}
    )
    null_rates_sql = ", ".join(
        f"count_if({name} IS NULL) / count(*)" for name in _NULL_CHECK_COLUMNS
    )
    key_count_sql = approx_distinct_sql("if(is_keyed, key_hash, NULL)")
    scaled_log_sum_sql = "sum(bigint(1000 * ln(paid_cents)))"
    stats = aggregate(
        hashed,
        SNAPSHOT_ID,
        "count(*) AS events",
        f"{approx_distinct_sql('if(has_patient, patient_hash, NULL)')} AS patients",
        f"{approx_distinct_sql('feed')} AS feeds",
        f"1 - try_divide({key_count_sql}, count_if(is_keyed)) AS repeated",
        f"try_divide({scaled_log_sum_sql}, 1000 * count_if(paid_cents > 0)) AS log_amount",
        f"max(business_date) FILTER (WHERE business_date <= {utc_day_sql('loaded_at')}) AS newest",
        f"array({null_rates_sql}) AS nulls",
    )
    joined = join_series_metrics(series, stats, ["events", "patients", "feeds"])
    return joined.selectExpr(
        *series.columns, f"struct({', '.join(stats.columns)}) AS now"
    )


def compute_release_features(series: DataFrame, events: DataFrame) -> DataFrame:
    """For each release with a predecessor, return each risk feature's maximum across its tables."""
    lagged_stats = _compute_snapshot_stats(series, events).selectExpr(
        "*", f"lag(now) {SERIES_WINDOW_SQL} AS was"
    )
    max_exprs = (
        f"greatest(max({expr}), 0D) AS {name}" for name, expr in RISK_FEATURES.items()
    )
    return aggregate(
        lagged_stats.filter("previous_suffix IS NOT NULL"), RELEASE_KEY, *max_exprs
    )


def with_labels(releases: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add a ``label`` column: 1 for rejected releases, 0 for those that went live, else null."""
    label_sql = "CASE WHEN status = 'REJECTED' THEN 1 WHEN status IN ('ARCHIVED', 'LATEST') THEN 0 END"
    joined = releases.join(statuses, ["db_name", "suffix"], "left")
    return joined.selectExpr(*releases.columns, f"{label_sql} AS label")


def score_rejection_risk(labelled_releases: DataFrame) -> DataFrame:
    """Score each release's ``risk`` with a naive Bayes model over its binned features.

    The model is a table of counts with Laplace smoothing. Subtracting a database's own counts from
    the totals gives the exact leave-one-database-out model. No release is therefore scored using
    labels from its own database, and all of these models are trained in a single pass.
    """

    def out_of_fold_count_sql(label: int, partition_by: str) -> str:
        count_prefix = f"count_if(label = {label}) OVER (PARTITION BY {partition_by}"
        return f"{count_prefix}) - {count_prefix}, db_name)"

    bin_exprs = (
        " + ".join(f"int({name} >= {edge})" for edge in FEATURE_BIN_EDGES)
        for name in RISK_FEATURES
    )
    counts = labelled_releases.selectExpr(
        *RELEASE_KEY,
        "label",
        f"posexplode(array({', '.join(bin_exprs)})) AS (symptom, grade)",
    ).selectExpr(
        "*",
        f"{out_of_fold_count_sql(1, 'symptom')} AS rejected",
        f"{out_of_fold_count_sql(0, 'symptom')} AS accepted",
        f"{out_of_fold_count_sql(1, 'symptom, grade')} AS rejected_alike",
        f"{out_of_fold_count_sql(0, 'symptom, grade')} AS accepted_alike",
    )
    num_bins = len(FEATURE_BIN_EDGES) + 1
    log_likelihood_ratio = f"""ln((rejected_alike + 1) / (rejected + {num_bins}))
                 - ln((accepted_alike + 1) / (accepted + {num_bins}))"""
    prior_log_odds = "ln((max(rejected) + 1) / (max(accepted) + 1))"
    log_odds = f"{prior_log_odds} + sum(CAST({log_likelihood_ratio} AS decimal(18,12)))"
    return aggregate(
        counts, [*RELEASE_KEY, "label"], f"1 / (1 + exp(-({log_odds}))) AS risk"
    )
