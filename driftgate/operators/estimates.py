"""Fast approximate metrics with stated error bounds. None shuffles a row per event or patient."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    theta_sketch_agg,
    when,
)

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS, SERIES_KEY, SNAPSHOT_KEY
from driftgate.functions.keys import (
    SNAPSHOT_ID,
    key_fraction,
    key_hash,
    with_snapshot_id,
)
from driftgate.functions.numbers import change_pct
from driftgate.operators.catalog import SERIES_WINDOW_SQL
from driftgate.operators.frames import aggregate
from driftgate.operators.history import join_series_metrics

# 2^18 HyperLogLog registers have a standard error of 0.2 %, a tenth of the usual alert threshold.
HLL_BITS = 18

# A theta sketch of 2^15 hashes takes at most 512 kB and has a standard error of 0.55 %.
THETA_BITS = 15

PERCENTILES = (5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 4_000


def _patient_hash() -> Column:
    return when(col("has_patient"), key_hash(PATIENT_COLUMNS))


def approx_patient_drift(series: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate each snapshot's patient count to within 1 %, and its change from the previous one."""
    estimate = hll_sketch_estimate(hll_sketch_agg(_patient_hash(), HLL_BITS))
    by_snapshot = with_snapshot_id(events).groupBy(*SNAPSHOT_ID)
    counts_df = by_snapshot.agg(
        expr("count(*) AS row_count"), estimate.alias("patient_estimate")
    )
    measures = ["row_count", "patient_estimate"]
    delta_pct = change_pct(
        "patient_estimate", expr(f"lag(patient_estimate) {SERIES_WINDOW_SQL}")
    )
    return join_series_metrics(series, counts_df, measures).select(
        *SNAPSHOT_KEY,
        "previous_suffix",
        *measures,
        delta_pct.alias("delta_pct_estimate"),
    )


def patient_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size theta ``sketch`` of the patients in each snapshot."""
    sketch = theta_sketch_agg(_patient_hash(), THETA_BITS)
    return events.groupBy(*SNAPSHOT_KEY).agg(sketch.alias("sketch"))


def patient_retention(sketches: DataFrame) -> DataFrame:
    """Estimate the patient union and overlap for every pair of releases of a table.

    Only the few ``patient_sketches`` rows per series are self-joined, regardless of snapshot size.
    """
    left_df, right_df = (
        sketches.selectExpr(
            *SERIES_KEY, f"suffix AS suffix_{side}", f"sketch AS {side}"
        )
        for side in ("a", "b")
    )
    union_sql = (
        f"theta_sketch_estimate(theta_union(a, b, {THETA_BITS})) AS union_estimate"
    )
    intersection_sql = (
        "least(theta_sketch_estimate(theta_intersection(a, b)), union_estimate)"
    )
    return (
        left_df.join(right_df, SERIES_KEY)
        .filter("suffix_a < suffix_b")
        .selectExpr("*", union_sql)
        .selectExpr(
            *SERIES_KEY,
            "suffix_a",
            "suffix_b",
            "union_estimate",
            f"{intersection_sql} AS shared_estimate",
        )
    )


def sampled_duplicate_rate(events: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Estimate each snapshot's duplicate rows by sampling one in ``sampling_factor`` business keys.

    Keys are sampled by hash, so either all or none of a key's rows are included. Unsampled rows
    have their key nulled and are only counted, reducing to one shuffled row per task and snapshot.
    """
    flagged_df = events.withColumn(
        "sampled", key_fraction([*SNAPSHOT_KEY, *BUSINESS_KEY]) < 1 / sampling_factor
    )
    key_columns = [
        expr(f"if(sampled, {name}, NULL) AS {name}") for name in BUSINESS_KEY
    ]
    return aggregate(
        aggregate(
            flagged_df, [*SNAPSHOT_KEY, "sampled", *key_columns], "count(*) AS copies"
        ),
        SNAPSHOT_KEY,
        "sum(copies) AS total_rows",
        "count_if(sampled) AS sampled_keys",
        f"{int(sampling_factor)} * sum(if(sampled AND copies > 1, copies, 0)) AS duplicate_rows_estimate",
    )


def frequent_patient_values(events: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find patient values, including nulls, that occur in at least ``min_support`` of a table's rows.

    Values below half that frequency are never reported. Counts come from a frequent-items sketch
    sized to keep the worst-case error below a tenth of ``min_support``.
    """
    patient_schema = events.select(*PATIENT_COLUMNS).schema
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    frequent_df = aggregate(
        events,
        ["table_name"],
        "count(*) AS table_rows",
        f"approx_top_k(to_json(struct({', '.join(PATIENT_COLUMNS)})), {top_k}, {max_items_tracked}) AS top",
    )
    return (
        frequent_df.selectExpr(
            "table_name", "table_rows", "inline(top) AS (value, row_estimate)"
        )
        .filter(col("row_estimate") >= col("table_rows") * (0.75 * min_support))
        .withColumn("patient", from_json("value", patient_schema))
        .selectExpr("table_name", "patient.*", "table_rows", "row_estimate")
    )


def amount_quantile_drift(
    series: DataFrame, events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of each snapshot's paid amounts, alongside the previous snapshot's."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_df = aggregate(
        with_snapshot_id(events.filter("paid_cents IS NOT NULL")),
        SNAPSHOT_ID,
        "count(*) AS value_count",
        f"percentile_approx(paid_cents, array({fractions_sql}), {QUANTILE_ACCURACY}) AS amounts",
    )
    explode_percentiles_sql = (
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, percentile)"
    )
    return (
        join_series_metrics(series, quantiles_df)
        .selectExpr("*", f"lag(amounts) {SERIES_WINDOW_SQL} AS previous_amounts")
        .filter("amounts IS NOT NULL")
        .selectExpr("*", explode_percentiles_sql)
        .selectExpr(
            *SNAPSHOT_KEY,
            "percentile",
            "value_count",
            "previous_suffix",
            "amounts[place] AS paid_cents",
            "previous_amounts[place] AS previous_paid_cents",
        )
    )
