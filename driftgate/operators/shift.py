"""Detect distribution shift by finding columns that distinguish a new release from its baseline.

This is a classifier two-sample test (Lopez-Paz and Oquab, ICLR 2017). For the patient, every other
column and every pair of coarse features, a model is trained on two thirds of the business keys to
learn which values are more common in the new release, then evaluated on the remaining third. A
balanced accuracy of 0.5 means that the columns carry no signal. The models are frequency tables, so
training and evaluation for all targets, tables and combinations run as aggregations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftgate.columns import BUSINESS_KEY, PATIENT_COLUMNS
from driftgate.functions.keys import key_fraction
from driftgate.functions.text import is_in_sql
from driftgate.operators.comparison import PAIR_KEY, Comparison
from driftgate.operators.events import PATIENT_IDENTIFIED
from driftgate.operators.frames import aggregate, union_by_name

HELD_OUT_SHARE = 1 / 3

_MAGNITUDE_SQL = "sign(paid_cents) * pow(2, floor(log2(abs(double(paid_cents)))))"

# These features are also evaluated in pairs, so they need low cardinality: amounts are bucketed by
# powers of two. Load time is excluded from all models because it leaks the label.
FEATURES = {
    "feed": "feed",
    "code": "code",
    "quarter": "trunc(business_date, 'quarter')",
    "amount": f"coalesce(try_cast({_MAGNITUDE_SQL} AS bigint), paid_cents)",
    "unknowns": f"""concat_ws(' ', if(event_id IS NULL, 'id', NULL),
                              if({PATIENT_IDENTIFIED}, NULL, 'patient'),
                              if(provider_id IS NULL, 'provider', NULL))""",
}

_SPLIT_CONDITIONS = {
    "train_new": "is_new AND NOT held_out",
    "train_previous": "is_previous AND NOT held_out",
    "test_new": "is_new AND held_out",
    "test_previous": "is_previous AND held_out",
}
_SPLIT_COUNTS = [
    f"count_if({condition}) AS {name}" for name, condition in _SPLIT_CONDITIONS.items()
]


def release_shift(comparison: Comparison) -> DataFrame:
    """Rank each table's combinations of ``columns`` by the held-out ``accuracy`` of their model.

    ``gain`` is a combination's improvement over its best single column, or a single column's
    improvement over chance. ``telling_values`` holds the values whose share of the training rows
    differs most between releases, and is reported with both shares. Tables with an empty train or
    test split in either release are omitted. The comparison must have been read with
    ``named_cells``.
    """
    scores_df = _scores(_compute_value_shares(comparison))
    accuracy_map = "map_from_entries(collect_list(struct(members, accuracy)) OVER (PARTITION BY pair_id))"
    best_single_accuracy = (
        "array_max(transform(members, member -> try_element_at(alone, array(member))))"
    )
    rank_window = (
        "PARTITION BY pair_id ORDER BY accuracy DESC, array_size(members), members"
    )
    return comparison.named(
        scores_df.selectExpr("*", f"{accuracy_map} AS alone").selectExpr(
            *PAIR_KEY,
            f"row_number() OVER ({rank_window}) AS position",
            "array_join(members, '+') AS columns",
            "accuracy",
            f"round(accuracy - if(array_size(members) = 1, 0.5, {best_single_accuracy}), 6) AS gain",
            "held_out_rows",
            "telling.cell AS telling_values",
            "round(100 * telling.new_share, 2) AS new_pct",
            "round(100 * telling.previous_share, 2) AS previous_pct",
        )
    )


def _compute_value_shares(comparison: Comparison) -> DataFrame:
    """Compute the relative frequency of each value, or pair of values, in the four splits.

    A record present in both releases gets the same train/test assignment in each.
    """
    split_df = comparison.rows.withColumn(
        "held_out", key_fraction(BUSINESS_KEY) < HELD_OUT_SHARE
    )
    features = [
        expr(f"{expression} AS {name}") for name, expression in FEATURES.items()
    ]
    feature_counts_df = aggregate(split_df, [*PAIR_KEY, *features], *_SPLIT_COUNTS)
    totals_df = aggregate(
        feature_counts_df,
        PAIR_KEY,
        *(f"sum({name}) AS all_{name}" for name in _SPLIT_CONDITIONS),
    )
    nonzero_totals_df = totals_df.filter(
        " AND ".join(f"all_{name} > 0" for name in _SPLIT_CONDITIONS)
    )
    value_counts_df = union_by_name(
        [_count_feature_values(feature_counts_df), _count_column_values(split_df)]
    )
    return value_counts_df.join(
        comparison.sides.for_join(nonzero_totals_df), PAIR_KEY
    ).selectExpr(
        *PAIR_KEY,
        "combination",
        "cell",
        "all_test_new + all_test_previous AS held_out_rows",
        *(f"{name} / all_{name} AS {name}" for name in _SPLIT_CONDITIONS),
    )


def _count_feature_values(feature_counts_df: DataFrame) -> DataFrame:
    grouping_sets = [
        [*PAIR_KEY, *names] for size in (1, 2) for names in combinations(FEATURES, size)
    ]
    grouped_names_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in FEATURES
    )
    value_counts_df = feature_counts_df.groupingSets(
        grouping_sets, *PAIR_KEY, *FEATURES
    ).agg(
        expr(f"concat_ws('+', {grouped_names_sql}) AS combination"),
        *(expr(f"sum({name}) AS {name}") for name in _SPLIT_CONDITIONS),
    )
    labels_sql = ", ".join(
        f"if(contains(combination, '{name}'), '{name}=' || coalesce(string({name}), 'null'), NULL)"
        for name in FEATURES
    )
    return value_counts_df.selectExpr(
        *PAIR_KEY,
        "combination",
        f"concat_ws(', ', {labels_sql}) AS cell",
        *_SPLIT_CONDITIONS,
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count the exact values of the patient key and of each column not in ``FEATURES``."""
    patient_struct = f"struct('patient' AS name, to_json(struct({', '.join(PATIENT_COLUMNS)})) AS value)"
    unpivoted_df = df.selectExpr("*", f"inline(array_append(cells, {patient_struct}))")
    group_columns = map(
        expr, ("name AS combination", "name || '=' || coalesce(value, 'null') AS cell")
    )
    return aggregate(
        unpivoted_df.filter(f"NOT {is_in_sql('name', FEATURES)}"),
        [*PAIR_KEY, *group_columns],
        *_SPLIT_COUNTS,
    )


def _scores(shares_df: DataFrame) -> DataFrame:
    """Compute the balanced accuracy of each column combination.

    A value predicts the release where its training share was higher. Unseen values score at chance.
    """
    contribution_sql = "CAST(sign(train_new - train_previous) * (test_new - test_previous) AS decimal(20,18))"
    share_diff_sql = """struct(abs(train_new - train_previous), cell,
                        train_new AS new_share, train_previous AS previous_share)"""
    scores_df = aggregate(
        shares_df,
        [*PAIR_KEY, "combination", "held_out_rows"],
        f"round(0.5 + double(sum({contribution_sql})) / 4, 6) AS accuracy",
        f"max({share_diff_sql}) AS telling",
    )
    return scores_df.selectExpr("*", "split(combination, '[+]') AS members")
