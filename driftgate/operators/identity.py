"""Identity resolution for token pairs. Counting raw pairs overcounts people whose tokens change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftgate.columns import PLACEHOLDER_TOKEN, TOKEN_COLUMNS
from driftgate.operators.comparison import PAIR_KEY, Comparison
from driftgate.operators.components import connected_components
from driftgate.operators.frames import aggregate
from driftgate.operators.skew import lookup
from driftgate.session import checkpoint


def link_token_pairs(events: DataFrame) -> DataFrame:
    """Assign the same ``group_id`` to distinct token pairs transitively linked by shared tokens.

    Null and placeholder tokens never link, and pairs with no other token are dropped. Tokens are
    namespaced as '1:<token>' and '2:<token>', so a first token never matches a second token. The
    smallest namespaced token in a group is its id.
    """
    first_sql, second_sql = (
        f"concat('{position}:', nullif({token_col}, '{PLACEHOLDER_TOKEN}'))"
        for position, token_col in enumerate(TOKEN_COLUMNS, start=1)
    )
    pairs = (
        events.selectExpr(*TOKEN_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            f"least({first_sql}, {second_sql}) AS node",
            f"greatest({first_sql}, {second_sql}) AS via",
        )
        .filter("node IS NOT NULL")
    )
    # Pairs with the same second token share an anchor node. Most pairs are their own anchor and add
    # no edge, so connected components only iterates over people whose tokens changed.
    anchored = checkpoint(
        lookup(pairs, aggregate(pairs, ["via"], "min(node) AS anchor"), ["via"])
    )
    roots = connected_components(anchored.select("node", "anchor")).toDF(
        "anchor", "root"
    )
    return lookup(anchored, roots, ["anchor"], "left").selectExpr(
        *TOKEN_COLUMNS, "coalesce(root, anchor) AS group_id"
    )


def with_group_sizes(linked_pairs: DataFrame) -> DataFrame:
    """Add ``group_pairs``, the number of pairs per group, to the output of ``link_token_pairs``."""
    sizes = aggregate(linked_pairs, ["group_id"], "count(*) AS group_pairs")
    return lookup(linked_pairs, sizes, ["group_id"])


def linked_patient_churn(comparison: Comparison, linked_pairs: DataFrame) -> DataFrame:
    """Count retained, added and lost persons, and lost token pairs linked to a retained person."""
    presence_exprs = (
        "bool_or(is_new) AS is_new",
        "bool_or(is_previous) AS is_previous",
    )
    token_pairs = aggregate(
        comparison.rows, [*PAIR_KEY, *TOKEN_COLUMNS], *presence_exprs
    )
    persons = aggregate(
        lookup(token_pairs, linked_pairs, TOKEN_COLUMNS),
        [*PAIR_KEY, "group_id"],
        "count_if(NOT is_new) AS lost_pairs",
        *presence_exprs,
    )
    counts = aggregate(
        persons,
        PAIR_KEY,
        "count_if(is_new AND is_previous) AS kept_persons",
        "count_if(NOT is_previous) AS added_persons",
        "count_if(NOT is_new) AS lost_persons",
        "sum(lost_pairs) AS lost_pairs",
        "sum(if(is_new, lost_pairs, 0)) AS relinked_pairs",
    )
    return comparison.for_every_pair(counts)
