"""Dataset discovery from the catalog, and reconciliation with the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftgate.columns import RELEASE_KEY, TARGET_KEY
from driftgate.functions.text import quote_name, quote_text
from driftgate.operators.catalog import list_catalog_snapshots
from driftgate.operators.frames import aggregate, union_by_name
from driftgate.operators.registry import classify_lines
from driftgate.operators.skew import add_row_numbers
from driftgate.profiles import BUILT_IN_PROFILES, Profile

# A release matches a profile if it has more than this fraction of the profile's required tables.
MIN_MATCH_RATIO = 0.5

_FINDING_SQL = """
    CASE WHEN line_no IS NULL THEN 'UNREGISTERED'
         WHEN suffix IS NULL THEN 'NO_TABLES'
         WHEN found_profile IS NULL THEN 'UNRECOGNISED'
         WHEN declared_profile IS DISTINCT FROM found_profile THEN 'PROFILE_DIFFERS'
         ELSE 'OK'
    END AS finding"""


def discover_targets(
    registry: DataFrame,
    catalog: DataFrame,
    profiles: Sequence[Profile] = BUILT_IN_PROFILES,
) -> DataFrame:
    """Infer ``found_profile`` from the latest release of each target in the registry or catalog.

    Ties are broken by profile name. ``missing_tables`` lists the profile's required tables that the
    release lacks. ``finding`` compares the profile with the ``declared_profile`` on the target's
    first registry line.
    """
    snapshots_df = list_catalog_snapshots(
        catalog, [table for profile in profiles for table in profile.tables]
    )
    table_names_sql = "collect_set(table_name) AS held"
    releases_df = aggregate(
        snapshots_df, RELEASE_KEY, "max(created_at) AS at", table_names_sql
    )
    latest_df = aggregate(
        releases_df, TARGET_KEY, "max(struct(at, suffix, held)) AS last"
    )
    candidates_sql = ", ".join(map(_profile_match_sql, profiles))
    best_match_sql = f"array_min(filter(array({candidates_sql}), candidate -> -candidate.misfit > {MIN_MATCH_RATIO})) AS best"
    matches_df = latest_df.selectExpr(*TARGET_KEY, "last.suffix", best_match_sql)
    registered_df = classify_lines(registry).filter("disposition != 'REPEATED'")
    return (
        registered_df.join(matches_df, TARGET_KEY, "full")
        .selectExpr(
            *TARGET_KEY,
            "line_no",
            "profile AS declared_profile",
            "suffix",
            "best.name AS found_profile",
            "coalesce(best.missing, array()) AS missing_tables",
        )
        .selectExpr("*", _FINDING_SQL)
    )


def build_proposed_registry(registry: DataFrame, discovered_df: DataFrame) -> DataFrame:
    """Return the registry with the inferred profiles applied and unregistered targets appended."""
    corrections_df = discovered_df.filter("finding = 'PROFILE_DIFFERS'")
    corrected_df = registry.join(
        corrections_df.selectExpr("line_no", "found_profile AS _found"),
        "line_no",
        "left",
    ).selectExpr("* EXCEPT (fabric, _found)", "coalesce(_found, fabric) AS fabric")
    max_line_no = registry.selectExpr("coalesce(max(line_no), 0)").first()[0]
    numbered_df = add_row_numbers(
        discovered_df.filter("finding = 'UNREGISTERED'"), ["finding"], TARGET_KEY
    )
    line_no_sql = f"position + {max_line_no}L AS line_no"
    new_entries_df = numbered_df.selectExpr(
        line_no_sql, *TARGET_KEY, "found_profile AS fabric"
    )
    return union_by_name([corrected_df, new_entries_df]).select(
        *map(quote_name, registry.columns)
    )


def _profile_match_sql(profile: Profile) -> str:
    required_tables = sorted(
        table.name for table in profile.tables if not table.optional
    )
    missing_sql = (
        f"array_except(array({', '.join(map(quote_text, required_tables))}), last.held)"
    )
    negated_ratio_sql = f"try_divide(array_size({missing_sql}) - {len(required_tables)}, {len(required_tables)})"
    return f"struct({negated_ratio_sql} AS misfit, {quote_text(profile.name)} AS name, {missing_sql} AS missing)"
