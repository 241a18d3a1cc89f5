"""Assign checks to targets and validate their required inputs against the catalog."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from driftgate.checkbook import (
    DUPLICATES,
    FRESHNESS,
    STANDARD_CHECKS,
    VOLUME,
    CheckBook,
)
from driftgate.columns import SNAPSHOT_KEY, TARGET_KEY
from driftgate.failures import (
    CHECK_FAILED,
    MISSING_COLUMN,
    MISSING_TABLE,
    NO_DEFINITION,
)
from driftgate.functions.text import is_in_sql
from driftgate.operators.frames import aggregate, create_local_df, add_missing_columns
from driftgate.profiles import Profile, Table

CHECK_KEY = [*TARGET_KEY, "check_name"]

_REQUIREMENTS_SCHEMA = (
    "owner string, check_name string, kind string, table_name string, version string, "
    "needed array<string>, optional boolean, "
    "spec struct<number: int, prefix: string, test: string, counts_entities: boolean, "
    "null_when_clean: boolean>"
)

# If a check has multiple errors, report the first in the priority order below.
_QUALIFIED_TABLE_SQL = "concat_ws('.', db_name, schema_name, object_name)"
_MISSING_COLUMNS_SQL = "array_join(array_except(needed, column_names), ', ')"
_ERROR_SQL = f"""
    min(CASE WHEN kind IS NULL THEN array('1', '{NO_DEFINITION}',
                  format_string('profile %s defines no check %s', profile, check_name))
             WHEN NOT optional AND column_names IS NULL THEN array('2', '{MISSING_TABLE}',
                  format_string('there is no table %s', {_QUALIFIED_TABLE_SQL}))
             WHEN NOT (optional OR complete) AND fault IS NULL THEN array('3', '{MISSING_COLUMN}',
                  format_string('table %s has no column %s', {_QUALIFIED_TABLE_SQL}, {_MISSING_COLUMNS_SQL}))
             WHEN fault IS NOT NULL THEN array('4', '{CHECK_FAILED}',
                  format_string('table %s cannot be read: %s', {_QUALIFIED_TABLE_SQL}, fault))
        END) OVER (PARTITION BY {", ".join(CHECK_KEY)}) AS problem"""


def numbered_tables(checkbook: CheckBook) -> list[Table]:
    """Return the distinct tables of the checkbook's profiles, indexed by ``spec.number``."""
    return list(
        dict.fromkeys(
            table for profile in checkbook.profiles for table in profile.tables
        )
    )


def _snapshot_requirements(check_name: str, table: Table) -> dict[str, tuple[str, ...]]:
    """Return the columns that a standard check requires from each version of a table."""
    if check_name == VOLUME:
        return {"new": table.entity, "previous": table.entity}
    if check_name == FRESHNESS and table.dates:
        return {"new": table.dates, "previous": table.dates}
    if check_name == DUPLICATES and table.key:
        return {"new": table.key}
    return {}


def _profile_requirements(
    check_name: str, profile: Profile, tables: list[Table]
) -> Iterator[tuple]:
    version_labels = {"new": profile.new_label, "previous": profile.previous_label}
    for table in profile.tables:
        for version, columns in _snapshot_requirements(check_name, table).items():
            spec = {
                "number": tables.index(table),
                "prefix": table.prefix,
                "test": f"{table.label} {version_labels[version]}",
                "counts_entities": bool(table.entity),
                "null_when_clean": profile.null_when_clean,
            }
            yield table.name, version, [
                name.lower() for name in columns
            ], table.optional, spec


def _requirement_rows(checkbook: CheckBook) -> Iterator[tuple]:
    """Flatten a checkbook into requirement rows. Owner '' is the fallback for unknown profiles."""
    tables = numbered_tables(checkbook)
    for owner in (None, *checkbook.profile_names):
        for name, definition in checkbook.checks_of(owner).items():
            if isinstance(definition, Profile):
                kind = "standard"
                requirements = list(_profile_requirements(name, definition, tables))
            else:
                kind = None if definition is None else "user"
                requirements = []
            for requirement in requirements or [(None,) * 5]:
                yield owner or "", name, kind, *requirement


def resolve_check_inputs(
    targets: DataFrame, catalog: DataFrame, checkbook: CheckBook
) -> DataFrame:
    """Return one row per target, check and snapshot that the check reads.

    If the check cannot run, its rows have an ``error`` and a human-readable ``cause``.

    ``targets`` must have ``profile``, ``new_suffix`` and ``previous_suffix``. A check that declares
    no snapshots gets one row with a null table. Only the catalog is queried; no snapshot is read.
    """
    requirements = create_local_df(
        targets.sparkSession, _requirement_rows(checkbook), _REQUIREMENTS_SCHEMA
    )
    owner_sql = (
        f"if({is_in_sql('profile', checkbook.profile_names)}, profile, '') AS owner"
    )
    suffix_sql = "if(version = 'new', new_suffix, previous_suffix)"
    has_columns_sql = (
        "coalesce(array_size(array_except(needed, column_names)) = 0, false)"
    )
    tables = add_missing_columns(catalog.drop("created_at"), {"fault": "string"})
    return (
        targets.selectExpr("*", owner_sql)
        .join(requirements, "owner")
        .selectExpr(
            "*",
            f"{suffix_sql} AS suffix",
            f"concat(table_name, '_', {suffix_sql}) AS object_name",
        )
        .join(tables, [*TARGET_KEY, "object_name"], "left")
        .selectExpr("*", f"{has_columns_sql} AS complete")
        .selectExpr(
            "*",
            _ERROR_SQL,
            f"bool_and(complete) OVER (PARTITION BY {', '.join(CHECK_KEY)}, table_name) AS available",
        )
        .selectExpr(
            "* EXCEPT (problem, fault)", "problem[1] AS error", "problem[2] AS cause"
        )
    )


def assign_checks(inputs: DataFrame) -> DataFrame:
    """Deduplicate the output of ``resolve_check_inputs`` to one row per target and check."""
    columns = [
        *CHECK_KEY,
        "profile",
        "error",
        "cause",
        "kind",
        "new_suffix",
        "previous_suffix",
    ]
    return inputs.selectExpr(*columns).distinct()


def snapshots_to_measure(inputs: DataFrame) -> DataFrame:
    """Aggregate ``resolve_check_inputs`` to one row per table and version read by a runnable check.

    One boolean column per standard check indicates whether that check requires the snapshot.
    """
    flags = (f"bool_or(check_name = '{name}') AS {name}" for name in STANDARD_CHECKS)
    valid_inputs = inputs.filter("error IS NULL AND available")
    return aggregate(valid_inputs, [*SNAPSHOT_KEY, "version", "spec"], *flags)
