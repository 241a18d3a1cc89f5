"""Naming conventions that alert rules use to interpret the results of any check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, get, upper, when

from driftgate.functions.text import trimmed

Keywords = Sequence[tuple[tuple[str, ...], str]]

# Maps freshness label keywords to date buckets. The first match wins.
DATE_BUCKETS: Keywords = (
    (("NON_INPATIENT", "SERVICE_DATE"), "NON_INPATIENT SERVICE DATE"),
    (("INPATIENT", "DATE"), "INPATIENT DATE"),
    (("SERVICE_LINE", "DATE"), "SERVICE LINE DATE"),
    (("SERVICE LINE", "DATE"), "SERVICE LINE DATE"),
    (("FILL_DATE",), "RX FILL DATE"),
    (("SERVICE_DATE",), "SERVICE DATE"),
)

# Maps freshness label keywords to the release they refer to.
DATE_SIDES: Keywords = ((("LATEST",), "latest"), (("PREVIOUS",), "previous"))

# Maps keywords in scorecard column names to table names.
SCORECARD_TABLES: Keywords = (
    (("NON_INPATIENT",), "NON_INPATIENT_EVENTS"),
    (("INPATIENT",), "INPATIENT_EVENTS"),
    (("RX",), "PHARMACY_EVENTS"),
    (("PHARMACY",), "PHARMACY_EVENTS"),
    (("HEADERS",), "MEDICAL_HEADERS"),
    (("SERVICE_LINE",), "MEDICAL_SERVICE_LINES"),
    (("MEDICAL",), "MEDICAL_EVENTS"),
)


def _first_match(text: Column | str, rules: Keywords) -> Column:
    upper_text = upper(text)
    cases = []
    for (first_keyword, *other_keywords), value in rules:
        condition = upper_text.contains(first_keyword)
        for keyword in other_keywords:
            condition &= upper_text.contains(keyword)
        cases.append(when(condition, value))
    return coalesce(*cases)


def freshness_bucket(label: Column | str) -> Column:
    """Return the date bucket for a freshness label, or null if unrecognized."""
    return _first_match(label, DATE_BUCKETS)


def freshness_side(label: Column | str) -> Column:
    """Classify a label as 'latest' (new release) or 'previous' (baseline), or return null."""
    return _first_match(label, DATE_SIDES)


def duplicate_column_table(column_name: Column | str) -> Column:
    """Return the table name for a scorecard column, or null if unrecognized."""
    return _first_match(column_name, SCORECARD_TABLES)


def cell_values(cells: Column | str, name: str) -> Column:
    """Return the values of a result row's cells whose uppercased column name equals ``name``."""
    return F.filter(cells, lambda cell: upper(cell["col"]) == name)["val"]


def qualified_target() -> Column:
    """Return '<db_name>.<schema_name>'."""
    return expr("concat(db_name, '.', schema_name)")


def result_table_name(cells: Column | str) -> Column:
    """Return a result row's first non-blank TABLE_NAME or TABLE, falling back to its target."""
    candidates = concat(cell_values(cells, "TABLE_NAME"), cell_values(cells, "TABLE"))
    non_blank = F.filter(candidates, lambda value: trimmed(value) != "")
    return coalesce(get(non_blank, 0), qualified_target())
