"""Helpers for normalizing manually entered text and quoting SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    try_element_at,
    upper,
)

from driftgate.profiles import PROFILE_ALIASES

# All code points with the Unicode White_Space property. Spark's trim only strips U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Coerce a Column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quote_name(name: str) -> str:
    """Quote a column or table name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in_sql(name: str, values: Iterable[str]) -> str:
    """Return a SQL predicate that tests whether column ``name`` is in ``values``."""
    literals = ", ".join(quote_text(value) for value in sorted(set(values)))
    return f"{quote_name(name)} IN ({literals})" if literals else "false"


def trimmed(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trimmed_or_empty(text: Column | str) -> Column:
    """Trim whitespace and replace null with an empty string."""
    return coalesce(trimmed(text), lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a procedure or drug code; null or blank codes become an empty string."""
    return upper(trimmed_or_empty(code))


def lookup_value(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small mapping, returning null if the key is missing."""
    if not mapping:
        return lit(None).cast("string")
    entries = ", ".join(
        f"{quote_text(key)}, {quote_text(value)}" for key, value in mapping.items()
    )
    return try_element_at(expr(f"map({entries})"), text)


def normalize_profile(name: Column | str) -> Column:
    """Trim and lowercase a profile name and resolve aliases. Blank names become null."""
    cleaned = nullif(lower(trimmed(name)), lit(""))
    return coalesce(lookup_value(cleaned, PROFILE_ALIASES), cleaned)
