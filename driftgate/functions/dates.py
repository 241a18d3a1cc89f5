"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, regexp_replace

from driftgate.functions.text import quote_name, trimmed

# Supported date formats: yyyy-MM-dd with an optional time part, yyyyMMdd and MM/dd/yyyy.
_ISO_DATE = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
_COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
_MONTH_FIRST_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def as_utc(timestamp: datetime) -> datetime:
    """Convert to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a Spark timestamp literal."""
    return expr(f"TIMESTAMP_LTZ '{as_utc(timestamp).isoformat()}'")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket_sql(epoch_micros: str, width: timedelta) -> str:
    """Return SQL that floors ``epoch_micros`` to the start of its time bucket of size ``width``."""
    return f"(({epoch_micros}) - pmod({epoch_micros}, {to_micros(width)}))"


def utc_day_sql(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({quote_name(column)}) / 86400)))"
    )


def business_date_sql(columns: Sequence[str], dtypes: Mapping[str, str]) -> str:
    """Return SQL for the first non-null date among ``columns``.

    ``dtypes`` maps lowercase column names to their types. Columns missing from it are skipped.
    """

    def to_date_sql(column: str) -> str:
        if dtypes[column.lower()] == "timestamp":
            return utc_day_sql(column)
        return f"try_cast({quote_name(column)} AS date)"

    date_exprs = [to_date_sql(column) for column in columns if column.lower() in dtypes]
    return f"coalesce({', '.join(date_exprs)})" if date_exprs else "CAST(NULL AS date)"


def lenient_date(text: Column | str) -> Column:
    """Parse a date in any supported format; return null for other text or invalid dates."""
    iso = regexp_replace(trimmed(text), _COMPACT_DATE, "$1-$2-$3")
    iso = regexp_replace(iso, _MONTH_FIRST_DATE, "$3-$1-$2")
    return regexp_extract(iso, _ISO_DATE, 1).try_cast("date")
