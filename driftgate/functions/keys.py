"""Key hashing and serialization helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod

from driftgate.columns import SNAPSHOT_KEY
from driftgate.functions.text import quote_name, quote_text

SNAPSHOT_ID = ["_snapshot_id"]

_FRACTION_RESOLUTION = 1 << 53


def with_snapshot_id(df: DataFrame) -> DataFrame:
    """Add ``SNAPSHOT_ID``, a 64-bit surrogate key hashed from the four snapshot key columns.

    Joining and grouping events on one integer takes about a third as long as on four strings, and
    reduces shuffle size. Only snapshot identifiers are hashed, never data: across 100,000
    snapshots, the probability of any collision is below one in a billion.
    """
    return df.selectExpr("*", f"xxhash64({', '.join(SNAPSHOT_KEY)}) AS _snapshot_id")


def key_hash(columns: Sequence[str], seed: str = "") -> Column:
    """Return a 64-bit hash of ``columns``.

    Spark's hash skips nulls, so (x, null) would collide with (null, x). To prevent this, each
    column is preceded by a null flag.
    """
    hash_args = ", ".join(
        f"isnull({column}), {column}" for column in map(quote_name, columns)
    )
    return expr(f"xxhash64({quote_text(seed)}, {hash_args})")


def key_fraction(columns: Sequence[str], seed: str = "") -> Column:
    """Map a key to a uniform value in [0, 1), deterministic across row orders and retries."""
    return (
        pmod(key_hash(columns, seed), lit(_FRACTION_RESOLUTION)) / _FRACTION_RESOLUTION
    )


def as_json_sql(columns: Sequence[str]) -> str:
    """Return SQL that serializes ``columns`` to JSON for exact, null-safe equality comparison."""
    ts_format = "'yyyy-MM-dd HH:mm:ss.SSSSSS'"
    options = f"'timestampFormat', {ts_format}, 'timestampNTZFormat', {ts_format}, 'timeZone', 'UTC'"
    fields = ", ".join(map(quote_name, columns))
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false', {options}))"
