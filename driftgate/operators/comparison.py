"""Comparison of the new and previous snapshots of multiple tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from driftgate.columns import SERIES_KEY, SNAPSHOT_KEY
from driftgate.functions.keys import SNAPSHOT_ID, with_snapshot_id
from driftgate.operators.frames import MaterializedFrame, pin

PAIR_KEY = ["pair_id"]
_MARKER_COLUMNS = [*PAIR_KEY, "is_new", "is_previous"]

# Aggregate expressions that count a group's rows on each side of the comparison.
ROW_COUNTS_PER_SIDE = (
    "count_if(is_new) AS new_rows",
    "count_if(is_previous) AS previous_rows",
)
ROW_SUMS_PER_SIDE = ("sum(new_rows) AS new_rows", "sum(previous_rows) AS previous_rows")


def unpivot_snapshot_pairs(pairs: DataFrame) -> MaterializedFrame:
    """Unpivot each table's ``new_suffix`` and ``previous_suffix`` into one row per snapshot."""
    suffixes_sql = (
        "explode(array_distinct(array(new_suffix, previous_suffix))) AS suffix"
    )
    sides_df = (
        pairs.selectExpr("*", "monotonically_increasing_id() AS pair_id")
        .selectExpr("*", suffixes_sql)
        .selectExpr(
            "pair_id",
            *SNAPSHOT_KEY,
            "suffix = new_suffix AS is_new",
            "suffix = previous_suffix AS is_previous",
        )
    )
    return pin(sides_df)


@dataclass(frozen=True)
class Comparison:
    """Event rows tagged with ``pair_id``, ``is_new`` and ``is_previous``.

    With both sides in one DataFrame, a comparison is an aggregation instead of a join: it combines
    map-side before the shuffle, treats null keys as equal, and needs no hot-key salting. Rows are
    shuffled by the numeric ``pair_id`` rather than three name columns. If both suffixes are equal,
    each row belongs to both sides.
    """

    sides: MaterializedFrame
    rows: DataFrame

    @classmethod
    def of(cls, sides: MaterializedFrame, events: DataFrame) -> Comparison:
        markers_df = sides.for_join(
            with_snapshot_id(sides.frame).selectExpr(*SNAPSHOT_ID, *_MARKER_COLUMNS)
        )
        return cls(
            sides,
            with_snapshot_id(events).join(markers_df, SNAPSHOT_ID).drop(*SNAPSHOT_ID),
        )

    @property
    def pairs(self) -> DataFrame:
        return self.sides.frame.filter("is_new").selectExpr("pair_id", *SERIES_KEY)

    @property
    def new_rows(self) -> DataFrame:
        return self.rows.filter("is_new").drop(*_MARKER_COLUMNS)

    @property
    def previous_rows(self) -> DataFrame:
        return self.rows.filter("is_previous").drop(*_MARKER_COLUMNS)

    def named(self, results_df: DataFrame) -> DataFrame:
        """Replace ``pair_id`` with the target and table name columns."""
        return (
            self.sides.for_join(self.pairs).join(results_df, PAIR_KEY).drop(*PAIR_KEY)
        )

    def for_every_pair(self, counts_df: DataFrame) -> DataFrame:
        """Return each pair's counts by target and table, with zeros for pairs that have no rows."""
        return self.pairs.join(counts_df, PAIR_KEY, "left").drop(*PAIR_KEY).fillna(0)
