"""Jobs that write cleaned, merged or sampled copies of releases."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import BUSINESS_KEY, TARGET_KEY
from driftgate.operators.cleaning import (
    ACCEPTED,
    QUARANTINED,
    deduplicate,
    merge_release,
    validate,
)
from driftgate.operators.comparison import PAIR_KEY, Comparison
from driftgate.operators.frames import MaterializedFrame, pin
from driftgate.operators.records import sample_new_keys
from driftgate.operators.skew import lookup
from driftgate.plans.reading import read_selected
from driftgate.profiles import Table
from driftgate.session import run_concurrently
from driftgate.sources.base import Source
from driftgate.sources.stored import StoredTable


class CuratedCopy:
    """A copy of a table with accepted and quarantined partitions that are overwritten together."""

    def __init__(self, spark: SparkSession, output_dir: str, table: Table) -> None:
        self.table = table
        self.stored = StoredTable(
            spark, f"{output_dir}/{table.name.lower()}", ["verdict"]
        )

    def accepted(self) -> DataFrame:
        return self.stored.read([(ACCEPTED,)]).drop("verdict")

    def quarantined(self) -> DataFrame:
        return self.stored.read([(QUARANTINED,)]).drop("verdict")


def _write_copies(
    spark: SparkSession,
    tables: Sequence[Table],
    output_dir: str,
    classify_rows: Callable[[Table], DataFrame],
) -> list[CuratedCopy]:
    def write_table(table: Table) -> CuratedCopy:
        copy = CuratedCopy(spark, output_dir, table)
        copy.stored.overwrite(classify_rows(table))
        return copy

    return run_concurrently(spark, write_table, tables)


def write_deduplicated(
    source: Source,
    tables: Sequence[Table],
    snapshots: MaterializedFrame,
    output_dir: str,
) -> list[CuratedCopy]:
    """Write ``snapshots`` deduplicated by business key, and quarantine the duplicates."""

    def classify_rows(table: Table) -> DataFrame:
        return deduplicate(read_selected(source, table, snapshots), table)

    return _write_copies(source.spark, tables, output_dir, classify_rows)


def write_validated(
    source: Source, tables: Sequence[Table], output_dir: str
) -> list[CuratedCopy]:
    """Copy the valid rows of ``tables`` and quarantine the rest, in one pass without a shuffle."""

    def classify_rows(table: Table) -> DataFrame:
        return validate(source.read([table.name]), table)

    return _write_copies(source.spark, tables, output_dir, classify_rows)


class CurrentTable:
    """The current state of one table across all targets, into which approved releases are merged.

    Args:
        compare_columns: The columns compared to detect updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        compare_columns: Sequence[str],
    ) -> None:
        self._stored = StoredTable(spark, path, TARGET_KEY, compact=True)
        self._key = table.key
        self._compared = compare_columns

    def start_from(self, baseline: DataFrame) -> None:
        """Initialize the table with one release per target."""
        self._stored.overwrite(merge_release(None, baseline, self._key, self._compared))

    def promote(self, release_df: DataFrame, targets_df: DataFrame) -> None:
        """Merge one release, even if empty, per target in ``targets_df``. Others are unchanged."""
        partitions = self._stored.partitions_in(targets_df)
        merged_df = merge_release(
            self._stored.read(partitions), release_df, self._key, self._compared
        )
        self._stored.replace(merged_df, partitions)

    def read(self) -> DataFrame:
        return self._stored.read()


def write_review_sample(
    comparison: Comparison, path: str, sample_size: int = 5
) -> StoredTable:
    """Write all rows for a sample of each feed's new business keys, for review before approval.

    The comparison must have been read with ``own_columns`` for the rows to include all columns.
    """
    sampled_keys = pin(sample_new_keys(comparison, sample_size))
    sampled_df = lookup(
        comparison.rows, sampled_keys.for_join(), [*PAIR_KEY, "feed", *BUSINESS_KEY]
    )
    new_records_df = replace(comparison, rows=sampled_df).new_rows
    sample_table = StoredTable(new_records_df.sparkSession, path, compact=True)
    sample_table.overwrite(new_records_df.drop("has_patient", "id_kind", "is_keyed"))
    return sample_table
