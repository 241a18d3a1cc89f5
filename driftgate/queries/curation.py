"""Jobs that write cleaned, merged or sampled data and return a view of their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.columns import BUSINESS_KEY, SERIES_KEY, SNAPSHOT_KEY, TARGET_KEY
from driftgate.operators.catalog import snapshot_series
from driftgate.operators.cleaning import validation_summary
from driftgate.operators.comparison import Comparison
from driftgate.operators.events import normalize_events, own_columns
from driftgate.operators.frames import union_by_name
from driftgate.operators.records import build_version_history
from driftgate.plans.curation import (
    CurrentTable,
    write_deduplicated,
    write_review_sample,
    write_validated,
)
from driftgate.plans.reading import get_comparable_snapshots, get_new_snapshots
from driftgate.profiles import (
    EVENT_TABLES,
    KEYED_TABLES,
    MEDICAL_EVENTS,
    PHARMACY_EVENTS,
)
from driftgate.queries.inputs import (
    Data,
    load_comparison,
    load_gated_registry,
    open_source,
)
from driftgate.session import new_work_folder
from driftgate.sources.base import collect_snapshots
from driftgate.sources.snapshot_store import SnapshotStore
from driftgate.sources.stored import StoredTable

# Columns compared to detect a restated pharmacy fill or medical service.
_FILL_CONTENT_COLUMNS = ["fill_date", "code", "paid_cents"]
_SERVICE_CONTENT_COLUMNS = ["service_date", "code", "paid_cents"]


def snapshot_store(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Store every event snapshot for lookup by name and return the store's inventory."""
    store = SnapshotStore(
        spark, output or new_work_folder(spark, "snapshots"), EVENT_TABLES
    )
    store.load(open_source(spark, data))
    return store.inventory()


def release_dedup(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Deduplicate the releases under review by business key and quarantine the duplicates."""
    source, gated_df = load_gated_registry(spark, data)
    output = output or new_work_folder(spark, "deduplicated")
    results = write_deduplicated(
        source, KEYED_TABLES, get_new_snapshots(gated_df, KEYED_TABLES), output
    )
    columns = [*SERIES_KEY, *BUSINESS_KEY, "loaded_at", "paid_cents", "removed_rows"]
    return union_by_name(
        normalize_events(result.accepted(), result.table, own_columns).selectExpr(
            *columns
        )
        for result in results
    )


def release_row_validation(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Quarantine rows with invalid keys or dates and count rows by snapshot and failure reason."""
    output = output or new_work_folder(spark, "validated")
    results = write_validated(open_source(spark, data), EVENT_TABLES, output)
    return validation_summary(
        union_by_name(
            result.stored.read().selectExpr(*SNAPSHOT_KEY, "reasons")
            for result in results
        )
    )


def release_promotion_merge(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge pharmacy fills under review into a current-state table seeded from their baselines."""
    source, gated_df = load_gated_registry(spark, data)
    snapshots = get_comparable_snapshots(source, gated_df, [PHARMACY_EVENTS])
    comparison = Comparison.of(
        snapshots, source.read([PHARMACY_EVENTS.name], collect_snapshots(snapshots))
    )
    output = output or new_work_folder(spark, "current")
    current_table = CurrentTable(spark, output, PHARMACY_EVENTS, _FILL_CONTENT_COLUMNS)
    current_table.start_from(comparison.previous_rows)
    current_table.promote(comparison.new_rows, comparison.pairs)
    return current_table.read().selectExpr(
        *TARGET_KEY, *PHARMACY_EVENTS.key, *_FILL_CONTENT_COLUMNS, "state"
    )


def record_version_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write a history table showing which releases contain each version of a medical event."""
    source = open_source(spark, data)
    versions_df = build_version_history(
        source.read([MEDICAL_EVENTS.name]),
        snapshot_series(source.catalog(), [MEDICAL_EVENTS]),
        [*MEDICAL_EVENTS.key, *_SERVICE_CONTENT_COLUMNS],
    )
    history_table = StoredTable(spark, output or new_work_folder(spark, "versions"))
    history_table.overwrite(versions_df.drop("table_name"))
    return history_table.read()


def review_sample(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write a deterministic sample of five new records per feed for review before approval."""
    comparison = load_comparison(spark, data, KEYED_TABLES, own_columns)
    sample_table = write_review_sample(
        comparison, output or new_work_folder(spark, "sample")
    )
    return (
        sample_table.read()
        .selectExpr(*SERIES_KEY, "feed", *BUSINESS_KEY, "candidates")
        .distinct()
    )
