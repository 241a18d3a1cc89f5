"""Cache metrics from earlier runs to avoid rescanning a release when it becomes a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftgate.checkbook import FRESHNESS, VOLUME
from driftgate.columns import SNAPSHOT_KEY
from driftgate.functions.text import quote_text
from driftgate.operators.frames import string_schema
from driftgate.profiles import Table
from driftgate.sources.stored import StoredTable

_KEY = [*SNAPSHOT_KEY, "measured_by"]
_METRICS = {"row_count": "bigint", "patient_count": "bigint", "max_date": "date"}


class BaselineMetricsCache:
    """Cache of each snapshot's counts and latest date at the time of its review.

    Entries are reused only by runs that compute metrics from the same columns. They become stale if
    a snapshot is overwritten under the same suffix after its review.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = ", ".join([string_schema(_KEY), *map(" ".join, _METRICS.items())])
        self._stored = StoredTable(spark, path, schema=schema, compact=True)

    def recall(self, snapshots_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Return the cached baselines among ``snapshots_to_measure``, with their metrics."""
        baselines_df = _with_cache_key(
            snapshots_df.filter("version = 'previous'"), tables
        )
        return baselines_df.join(self._stored.read(), _KEY).drop("measured_by")

    def remember(self, metrics_df: DataFrame, tables: Sequence[Table]) -> None:
        """Upsert the volume check metrics for the releases under review."""
        if "row_count" in metrics_df.columns:
            updates_df = _with_cache_key(
                metrics_df.filter("version = 'new'"), tables
            ).select(*_KEY, *_METRICS)
            self._stored.replace_keys(updates_df, updates_df.select(*SNAPSHOT_KEY))


def _with_cache_key(snapshots_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    def build_column_names_sql(attribute: str) -> str:
        literals = (quote_text(" ".join(getattr(table, attribute))) for table in tables)
        return f"array({', '.join(literals)})[spec.number]"

    cache_key_sql = f"{build_column_names_sql('entity')} || '; ' || if({FRESHNESS}, {build_column_names_sql('dates')}, '')"
    return snapshots_df.filter(VOLUME).selectExpr(
        "*", f"{cache_key_sql} AS measured_by"
    )
