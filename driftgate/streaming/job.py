"""A streaming job that updates a stored table exactly once per micro-batch."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftgate.operators.frames import aggregate, union_by_name
from driftgate.session import is_local
from driftgate.sources.stored import StoredTable

# State never expires, so keep it on disk in RocksDB and checkpoint it incrementally.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A batch can skip buckets it does not affect. Use more for large tables with small batches.
NUM_BUCKETS = 16

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them on start."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens its own state store, and these are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``stream`` to ``apply``, whose last step commits it to ``table``.

    The batch ID is committed atomically with the data. If Spark replays a batch after a restart,
    the job detects the committed ID and skips the update.
    """

    stream: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame, int], None]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(self._apply_once)
        )
        with _use_state_defaults(self.stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The replayed batch must still be evaluated for Spark to update its state store.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.apply(batch_df, batch_id)


def with_running_counts(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Union each micro-batch with running counts for its keys; see ``aggregate_running_counts``.

    The counts are kept in Spark's state store, so per-batch cost does not grow with history.
    Unlike ``dropDuplicates``, counting partially aggregates hot keys before the shuffle.
    """
    return union_by_name(
        [stream_df, aggregate(stream_df, key_cols, "count(*) AS _seen")]
    )


def aggregate_running_counts(
    batch_df: DataFrame, key_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate a micro-batch from ``with_running_counts`` to one row per key.

    ``seen`` is the key's cumulative row count and ``seen_before`` is its count from earlier
    batches. ``agg_exprs`` are evaluated over the current batch and must ignore nulls.
    """
    seen_before_expr = "max(_seen) - count_if(_seen IS NULL) AS seen_before"
    return aggregate(
        batch_df, key_cols, "max(_seen) AS seen", seen_before_expr, *agg_exprs
    )
