"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted by SHA-256. Each
incoming batch is deduplicated by digest, repartitioned to match the buckets, and compared with the
index using a sort-merge anti join, so the index is never shuffled regardless of its size. New
digests are then appended. Only digests and ids are shuffled, never the texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

from driftgate.functions.text import quote_text
from driftgate.llm.tasks import select_id_and_text
from driftgate.operators.frames import aggregate
from driftgate.operators.skew import salted_lookup
from driftgate.session import checkpoint, get_shuffle_partitions
from driftgate.sources.files import FileSystem


def compute_text_digests(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``digest`` (SHA-256 of the UTF-8 text), scanning the texts once."""
    texts = select_id_and_text(docs, id_column, text_column)
    return checkpoint(texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")))


class DigestIndex:
    """A persistent mapping from each text digest to the id of its retained document.

    Among duplicates within a batch, the largest id is retained. A previously indexed document
    always takes precedence. Appends are idempotent, so an interrupted run is safe to retry.
    Only one job may append at a time.

    Args:
        location: Directory on shared storage. An existing index at this location is reused.
        buckets: Bucket count for a new index. Defaults to the session's shuffle partitions. Each
            bucket is joined by one task, so allow one per few million texts expected in the index.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        self._spark, self._location = spark, location
        fs = FileSystem(spark, location)
        metadata_path = f"{location}/_buckets"
        if not fs.exists(metadata_path):
            fs.create_text(metadata_path, str(buckets or get_shuffle_partitions(spark)))
        self.buckets = int(fs.read_text(metadata_path))

    def entries(self) -> DataFrame:
        """Return ``digest`` and ``keep_id`` for every text currently in the index."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the new index entries for the output of ``compute_text_digests``."""
        # Without the checkpoint, Spark would join first and send all copies of a text to one task.
        deduplicated = checkpoint(
            aggregate(digests, ["digest"], "max(doc_id) AS keep_id")
        )
        return self._merge(deduplicated, "left_anti")

    def append(self, digests: DataFrame) -> None:
        """Append a batch's new digests, writing one sorted file per bucket."""
        self._insert(self.unseen(digests))

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Look up the retained document for each row of an already appended batch.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``digests`` with the
        same text), ``kept`` and ``text_sha256``.
        """
        groups = self._merge(
            aggregate(digests, ["digest"], "count(*) AS group_size"), "inner"
        )
        return salted_lookup(
            digests, groups, ["digest"], spread_by=["doc_id"]
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id = keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Index a batch of documents and return their deduplication results (see ``verdicts``).

        Texts of any length are compared in full without normalisation, and null is treated as an
        empty string. Duplicate rows each count towards ``group_size`` and each get a result row.
        Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
        """
        digests = compute_text_digests(docs, id_column, text_column)
        self.append(digests)
        return self.verdicts(digests)

    def compact_into(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new directory with one sorted file per bucket, and return the copy.

        Every batch adds a file to each bucket, so compact periodically. Compaction can also
        increase ``buckets`` as the index grows. Rerun an interrupted compaction to complete it.
        The source index is not modified.
        """
        target = DigestIndex(self._spark, location, buckets or self.buckets)
        target._insert(target._merge(self.entries(), "left_anti"))
        return target

    def _insert(self, entries: DataFrame) -> None:
        with self._as_table() as table:
            entries.write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register an external table, since Spark reads bucketing from its catalog."""
        table = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_text(self._location)}"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _merge(self, groups: DataFrame, how: str) -> DataFrame:
        repartitioned = groups.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)
