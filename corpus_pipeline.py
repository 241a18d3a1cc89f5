"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve their input columns. Every stage processes the full text without truncation and
returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from driftgate.llm.exact_dedup import DigestIndex
from driftgate.llm.pii import replace_personal_data
from driftgate.llm.queries import (
    train_toxicity_from_labels,
    packing_layout,
    read_table,
    surrogate_key,
)
from driftgate.llm.simhash import find_near_duplicates
from driftgate.llm.toxicity import drop_toxic
from driftgate.session import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples.

    Null text is scored as an empty string. Duplicate rows and rows with a null ID are scored
    normally. If there are no toxic labels, nothing is dropped.
    """
    return drop_toxic(
        docs, train_toxicity_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID.

    Null text is treated as an empty string. Duplicate rows are kept once, and rows with a null ID
    are dropped.
    """
    dedup_df = DigestIndex(spark, new_work_folder(spark, "digest-index")).deduplicate(
        docs
    )
    return _filter_by_doc_ids(docs, dedup_df.filter("kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest ID in each connected component.

    Null, empty and whitespace-only texts form one component. Duplicate rows are kept once, and
    rows with a null ID are dropped.
    """
    return _filter_by_doc_ids(
        docs, find_near_duplicates(docs).filter("doc_id = component_id")
    )


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present.

    All rows are preserved, including duplicates, and null text stays null.
    """
    masked_df = replace_personal_data(docs, surrogate_key(spark), entities_column=None)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences.

    Null or empty text yields a single end token. Duplicate rows are all packed, and rows with a
    null ID are skipped.
    """
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared work directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    return docs.join(ids_df.select("doc_id"), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
