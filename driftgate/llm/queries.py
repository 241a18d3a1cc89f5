"""Queries that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from driftgate.llm import warc
from driftgate.llm.exact_dedup import DigestIndex, compute_text_digests
from driftgate.llm.packing import build_packed_layout
from driftgate.llm.passage_dedup import remove_repeated_passages
from driftgate.llm.piece_codec import encode_and_verify
from driftgate.llm.pii import replace_personal_data
from driftgate.llm.search import top_inner_products
from driftgate.llm.simhash import find_near_duplicates
from driftgate.llm.token_counts import count_tokens
from driftgate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from driftgate.llm.words import tokenizer_file
from driftgate.session import new_work_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUANTISATION_STEPS = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20
# Hold out the labels of 20% of the documents for model evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

SURROGATE_KEY_SETTING = "spark.driftgate.surrogates.secret"
# This key is public and only suitable for sample data. Real corpora must use the setting above.
EXAMPLE_SURROGATE_KEY = "example key for sample data"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, EXAMPLE_SURROGATE_KEY)


def train_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the toxic labels in the training split, using its toxic rate as the class prior."""
    train_labels = labels.select("doc_id", "toxic").filter(f"NOT ({IS_HELD_OUT})")
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    return train_toxicity(docs, train_labels.filter("toxic = 1"), prior)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return each piece's position and a checksum of its token ids."""
    return build_packed_layout(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, keeping the largest id.

    The corpus is appended to a new index in two batches, upper half of the id range first, so the
    lower half is deduplicated against a persisted index as it would be in an incremental load.
    """
    digests = compute_text_digests(read_table(spark, data_dir, "documents"))
    midpoint = (
        digests.agg(expr("min(doc_id) DIV 2 + max(doc_id) DIV 2")).first()[0] or 0
    )
    index = DigestIndex(spark, new_work_folder(spark, "digest-index"))
    index.append(digests.filter(col("doc_id") > midpoint))
    index.append(digests.filter(col("doc_id") <= midpoint))
    return index.verdicts(digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity_from_labels(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether the text round-trips."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_and_verify(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encoded.selectExpr(
        "doc_id",
        "encoding.ids",
        "bigint(size(encoding.ids)) AS n_tokens",
        "encoding.restored",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th quantised embedding."""
    quantise_expr = f"transform(embedding, x -> floor({QUANTISATION_STEPS} * double(x))) AS embedding"
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .selectExpr("vec_id", quantise_expr)
    )
    return top_inner_products(
        vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), vectors, NEIGHBOURS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages and report how much is removed from each document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced_docs = replace_personal_data(docs, surrogate_key(spark))
    return replaced_docs.selectExpr(
        "doc_id", "text", "size(entities) AS n_entities", "entities"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise and deduplicate them, and read back every record."""
    work_dir = new_work_folder(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    raw_archives = warc.write_archives(
        pages, f"{work_dir}/monolithic", datetime.now(UTC)
    )
    archives = warc.normalise_archives(
        raw_archives, f"{work_dir}/seekable", warc.plan_revisits(raw_archives)
    )
    return warc.read_records(warc.read_index(archives)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )
