"""Toxicity scoring with a positive-unlabelled (PU) learning model.

Moderators label toxic content far more often than clean content, so training requires no negative
examples, only the corpus and its estimated toxic fraction (the class prior). Spark draws a bounded
sample, selects the terms that are overrepresented in the toxic examples, and counts them; numpy
fits their weights (``pu_learning``). Scoring is a single pass over all texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, sqrt, xxhash64

from driftgate.llm import pu_learning
from driftgate.llm.pu_learning import SparseRows
from driftgate.llm.tasks import (
    Batches,
    make_arrow_udf,
    select_id_and_text,
    map_batches,
    named,
    sanitize_utf8,
    slice_text_batches,
    unpack_lists,
)
from driftgate.llm.terms import count_terms, document_frequencies
from driftgate.operators.frames import aggregate
from driftgate.session import checkpoint

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 30_000
MAX_TERMS = 1_000
# Feature selection thresholds: minimum toxic document frequency and minimum z-score of a term.
MIN_SUPPORT, MIN_LEAD = 2, 2.0
# L1 penalty per unit of weight, as a multiple of the loss of one toxic example.
L1_PENALTY = 0.03
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over log term counts, with one weight per key in the sorted ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, columns, counts = count_terms(texts, self.terms)
        features = SparseRows(
            rows, columns, np.log1p(counts), (len(texts), len(self.terms))
        )
        return pa.array(pu_learning.sigmoid(features.times(self.weights) + self.bias))


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a classifier using ``toxic_ids`` as positives and ``docs`` as unlabelled data.

    Args:
        toxic_ids: Confirmed toxic documents, in ``id_column``. Null and unknown ids are ignored.
        prior: The fraction of ``docs`` that is toxic.
        max_positives, max_unlabelled, max_terms: Size limits for the training set, which is
            sampled by id hash. Only its counts of the selected terms are collected to the driver.

    The sample is deduplicated by text, so a heavily repeated text cannot dominate training. With
    no toxic examples, or with a prior of 0, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be a share from 0 to 1, not {prior}")
    texts = select_id_and_text(docs, id_column, text_column)
    confirmed = toxic_ids.select(named(id_column).alias("doc_id"))
    positives = _sample_by_hash(
        texts.join(confirmed, "doc_id", "left_semi"), max_positives, True
    )
    sampled_ids = positives.union(_sample_by_hash(texts, max_unlabelled, False))
    joined = texts.join(broadcast(sampled_ids), "doc_id")
    sample = checkpoint(
        joined.select("is_positive", sanitize_utf8("text").alias("text")).distinct()
    )
    sizes = dict(sample.groupBy("is_positive").count().collect())
    if len(sizes) < 2 or prior == 0:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    prior = min(prior, 1 - 1e-6)
    terms = _select_discriminative_terms(sample, sizes[True], sizes[False], max_terms)
    features, is_positive = _build_feature_matrix(sample, terms)
    penalty = L1_PENALTY * prior / sizes[True]
    weights, bias = pu_learning.fit(features, is_positive, prior, penalty)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to every row.

    The score depends only on the text, which is never truncated, so identical texts get identical
    scores. Null is scored as empty text. Existing columns with either name are overwritten.
    """
    score = toxicity_score(docs, model, text_column)
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would predict as toxic, keeping all columns."""
    return docs.filter(toxicity_score(docs, model, text_column) < THRESHOLD)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    """Return the score of each row of ``docs`` as a column."""
    score_udf = make_arrow_udf(docs.sparkSession, model.scores, "double")
    return score_udf(sanitize_utf8(text_column))


def _sample_by_hash(texts: DataFrame, size: int, is_positive: bool) -> DataFrame:
    """Sample the ``size`` ids with the smallest hashes. Prefiltering keeps the final merge small."""
    ids = texts.select("doc_id")
    fraction = min(1.0, (1.2 * size + 100) / max(ids.count(), 1))
    id_hash = pmod(xxhash64("doc_id"), lit(1 << 52))
    candidates = ids.filter(id_hash <= int(fraction * (1 << 52))).distinct()
    sampled_ids = candidates.orderBy(id_hash, "doc_id").limit(size)
    return sampled_ids.withColumn("is_positive", lit(is_positive))


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for is_positive in (True, False):
            texts = batch["text"].filter(pc.equal(batch["is_positive"], is_positive))
            if len(texts):
                terms, counts = document_frequencies(texts)
                yield pa.record_batch(
                    {"term": terms, "toxic": counts * is_positive, "n": counts}
                )


def _select_discriminative_terms(
    sample: DataFrame, n_positive: int, n_unlabelled: int, max_terms: int
) -> np.ndarray:
    """Select the terms most overrepresented in the toxic examples, ranked by z-score."""
    partial_counts = map_batches(
        sample, _count_document_frequencies, "term long, toxic long, n long"
    )
    counts = aggregate(partial_counts, ["term"], "sum(toxic) AS toxic", "sum(n) AS n")
    base_rate = n_positive / (n_positive + n_unlabelled)
    z_score = (col("toxic") - base_rate * col("n")) / sqrt(
        col("n") * base_rate * (1 - base_rate)
    )
    candidates = counts.filter((col("toxic") >= MIN_SUPPORT) & (z_score >= MIN_LEAD))
    top_terms = candidates.orderBy(z_score.desc(), "term").limit(max_terms)
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _build_feature_matrix(
    sample: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def vectorise(texts: pa.Array) -> pa.Array:
        rows, columns, counts = count_terms(texts, terms)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        fields = [columns.astype(np.int32), counts.astype(np.int32)]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["term", "n"])
        )

    count_udf = make_arrow_udf(
        sample.sparkSession, vectorise, "array<struct<term: int, n: int>>"
    )
    vectorised = sample.select("is_positive", count_udf("text"), xxhash64("text"))
    # Sort so that the summation order, and hence the model, does not depend on the partitioning.
    table = vectorised.toDF("is_positive", "cells", "order").toArrow()
    table = table.sort_by([("is_positive", "ascending"), ("order", "ascending")])
    entries, offsets = unpack_lists(table["cells"].combine_chunks())
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    columns = entries.field("term").to_numpy()
    counts = entries.field("n").to_numpy()
    features = SparseRows(rows, columns, np.log1p(counts), (len(table), len(terms)))
    return features, table["is_positive"].to_numpy()
