from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from driftgate.llm.pu_learning import risk_gradients
from driftgate.llm.queries import (
    IS_HELD_OUT,
    train_toxicity_from_labels,
    read_table,
    toxicity_scores,
)
from driftgate.llm.terms import count_terms, document_frequencies
from driftgate.llm.toxicity import (
    _sample_by_hash,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

# Made-up words used as placeholders for toxic terms in these tests.
TOXIC_WORDS = ["zwarx", "quelch", "yxtrop"]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which only half of the toxic documents are labelled."""
    rng = random.Random(1)
    rows = [
        (
            n,
            " ".join(
                [generate_text(n, 40), *rng.choices(TOXIC_WORDS, k=3 * (n % 5 == 0))]
            ),
        )
        for n in range(1500)
    ]
    positives_df = create_documents_df(
        spark, [*((n, None) for n in range(0, 1500, 10)), (None, None), (0, "")]
    )
    docs = create_documents_df(spark, [*rows, (2000, None), (None, "x")], "is_positive")
    return train_toxicity(docs, positives_df, prior=0.2, max_unlabelled=1000)


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(
        labelled_df.filter("held_out"), "doc_id", "toxic", "predicted"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _, _ in rows)
    _, toxic, predicted = np.array(rows).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr(f"if({IS_HELD_OUT}, 1 - toxic, toxic)")
    )
    baseline = train_toxicity_from_labels(docs, labels_df)
    retrained = train_toxicity_from_labels(docs.repartition(5), flipped_df)
    assert baseline.bias == retrained.bias and np.array_equal(
        baseline.weights, retrained.weights
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    long_text = "ba " * 1_000_000
    texts = [
        long_text + " ".join(TOXIC_WORDS),
        "“ZWARX”, Quelches!",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts), "score", "note"), model
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "predicted", "score", "note")
    assert [row[1] for row in rows] == [1, 1] + [0] * (len(texts) - 2)
    assert all(0 <= score <= 1 and note == "other" for _, _, score, note in rows)
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    rows = [
        (1, generate_text(7001, 60)),
        (1, generate_text(7001, 60)),
        (None, None),
        (3, "zwarx yxtrop"),
    ]
    non_toxic_df = drop_toxic(create_documents_df(spark, rows, "score"), model)
    assert collect_sorted_rows(non_toxic_df, "doc_id", "score") == [
        (None, "other"),
        (1, "other"),
        (1, "other"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_are_zero_without_positive_training_examples(spark, rows):
    docs = create_documents_df(spark, rows)
    scored_df = score_toxicity(
        docs, train_toxicity(docs, create_documents_df(spark, []), prior=0.1)
    )
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.0, 0)] * len(
        rows
    )


def test_sample_by_hash_deduplicates_rows(spark):
    docs = create_documents_df(spark, [(n, "text") for n in range(5)] * 100)
    assert collect_sorted_rows(_sample_by_hash(docs, 400, False), "doc_id") == [
        (n,) for n in range(5)
    ]


def test_negative_risk_estimate_triggers_gradient_ascent():
    is_positive = np.array([True, False, False])
    assert risk_gradients(np.zeros(3), is_positive, prior=0.3)[0] < 0
    overfit_gradients = risk_gradients(
        np.array([9.0, -9.0, -9.0]), is_positive, prior=0.3
    )
    assert overfit_gradients[0] > 0 and (overfit_gradients[1:] < 0).all()


def test_terms_include_words_and_prefixes():
    terms, doc_freqs = document_frequencies(
        pa.array(["abcde abcde", "ABCx", None, "漢字"])
    )
    # abc occurs in two documents; abcd, abcde, abcx, both whole words and both ideographs in one each.
    assert sorted(doc_freqs) == [1] * 7 + [2]
    row_indices, _, counts = count_terms(pa.array(["zz", "abc-abc, abc"]), terms)
    assert (row_indices.tolist(), counts.tolist()) == ([1], [3])
