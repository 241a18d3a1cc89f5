"""Test encoding, decoding and token counting against the SentencePiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from driftgate.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from driftgate.llm.piece_model import PieceModel
from driftgate.llm.queries import PIECE_MODEL, piece_encodings, token_counts
from driftgate.llm.token_counts import TokenCounter, count_tokens
from driftgate.llm.words import WordCache, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

PieceType = ModelProto.SentencePiece


def load_model_variant(variant: str) -> ModelProto:
    """Load the BPE model, or a unigram variant built from its vocabulary."""
    model = ModelProto.FromString(tokenizer_file(PIECE_MODEL).read_bytes())
    if variant != "bpe":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        # Use a few integer scores so that ties are common and floating-point sums are exact.
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -1 - piece_id % 3
    if variant == "unigram without bytes":
        model.trainer_spec.byte_fallback = False
        model.normalizer_spec.remove_extra_whitespaces = True
        del model.pieces[3:259]
    return model


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def tools(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(load_model_variant(request.param).SerializeToString())
    model = PieceModel(path)
    return (
        SentencePieceProcessor(model_file=str(path)),
        PieceCodec(model),
        TokenCounter(model),
    )


def assert_matches_sentencepiece(tools, texts) -> None:
    reference, codec, counter = tools
    expected = [reference.encode(text or "") for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )
    assert codec.decode(ids).to_pylist() == [reference.decode(row) for row in expected]


def test_sample_and_edge_case_texts_match_sentencepiece(tools, sample_texts):
    assert_matches_sentencepiece(
        tools, [*sample_texts, *EDGE_CASE_TEXTS, "▁marked▁ text"]
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text() | st.text("aeinrst =-.\n", max_size=60), max_size=8))
def test_arbitrary_text_matches_sentencepiece(tools, texts):
    assert_matches_sentencepiece(tools, texts)


def test_randomly_concatenated_pieces_match_sentencepiece(tools):
    reference, rng = tools[0], random.Random(2)
    assert_matches_sentencepiece(
        tools, [reference.decode(rng.sample(range(300, 31000), 6)) for _ in range(3000)]
    )


def test_very_long_words_match_sentencepiece_individually_and_batched(tools):
    rng = random.Random(4)
    equal_length_words = ["".join(rng.choices("aent", k=400)) for _ in range(20)]
    assert_matches_sentencepiece(
        tools,
        ["a" * 200_001, "".join(rng.choices("aent", k=50_000)), *equal_length_words],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece():
    path = tokenizer_file(PIECE_MODEL)
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_file=str(path))
    codec = PieceCodec(PieceModel(path))
    id_lists = [rng.choices(range(400), k=rng.randrange(6)) for _ in range(3000)]
    assert codec.decode(pa.array(id_lists)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]
    assert codec.decode(pa.array([None, [None, -5, 99999, 272]])).to_pylist() == [
        "",
        "the",
    ]


def test_rejects_models_with_user_defined_pieces(tmp_path):
    model = load_model_variant("bpe")
    model.pieces.add(piece="<tool>", type=PieceType.USER_DEFINED)
    (tmp_path / "own.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not a plain"):
        PieceModel(tmp_path / "own.model")


def test_word_cache_returns_all_results_despite_eviction():
    cache = WordCache(pa.int64(), max_bytes=300)
    words = ["x" * n for n in range(30)] * 2
    for _ in range(2):
        lengths = cache.apply(
            lambda uncached: list(map(len, uncached)), pa.array(words)
        )
        assert lengths.to_pylist() == list(map(len, words))


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "one", generate_text(1, 500_000)]], ids=len
)
def test_dataframe_round_trip_preserves_all_rows(spark, texts):
    path = tokenizer_file(PIECE_MODEL)
    docs = create_documents_df(
        spark, [(None, text) for text in texts], "ids", "n_tokens", "note"
    )
    decoded_df = decode_pieces(
        encode_pieces(count_tokens(docs, path), path), path, output="back"
    )
    checks_df = decoded_df.selectExpr(
        "back = coalesce(text, '')", "n_tokens = size(ids)", "note"
    )
    assert collect_sorted_rows(checks_df) == [(True, True, "other")] * len(texts)


def test_encoding_and_token_count_queries_match_sentencepiece(
    spark, data_root, sample_texts
):
    data_dir = str(data_root / "sf0.001")
    reference = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    expected = list(enumerate(reference.encode(sample_texts)))
    assert collect_sorted_rows(piece_encodings(spark, data_dir)) == [
        (n, ids, len(ids), True) for n, ids in expected
    ]
    assert collect_sorted_rows(token_counts(spark, data_dir)) == [
        (n, len(ids)) for n, ids in expected
    ]
