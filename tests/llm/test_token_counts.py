"""Tests for token counts against SentencePiece's unigram encoder with the same vocabulary."""

from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paintflow.llm import queries
from paintflow.llm.encoders import PIECE_FILE, read_vocabulary
from paintflow.llm.token_counts import UnigramCounter
from tests.llm.corpora import collect_by_doc_id, random_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "   a  b ",
    "\n\t",
    "▁a▁",
    "<s> <unk> <0x41>",
    "é中𓀀𓀁 😀\x00",
    "=" * 999,
]


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(None, PIECE_FILE)


def to_unigram_model(model: bytes, scores: dict, byte_fallback: bool = True) -> bytes:
    """Return the serialized model with its type set to unigram and its piece scores replaced."""
    proto = ModelProto.FromString(model)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    for piece in proto.pieces:
        piece.score = scores.get(piece.piece, 0.0)
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    return proto.SerializeToString()


def encoded_lengths(model: bytes, texts: list[str]) -> list[int]:
    return [len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_ties_and_unknown_characters_match_sentencepiece(model, byte_fallback):
    rng = Random(0)
    scores = {
        piece: -float(rng.randint(1, 4)) for piece in UnigramCounter(model).scores
    }
    tied_model = to_unigram_model(model, scores, byte_fallback)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aeinrst  𓀀\n.,", k=40)) for _ in range(500)
    ]
    assert UnigramCounter(tied_model).count(texts) == encoded_lengths(tied_model, texts)


def test_score_rounding_matches_sentencepiece(model):
    rng = Random(1)
    scores = {piece: -rng.randint(1, 9) / 10 for piece in UnigramCounter(model).scores}
    inexact_model = to_unigram_model(model, scores)
    texts = ["".join(rng.choices("aeinrst", k=30)) for _ in range(2_000)]
    assert UnigramCounter(inexact_model).count(texts) == encoded_lengths(
        inexact_model, texts
    )


@pytest.mark.parametrize("step", [0.1, 10.1], ids=["rounding", "restarting"])
def test_near_ties_match_sentencepiece_on_full_documents(model, small_dir, step):
    rng = Random(1)
    scores = {
        piece: -rng.randint(1, 9) * step for piece in UnigramCounter(model).scores
    }
    inexact_model = to_unigram_model(model, scores)
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts.append(" ".join(texts[:20]))
    assert UnigramCounter(inexact_model).count(texts) == encoded_lengths(
        inexact_model, texts
    )


def test_pieces_can_span_word_boundaries(model):
    proto = ModelProto.FromString(to_unigram_model(model, UnigramCounter(model).scores))
    proto.pieces.add(piece="▁of▁the", score=-1.0)
    phrase_model = proto.SerializeToString()
    texts = ["most of the time", random_text(0, 300)]
    assert UnigramCounter(phrase_model).count(texts) == encoded_lengths(
        phrase_model, texts
    )
    assert UnigramCounter(phrase_model).count(["of the"]) == [1]


def test_query_matches_unigram_encoder_and_approximates_bpe(spark, model, small_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, small_dir, "documents"), "text"
    )
    expected = encoded_lengths(
        to_unigram_model(model, UnigramCounter(model).scores), [*texts.values()]
    )
    assert collect_by_doc_id(
        queries.token_counts(spark, small_dir), "n_tokens"
    ) == dict(zip(texts, expected))
    assert sum(expected) == pytest.approx(
        sum(encoded_lengths(model, [*texts.values()])), rel=0.03
    )
