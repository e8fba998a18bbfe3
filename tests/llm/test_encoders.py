"""Test that word-by-word encoding matches the tokenizer libraries' ids for the full text."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from paintflow.llm import encoders
from paintflow.llm.encoders import BytePairEncoder, PieceEncoder, read_vocabulary

WHITESPACE_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "▁",
)
NON_WHITESPACE_FRAGMENTS = (
    "the",
    "'s",
    "'",
    "é",
    "中",
    "。",
    "😀",
    "7",
    "!",
    "\x00",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
)
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*WHITESPACE_FRAGMENTS, *NON_WHITESPACE_FRAGMENTS, " ", " "])
    ).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def pair_file():
    return read_vocabulary(None, encoders.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def piece_file():
    return read_vocabulary(None, encoders.PIECE_FILE)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("plain_specials", [True, False])
def test_bpe_ids_match_full_text_encoding(pair_file, plain_specials):
    encoder = BytePairEncoder(pair_file, plain_specials)
    reference = Tokenizer.from_buffer(pair_file)
    reference.encode_special_tokens = plain_specials

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check(texts):
        assert encode_to_lists(encoder, texts) == [
            reference.encode(text).ids for text in texts
        ]

    check()


def test_sentencepiece_ids_match_full_text_encoding(piece_file):
    encoder = PieceEncoder(piece_file)
    reference = SentencePieceProcessor(model_proto=piece_file)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check(texts):
        prefixed_texts = [text and f" {text}" for text in texts]
        assert encode_to_lists(encoder, prefixed_texts) == [
            reference.encode(text) for text in texts
        ]

    check()


def test_encodes_tokens_spanning_multiple_words(pair_file, piece_file):
    config = json.loads(pair_file)
    config["added_tokens"].append(
        {**config["added_tokens"][0], "id": 50257, "content": "of the"}
    )
    assert encode_to_lists(
        BytePairEncoder(json.dumps(config).encode()), ["of the"]
    ) == [[50257]]
    proto = ModelProto.FromString(piece_file)
    proto.pieces.add(piece="▁of▁the", score=-1.0)
    assert encode_to_lists(PieceEncoder(proto.SerializeToString()), [" of the"]) == [
        [32000]
    ]


def test_full_word_cache_does_not_affect_output(pair_file, monkeypatch):
    monkeypatch.setattr(encoders, "_REMEMBERED_WORDS", 3)
    encoder = BytePairEncoder(pair_file)
    text = "one two three four five four two"
    expected = [Tokenizer.from_buffer(pair_file).encode(text).ids]
    assert (
        encode_to_lists(encoder, [text]) == encode_to_lists(encoder, [text]) == expected
    )
    assert len(encoder._remembered) == 3


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_vocabulary(None, encoders.PIECE_FILE)
