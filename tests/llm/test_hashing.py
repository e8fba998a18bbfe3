"""Test batched tokenization and hashing against word-by-word processing."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from paintflow.llm.hashing import hash_words
from paintflow.llm.line_templates import _tokenize_masked

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"abcdefgh",
    b"x" * 31,
    b" ",
    b"\t\r",
    b"\x1c",
    b"7",
    b"/",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12).map(b"".join), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(text.split()) for text in texts
    ]
    assert hashes.tolist() == [hash_words([word])[0][0] for word in words]
    assert len(set(hashes.tolist())) == len(set(words))


def test_hash_depends_on_every_byte():
    words = [
        b"a" * pos + b"b" + b"a" * (size - pos)
        for size in range(50)
        for pos in range(size + 1)
    ]
    assert len(set(hash_words(words)[0].tolist())) == len(words)


@given(TEXTS)
@settings(deadline=None)
def test_batched_masking_matches_per_line_masking(lines):
    hashes, offsets = hash_words([re.sub(b"[0-9]+", b"0", line) for line in lines])
    batched = _tokenize_masked(lines)
    assert batched.hashes().tolist() == hashes.tolist()
    assert batched.bounds.tolist() == offsets.tolist()
