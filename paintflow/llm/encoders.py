"""Batch-encode texts into token ids using a vocabulary file.

Most tokenizers never produce a token that crosses the space before a word. For those, texts are
split at these spaces and the underlying library encodes each distinct word once, which yields the
same ids several times faster. Other tokenizers receive whole texts.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paintflow.llm.hashing import lengths_to_bounds

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_LENGTH = 32
_SPACE_BYTE = 0x20
# Bytes that a byte-level vocabulary maps to themselves. The rest are remapped starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Serialized ``normalizer_spec { add_dummy_prefix: false }``. Append to a model proto to override it.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file on the driver, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class Tokens(NamedTuple):
    """Token ids for a batch of texts, stored as a ragged array."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``mask``, leaving the other texts empty."""
        counts = np.diff(self.bounds)
        return Tokens(
            self.ids[np.repeat(mask, counts)], lengths_to_bounds(counts * mask)
        )

    def by_text(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Group per-token values into one list per text."""
        return pa.ListArray.from_arrays(self.bounds, values)


class Encoder(ABC):
    """A tokenizer that is serialized to executors as its model file and loaded once per worker."""

    def __init__(self, *settings: object):
        self._settings = settings
        self._remembered: dict[bytes, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), self._settings

    def encode(self, texts: list[bytes]) -> Tokens:
        """Encode UTF-8 texts into token ids without adding start or end tokens."""
        words, word_bounds = _cut(texts, self._keeps_words_apart)
        dict_array = words.dictionary_encode()
        packed = self._packed_ids(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        dict_ids = np.frombuffer(b"".join(packed), np.int32)
        dict_bounds = lengths_to_bounds(map(len, packed)) // 4
        word_indices = dict_array.indices.to_numpy()
        counts = np.diff(dict_bounds)[word_indices]
        bounds = lengths_to_bounds(counts)
        positions = np.repeat(
            dict_bounds[word_indices] - bounds[:-1], counts
        ) + np.arange(bounds[-1])
        return Tokens(dict_ids[positions], bounds[word_bounds])

    def restores(self, tokens: Tokens, texts: list[bytes]) -> np.ndarray:
        """Return whether each text's tokens round-trip to exactly the original bytes."""
        decoded = pc.binary_join(tokens.by_text(self.token_bytes.take(tokens.ids)), b"")
        return pc.equal(decoded, pa.array(texts, pa.binary())).to_numpy(
            zero_copy_only=False
        )

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""
        return pa.array(self._spell_vocabulary(), pa.binary())

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed ids, caching the first short words seen, as common ones come early."""
        packed = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_each([words[n].decode() for n in cache_misses])
        ):
            packed[i] = array("i", ids).tobytes()
        within_capacity = cache_misses[: _REMEMBERED_WORDS - len(self._remembered)]
        cacheable = (i for i in within_capacity if len(words[i]) <= _MAX_CACHED_LENGTH)
        self._remembered.update((words[i], packed[i]) for i in cacheable)
        return packed

    @property
    @abstractmethod
    def _keeps_words_apart(self) -> bool: ...

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]: ...

    @abstractmethod
    def _spell_vocabulary(self) -> list[bytes]: ...


class BytePairEncoder(Encoder):
    """Encoder for a ``tokenizers`` model file. ``token_bytes`` requires a byte-level vocabulary.

    If ``plain_specials`` is set, special token strings in the input are encoded as plain text.
    """

    def __init__(self, model: bytes, plain_specials: bool = False):
        super().__init__(model, plain_specials)
        self._model = model
        self._plain_specials = plain_specials

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        config = json.loads(self._model)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not any(
                t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
            )
        )

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _spell_vocabulary(self) -> list[bytes]:
        remapped_bytes = (code for code in range(256) if code not in _VISIBLE_BYTES)
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token_id, token in enumerate(tokens)
        ]


class PieceEncoder(Encoder):
    """Encoder for a SentencePiece model file. The caller must add the leading space (dummy prefix)."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_LEADING_SPACE)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently.

        Requires integer scores, which are merge ranks. Sums of other scores are subject to rounding.
        """
        model = self._processor
        token_ids = list(range(len(self._processor)))
        return (
            model.normalize(" a  b ") == "▁a▁▁b▁"
            and all(score.is_integer() for score in model.get_score(token_ids))
            and not any(map(re.compile("[^▁]▁").search, model.id_to_piece(token_ids)))
        )

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        return self._processor.encode(texts, num_threads=1) if texts else []

    def _spell_vocabulary(self) -> list[bytes]:
        model = self._processor
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
        ]


def _cut(
    texts: list[bytes], split_words: bool
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into segments and return them with each text's bounds in the segment array.

    With ``split_words``, split before each space that does not follow whitespace or SentencePiece's
    whitespace marker. In UTF-8, the non-ASCII ones among those characters start with byte C2
    (two-byte sequences) or E1 to E3 (three-byte sequences).
    """
    padding = 3
    joined = b"".join([b" " * padding, *texts])
    text_bounds = lengths_to_bounds(map(len, texts)) + padding
    byte_values = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(joined) + 1, bool)
    if split_words:
        prev1 = byte_values[2:-1]
        prev2 = byte_values[1:-2]
        prev3 = byte_values[:-3]
        after_word = (
            (prev1 > _SPACE_BYTE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary[padding:-1] = (byte_values[padding:] == _SPACE_BYTE) & after_word
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments, np.searchsorted(offsets, text_bounds)
