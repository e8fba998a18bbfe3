"""Vectorized word hashing and ragged array utilities for processing batches of texts.

A ragged array is a flat array plus ``bounds``: segment ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
# Words up to this size use vectorized hashing in 8-byte chunks; longer ones are hashed one by one.
_MAX_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of ``hashes`` and ``values``. ``values`` may be any integers."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def lengths_to_bounds(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    if not isinstance(lengths, np.ndarray):
        lengths = np.fromiter(lengths, np.int64)
    return prefix_sums(lengths.astype(np.int64, copy=False))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, so a range sum is a difference of two entries."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


class Words(NamedTuple):
    """Word offsets for a batch of texts, indexing into the concatenated byte buffer ``codes``."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Tokenize on ASCII whitespace without allocating a Python object per word."""
        codes = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        bounds = np.searchsorted(
            starts, lengths_to_bounds(len(text) + 1 for text in texts)
        )
        return cls(codes, starts, edges[1::2] - edges[::2], bounds)

    def hashes(self) -> np.ndarray:
        codes, starts, lengths, _ = self
        uint64_view = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
        seeds = mix64(np.arange(_MAX_SHORT_WORD_BYTES + 1, dtype=np.uint64)).take(
            lengths, mode="clip"
        )
        hashes = combine_hashes(
            seeds, uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxh3_64_intdigest(codes[starts[i] :][: lengths[i]]) for i in pending
        ]
        return hashes


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, and the bounds of each text."""
    words = Words.of(texts)
    return words.hashes(), words.bounds


def sliding_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and segment index of every ``width``-element window within a segment."""
    window_bounds = lengths_to_bounds(np.maximum(np.diff(bounds) - width + 1, 0))
    segment_idx = segment_ids(window_bounds)
    return bounds[segment_idx] + segment_positions(window_bounds), segment_idx


def hash_windows(
    hashes: np.ndarray, width: int, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Return the rolling hash of every ``width``-element window. Each odd base gives a different hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= base
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
