"""Tokenization and word-shape features for the PII tagger.

A shape encodes a token's character classes, its approximate length, and whether it is adjacent to
the previous token. Apart from a few cue words, the tagger never sees the words themselves, so a
model trained on a small table generalizes to other vocabularies.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from paintflow.llm.characters import all_characters, to_code_points

# Words that often precede PII or a harmless number. Only the first eight letters are compared.
CUE_WORDS = (
    "access account address akia api at bank bearer build call card commit contact credit dear dot "
    "dr email fax frau from herr host iban id ip is isbn key login madame mail mme mobile monsieur "
    "mr mrs ms name no number order page passport passwd password phone prof pwd regards release "
    "secret section security server social sr sra ssn tel telefon token version visa"
).split()
N_FEATURES = 2**16

_LINE_FEED = 0x0A
_SPACE = 0x20
_OTHER = 0x80
_UPPER = 0xC0
_LOWER = 0xE0
_IS_DIGIT, _IS_UPPER, _IS_LOWER = 1, 2, 4
# Lower bound of each token length bucket.
_LENGTH_BUCKETS = (1, 2, 3, 4, 5, 7, 9, 12, 14, 17, 20, 32)
_WORD_SHAPE_OFFSET = 256
_CUE_SHAPE_OFFSET = _WORD_SHAPE_OFFSET + 16 * len(_LENGTH_BUCKETS)
# Each template combines the shapes of the tokens at these relative offsets.
_FEATURE_TEMPLATES = (
    (0,),
    (-1, 0),
    (0, 1),
    (-2, -1),
    (1, 2),
    (-3, -2),
    (2, 3),
    (0, 3, 5),
)
_CONTEXT_RADIUS = 5


class Tokens(NamedTuple):
    """The tokens of a batch of texts. Each line is a sequence that starts with its line feed."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_bounds: np.ndarray
    text_starts: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into alphanumeric runs, runs of any other single character, and line feeds."""
    code_points, text_starts = to_code_points(texts, gap="\n" * 8)
    chars = _alphabet()[code_points]
    traits = _build_char_trait_table()[chars]
    char_classes = np.where(traits > 0, np.uint8(_LOWER), chars)
    bounds = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _LINE_FEED)
        )
        + 1
    )
    bounds = np.concatenate([[0], bounds, [len(chars)]])
    non_space = np.flatnonzero(chars[bounds[:-1]] != _SPACE)
    starts = bounds[non_space]
    ends = bounds[non_space + 1]

    shapes = _compute_shapes(chars, traits, starts, ends - starts)
    shapes[1:] = 2 * shapes[1:] + (starts[1:] == ends[:-1]) * (
        shapes[:-1] != _LINE_FEED
    )
    line_starts = np.flatnonzero(chars[starts] == _LINE_FEED)
    shapes[line_starts] = 0
    return Tokens(
        starts,
        ends,
        _extract_features(shapes),
        np.append(line_starts, len(starts)),
        text_starts,
    )


def _compute_shapes(
    chars: np.ndarray, traits: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    trait_flags = np.bitwise_or.reduceat(traits, starts) + 8 * (
        traits[starts] == _IS_UPPER
    )
    length_to_bucket = (
        np.searchsorted(_LENGTH_BUCKETS, np.arange(_LENGTH_BUCKETS[-1] + 1), "right")
        - 1
    )
    word_shapes = (
        _WORD_SHAPE_OFFSET
        + 16 * length_to_bucket.take(lengths, mode="clip")
        + trait_flags
    )
    shapes = np.where(trait_flags > 0, word_shapes, chars[starts]).astype(np.uint32)

    lower_case = np.append(chars | 0x20, np.zeros(7, np.uint8))
    byte_windows = np.ndarray(len(chars), "<u8", lower_case, strides=(1,))
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    prefixes = byte_windows[starts] & masks.take(lengths, mode="clip")
    cues = np.sort(np.array(CUE_WORDS, "S8").view("<u8"))
    cue_indices = np.searchsorted(cues, prefixes)
    cue_tokens = np.flatnonzero(cues.take(cue_indices, mode="clip") == prefixes)
    shapes[cue_tokens] = _CUE_SHAPE_OFFSET + cue_indices[cue_tokens]
    return shapes


def _extract_features(shapes: np.ndarray) -> np.ndarray:
    padded = np.pad(shapes, _CONTEXT_RADIUS)
    features = np.empty((len(_FEATURE_TEMPLATES), len(shapes)), np.uint16)
    for template_id, offsets in enumerate(_FEATURE_TEMPLATES):
        hashed = np.full(len(shapes), template_id << 16, np.uint32)
        for offset in offsets:
            hashed += padded[_CONTEXT_RADIUS + offset :][: len(shapes)]
            hashed *= np.uint32(0x9E3779B1)
            hashed ^= hashed >> 15
        features[template_id] = hashed >> 16
    return features


@cache
def _alphabet() -> np.ndarray:
    """Map each code point to one byte: ASCII to itself, others to a placeholder for their class."""
    characters = all_characters()
    table = np.full(len(characters), _OTHER, np.uint8)
    table[np.strings.isalpha(characters)] = _LOWER
    table[np.strings.isupper(characters)] = _UPPER
    table[np.strings.isdecimal(characters)] = ord("0")
    table[1:128] = np.arange(1, 128)
    table[np.strings.isspace(characters)] = _SPACE
    table[_LINE_FEED] = _LINE_FEED
    return table


@cache
def _build_char_trait_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[ord("0") : ord("9") + 1] = _IS_DIGIT
    table[[*range(ord("A"), ord("Z") + 1), _UPPER]] = _IS_UPPER
    table[[*range(ord("a"), ord("z") + 1), _LOWER]] = _IS_LOWER
    return table
