"""Boilerplate line removal using a log-template tree.

The tree has a fixed depth, as in He et al., "Drain" (2017): a line is routed by its token count
and then by its leading tokens, and each leaf holds templates with wildcards for variable fields.
Drain builds a leaf's templates greedily in arrival order, which would require processing a whole
leaf in one task. This module instead uses three counting passes that are independent of row order
and partitioning: recurring leaves, recurring tokens at each position of those leaves, and finally
recurring templates.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from paintflow.llm.hashing import (
    Words,
    lengths_to_bounds,
    combine_hashes,
    hash_windows,
    hash_words,
    mix64,
    segment_ids,
    segment_positions,
    prefix_sums,
    sliding_windows,
)
from paintflow.llm.shards import Features, RecurringFeatures, Shards

WILDCARD = b"<*>"
_NUMBER_RE = re.compile(b"[0-9]+")
# ASCII letters, plus the UTF-8 lead byte of every non-ASCII character.
_IS_LETTER = np.array([code >= 0xC0 or bytes([code]).isalpha() for code in range(256)])
# Near-duplicates are detected with a MinHash sketch that keeps the minimum shingle hash per bin.
_SKETCH_BINS = 32
_SHINGLE_WORDS = 5
_EMPTY_BIN = np.uint64(2**64 - 1)
_DROPPED_LINES_TYPE = pa.list_(pa.struct({"line": pa.int64(), "template": pa.string()}))
_RESULT_SCHEMA = pa.schema(
    {"text": pa.string(), "n_lines": pa.int64(), "dropped_lines": _DROPPED_LINES_TYPE}
)


class Templates(NamedTuple):
    """The template key for each line index in ``lines``, with a ragged mask of its constant tokens."""

    lines: np.ndarray
    keys: np.ndarray
    is_literal: np.ndarray
    is_constant: np.ndarray
    bounds: np.ndarray

    def spell(self, template_idx: int, line: bytes) -> bytes:
        if self.is_literal[template_idx]:
            return b" ".join(line.split())
        tokens = zip(
            _NUMBER_RE.sub(WILDCARD, line).split(),
            self.is_constant[self.bounds[template_idx] :],
        )
        return b" ".join(
            token if is_constant else WILDCARD for token, is_constant in tokens
        )


@dataclass(frozen=True)
class TemplateTree:
    """Template tree configuration and template extraction.

    Digit runs are treated as variables. Any other token is a variable if its frequency at that
    position in the leaf is at most half that of the line's core. The core is the line's most
    frequent tokens that together cover ``constant_share`` of its letters; each number adds one
    letter to the total but is never covered. A line without a recurring core is mostly unique text,
    so it is not generalized and only matches word for word.
    """

    leading_tokens: int = 2
    constant_share: float = 0.5

    def __post_init__(self) -> None:
        if self.leading_tokens < 1 or not 0 < self.constant_share <= 1:
            raise ValueError(
                "a leaf has a leading token, and the constant share lies in (0, 1]"
            )

    def leaves(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-blank lines and their leaf keys."""
        words = _tokenize_masked(lines)
        line_indices = np.flatnonzero(np.diff(words.bounds))
        token_counts = np.diff(words.bounds)[line_indices]
        leaf_keys = mix64(token_counts.astype(np.uint64))
        for depth in range(self.leading_tokens):
            token_indices = words.bounds[line_indices] + np.minimum(
                depth, token_counts - 1
            )
            tokens = words._replace(
                starts=words.starts[token_indices], lengths=words.lengths[token_indices]
            )
            leaf_keys = combine_hashes(leaf_keys, tokens.hashes())
        return line_indices, leaf_keys

    def fields(
        self, lines: list[bytes], known: RecurringFeatures
    ) -> tuple[np.ndarray, Words, np.ndarray]:
        """Return the indices of lines with a recurring leaf, their tokens, and a key per token.

        Keys combine the leaf, position and token. The first token is determined by its leaf, so it
        reuses the leaf key.
        """
        line_indices, leaf_keys = self.leaves(lines)
        is_recurring = known.holds(leaf_keys)
        words = _tokenize_masked(
            [lines[line_idx] for line_idx in line_indices[is_recurring]]
        )
        positions = segment_positions(words.bounds)
        token_leaves = leaf_keys[is_recurring][segment_ids(words.bounds)]
        keys = np.where(
            positions > 0,
            combine_hashes(combine_hashes(token_leaves, positions), words.hashes()),
            token_leaves,
        )
        return line_indices[is_recurring], words, keys

    def templates(self, lines: list[bytes], known: RecurringFeatures) -> Templates:
        line_indices, words, field_keys = self.fields(lines, known)
        doc_freqs = known.documents(field_keys)
        token_lines = segment_ids(words.bounds)
        letter_counts = _sum_per_word(words, _IS_LETTER[words.codes])
        token_weights = letter_counts + _sum_per_word(words, words.codes == ord("0"))
        line_weights = np.diff(prefix_sums(token_weights)[words.bounds])

        freq_order = np.lexsort((-doc_freqs, token_lines))
        cum_letters = prefix_sums(letter_counts[freq_order])
        min_letters = np.maximum(np.ceil(self.constant_share * line_weights), 1)
        last_core_idx = (
            np.searchsorted(cum_letters, cum_letters[words.bounds[:-1]] + min_letters)
            - 1
        )
        has_core = last_core_idx < words.bounds[1:]
        core_freqs = np.append(doc_freqs[freq_order], 0)[last_core_idx] * has_core

        is_constant = doc_freqs > core_freqs[token_lines] // 2
        keys = mix64(np.diff(prefix_sums(field_keys * is_constant)[words.bounds]))
        literal_lines = (
            b" ".join(lines[line_idx].split())
            for line_idx in line_indices[core_freqs == 0]
        )
        keys[core_freqs == 0] = np.fromiter(
            map(xxh3_64_intdigest, literal_lines), np.uint64
        )
        return Templates(line_indices, keys, core_freqs == 0, is_constant, words.bounds)


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = True,
    keep_copies: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Drop lines whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, a template's lines are kept in the document with the smallest ID, so that
    heavily duplicated text is not removed from the corpus entirely; rows with a null ID also keep
    their lines. If ``keep_copies`` is also set, a document that shares about half or more of its
    shingles with one earlier document gets the same exemptions as that document. Near-duplicates
    then stay similar enough for downstream deduplication, instead of being reduced to the lines in
    which they differ.

    ``text`` is replaced by the remaining lines, in order. ``n_lines`` is the original line count,
    splitting on line feeds, and ``dropped_lines`` lists the zero-based ``line`` number and the
    ``template`` of each dropped line. Blank lines are kept. Null or empty text has no lines and is
    unchanged. Rows with the same ID and text count as one document, and rows with a null ID are
    not counted.
    """
    shards = Shards.of(docs)
    leaves = shards.recurring(
        partial(_extract_leaf_features, tree), min_documents, with_firsts=False
    )
    fields = shards.recurring(
        partial(_extract_field_features, tree), min_documents, leaves, with_firsts=False
    )
    min_doc_freq = min(2, min_documents) if keep_copies else min_documents
    templates = shards.recurring(
        partial(_extract_template_features, tree, keep_copies),
        min_doc_freq,
        fields,
        keep_first,
    )
    drop_lines = partial(
        _drop_boilerplate_lines, tree, min_documents, keep_first, keep_copies
    )
    return shards.rewrite(drop_lines, fields.union(templates), _RESULT_SCHEMA)


def _split_lines(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    lines_per_text = [text.split(b"\n") if text else [] for text in texts]
    return list(chain.from_iterable(lines_per_text)), lengths_to_bounds(
        map(len, lines_per_text)
    )


def _tokenize_masked(lines: list[bytes]) -> Words:
    """Tokenize the lines after replacing each run of digits with a single 0."""
    codes = np.frombuffer(b"\n".join([b"", *lines]), np.uint8)
    is_digit = codes - np.uint8(ord("0")) < 10
    masked = np.where(is_digit, np.uint8(ord("0")), codes)[
        ~(is_digit & np.roll(is_digit, 1))
    ]
    return Words.of(masked.tobytes().split(b"\n")[1:])


def _sum_per_word(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    cum_counts = lengths_to_bounds(byte_mask)
    return cum_counts[words.starts + words.lengths] - cum_counts[words.starts]


def _extract_leaf_features(
    tree: TemplateTree, texts: list[bytes], _: RecurringFeatures
) -> Features:
    lines, bounds = _split_lines(texts)
    line_indices, leaf_keys = tree.leaves(lines)
    return Features(leaf_keys, segment_ids(bounds)[line_indices])


def _extract_field_features(
    tree: TemplateTree, texts: list[bytes], known: RecurringFeatures
) -> Features:
    lines, bounds = _split_lines(texts)
    line_indices, words, keys = tree.fields(lines, known)
    return Features(keys, segment_ids(bounds)[line_indices][segment_ids(words.bounds)])


def _extract_template_features(
    tree: TemplateTree,
    with_sketches: bool,
    texts: list[bytes],
    known: RecurringFeatures,
) -> Features:
    lines, bounds = _split_lines(texts)
    templates = tree.templates(lines, known)
    keys = templates.keys
    text_indices = segment_ids(bounds)[templates.lines]
    if with_sketches:
        sketches = _compute_sketches(texts)
        filled_bins = np.nonzero(sketches != _EMPTY_BIN)
        keys = np.append(keys, sketches[filled_bins])
        text_indices = np.append(text_indices, filled_bins[0])
    return Features(keys, text_indices)


def _compute_sketches(texts: list[bytes]) -> np.ndarray:
    word_hashes, bounds = hash_words([text.lower() for text in texts])
    starts, text_indices = sliding_windows(bounds, _SHINGLE_WORDS)
    shingles = hash_windows(word_hashes, _SHINGLE_WORDS)[starts]
    min_hashes = np.full(len(texts) * _SKETCH_BINS, _EMPTY_BIN)
    bins = (mix64(shingles) % _SKETCH_BINS).view(np.int64)
    np.minimum.at(min_hashes, text_indices * _SKETCH_BINS + bins, shingles)
    return min_hashes.reshape(len(texts), _SKETCH_BINS)


def _find_original_ids(
    texts: list[bytes], ids: np.ndarray, known: RecurringFeatures
) -> np.ndarray:
    """Return the ID of the earlier document that each text is a near-duplicate of, or its own ID.

    A document qualifies if it has the first occurrence of at least half of the text's sketch.
    """
    sketches = _compute_sketches(texts)
    first_ids = known.first_documents(sketches.ravel()).reshape(sketches.shape)
    first_ids = np.minimum(first_ids, ids[:, None])
    match_counts = sum(first_ids == column[:, None] for column in first_ids.T)
    meets_threshold = 2 * match_counts >= (sketches != _EMPTY_BIN).sum(
        axis=1, keepdims=True
    )
    return np.where(meets_threshold, first_ids, ids[:, None]).min(axis=1)


def _drop_boilerplate_lines(
    tree: TemplateTree,
    min_documents: int,
    keep_first: bool,
    keep_copies: bool,
    texts: list[bytes],
    ids: np.ndarray,
    known: RecurringFeatures,
) -> dict:
    lines, bounds = _split_lines(texts)
    templates = tree.templates(lines, known)
    text_indices = segment_ids(bounds)
    drop_mask = known.documents(templates.keys) >= min_documents
    if keep_first:
        canonical_ids = _find_original_ids(texts, ids, known) if keep_copies else ids
        drop_mask &= (
            known.first_documents(templates.keys)
            < canonical_ids[text_indices[templates.lines]]
        )

    keep_mask = [True] * len(lines)
    dropped_lines = [[] for _ in texts]
    for template_idx, line_idx in zip(
        np.flatnonzero(drop_mask).tolist(), templates.lines[drop_mask].tolist()
    ):
        keep_mask[line_idx], text_idx = False, text_indices[line_idx]
        dropped_lines[text_idx].append(
            (
                line_idx - bounds[text_idx],
                templates.spell(template_idx, lines[line_idx]),
            )
        )
    cleaned_texts = [
        b"\n".join(compress(lines[start:end], keep_mask[start:end]))
        for start, end in zip(bounds, bounds[1:])
    ]
    return {
        "text": cleaned_texts,
        "n_lines": np.diff(bounds),
        "dropped_lines": dropped_lines,
    }
