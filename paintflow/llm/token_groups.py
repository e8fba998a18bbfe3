"""Alignment of two tokenizations of the same bytes into groups at shared token boundaries.

Each token points to the rightmost overlapping token on the other side. A chain of pointers ends
only at a shared boundary, so pointer jumping until convergence maps each token to the last token
of its group. The number of steps is logarithmic in the length of the longest group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paintflow.llm.encoders import Encoder, Tokens
from paintflow.llm.hashing import (
    is_run_start,
    lengths_to_bounds,
    segment_ids,
    segment_positions,
)

_LINKS_AT_ONCE = 2**20
# Separator after a serialized id: within a side, between sides, between groups, at end of text.
_SEPARATORS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """Aligned token id pairs per text. ``times`` counts the token pairs that each represents."""

    owners: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class TokenGroups:
    """The tokens of a batch of texts and their groups, numbered consecutively across the batch."""

    a: Tokens
    b: Tokens
    a_groups: np.ndarray
    b_groups: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], encoder_a: Encoder, encoder_b: Encoder
    ) -> "TokenGroups":
        """Tokenize and align texts. A text gets no tokens unless both encoders round-trip it."""
        a = encoder_a.encode(texts)
        b = encoder_b.encode(texts)
        is_lossless = encoder_a.restores(a, texts) & encoder_b.restores(b, texts)
        a, b = a.only(is_lossless), b.only(is_lossless)
        terminals = find_terminal_tokens(
            encoder_a.token_lengths[a.ids], encoder_b.token_lengths[b.ids]
        )
        a_count = len(a.ids)
        groups_before = lengths_to_bounds(terminals[:a_count] == np.arange(a_count))
        groups = groups_before[terminals]
        return cls(a, b, groups[:a_count], groups[a_count:], groups_before[a.bounds])

    def numbered(self, tokens: Tokens, groups: np.ndarray) -> pa.ListArray:
        """Return one side's group numbers, starting from 0 in each text."""
        return tokens.by_text(
            (groups - self.bounds[segment_ids(tokens.bounds)]).astype(np.int32)
        )

    def links(self) -> Iterator[TokenLinks]:
        """Yield all links in text order, in batches of bounded size.

        Duplicate ids within a group are aggregated first. A long run of one character, whose tokens
        may never share a boundary, therefore yields a few pairs rather than a quadratic number.
        """
        a_groups, a_ids, a_counts = _tally(self.a_groups, self.a.ids)
        b_groups, b_ids, b_counts = _tally(self.b_groups, self.b.ids)
        b_bounds = lengths_to_bounds(np.bincount(b_groups))
        text_indices = segment_ids(self.bounds)[a_groups]
        match_counts = np.diff(b_bounds)[a_groups]
        match_starts = b_bounds[a_groups]
        batch_starts = np.flatnonzero(
            is_run_start(np.cumsum(match_counts) // _LINKS_AT_ONCE)
        )
        for start, stop in pairwise([*batch_starts, len(a_ids)]):
            bounds = lengths_to_bounds(match_counts[start:stop])
            left = start + segment_ids(bounds)
            right = match_starts[left] + segment_positions(bounds)
            yield TokenLinks(
                text_indices[left],
                a_ids[left],
                b_ids[right],
                a_counts[left] * b_counts[right],
            )

    def written(self) -> pa.StringArray:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, with decimal ids."""
        a_offsets, b_offsets = (
            lengths_to_bounds(np.bincount(g)) for g in (self.a_groups, self.b_groups)
        )
        entries = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        entries[np.arange(len(self.a.ids)) + b_offsets[self.a_groups]] = self.a.ids
        entries[np.arange(len(self.b.ids)) + a_offsets[self.b_groups + 1]] = self.b.ids
        id_strings = _build_id_strings(int(entries.max(initial=0)).bit_length())
        bounds = self.a.bounds + self.b.bounds
        entries *= len(_SEPARATORS)
        entries[a_offsets[1:] + b_offsets[:-1] - 1] += 1
        entries[a_offsets[1:] + b_offsets[1:] - 1] += 2
        entries[bounds[1:][np.diff(bounds) > 0] - 1] += 1
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, id_strings.take(entries)), ""
        )


def find_terminal_tokens(a_lengths: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """Return the index of the last A token in each token's group, for side A and then side B."""
    a_count = len(a_lengths)
    a_ends = np.cumsum(a_lengths)
    b_ends = np.cumsum(b_lengths)
    a_indices, b_indices = (
        np.arange(len(ends), dtype=np.int32) for ends in (a_ends, b_ends)
    )
    a_to_b = np.repeat(b_indices, b_lengths)[a_ends - 1]
    b_to_a = np.repeat(a_indices, a_lengths)[b_ends - 1]
    # Two tokens with the same end offset would form a cycle, so the A token points to itself.
    successors = np.concatenate(
        [np.where(b_ends[a_to_b] == a_ends, a_indices, a_count + a_to_b), b_to_a]
    )
    active = np.flatnonzero(successors[successors] != successors)
    while len(active):
        jumped = successors[successors[active]]
        successors[active] = jumped
        active = active[successors[jumped] != jumped]
    return successors


def _tally(
    groups: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (group, id) pairs and their counts."""
    keys = np.sort(groups << 32 | ids)
    starts = np.flatnonzero(is_run_start(keys))
    unique_keys = keys[starts]
    return (
        unique_keys >> 32,
        unique_keys & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


@cache
def _build_id_strings(id_bits: int) -> pa.StringArray:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(2**id_bits) for sep in _SEPARATORS]
    )
