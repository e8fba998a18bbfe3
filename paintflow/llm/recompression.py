"""Recompression: build a symbol hierarchy in which equal passages get equal interior symbols.

A round has two steps, as in Jeż, "Faster fully compressed pattern matching by recompression"
(2015). Block compression replaces each run of a symbol with a new symbol. Pair compression then
partitions the symbols into a left and a right class and replaces each left-right pair. The new
symbols are then assigned corpus-wide IDs.

Only the symbols at a window's boundaries can merge with the surrounding context. They are trimmed
at every step, so the remainder, the interior, is identical wherever the window occurs. A window
whose interior contains a unique symbol therefore cannot be a duplicate, and two windows are equal
if and only if they have the same trimmed symbols and the same final interior.
"""

import numpy as np

from paintflow.llm.hashing import is_run_start, lengths_to_bounds, combine_hashes, mix64

# Two independent hashes per item: one for equality comparison and one for bucketing.
Keys = tuple[np.ndarray, np.ndarray]


class Compression:
    """A symbol sequence and the windows in it that are still duplicate candidates.

    ``starts`` holds the index of each window's first word. Its interior is ``symbols[first:stop]``.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, width: int):
        self.symbols = words
        self.starts = starts
        self.first = starts
        self.stop = starts + width
        self._left, self._right = np.zeros((2, len(starts)), np.uint64)
        self._unnamed = np.empty(0, np.int64)

    def merge(self, round_no: int) -> Keys:
        """Compress runs, then pairs, and return the keys of new symbols inside any interior."""
        if not len(self.starts):
            self._unnamed = self._unnamed[:0]
            return self._left, self._right
        is_new = self._merge_runs()
        is_new, left_symbols = self._merge_pairs(round_no, is_new)
        size = len(self.symbols) + 1
        coverage_delta = np.bincount(self.first, minlength=size) - np.bincount(
            self.stop, minlength=size
        )
        self._unnamed = np.flatnonzero(is_new & (np.cumsum(coverage_delta[:-1]) > 0))
        keys = self.symbols[self._unnamed]
        return keys, combine_hashes(left_symbols[self._unnamed], keys)

    def rename(self, symbol_ids: np.ndarray, is_repeated: np.ndarray) -> None:
        """Assign IDs to the symbols from the last ``merge`` and drop windows with a unique symbol."""
        self.symbols[self._unnamed] = symbol_ids
        is_unique = np.zeros(len(self.symbols), bool)
        is_unique[self._unnamed[~is_repeated]] = True
        unique_cumsum = lengths_to_bounds(is_unique)
        candidates = np.flatnonzero(
            unique_cumsum[self.stop] == unique_cumsum[self.first]
        )
        self.starts, self.first, self.stop = (
            self.starts[candidates],
            self.first[candidates],
            self.stop[candidates],
        )
        self._left, self._right = self._left[candidates], self._right[candidates]

    def signatures(self) -> Keys:
        """Return hashes of each window's trimmed boundary symbols and interior."""
        left = self._left.copy()
        windows = np.arange(len(self.starts))
        positions = self.first
        while len(windows := windows[(in_bounds := positions < self.stop[windows])]):
            left[windows] = combine_hashes(
                left[windows], self.symbols[positions[in_bounds]]
            )
            positions = positions[in_bounds] + 1
        return combine_hashes(left, self._right), combine_hashes(
            self._right, mix64(left)
        )

    def _merge_runs(self) -> np.ndarray:
        """Compress runs, trimming those at either end of an interior as they may extend past it."""
        symbols = self.symbols
        first = self.first
        stop = self.stop
        is_start = is_run_start(symbols)
        run_bounds = np.flatnonzero(np.append(is_start, True))
        start_cumsum = lengths_to_bounds(is_start)
        self.first = start_cumsum.take(first + 1, mode="clip")
        self.stop = np.maximum(start_cumsum[stop] - 1, self.first)
        n_head = np.minimum(run_bounds[self.first], stop) - first
        n_tail = np.maximum(stop - run_bounds[self.stop], 0)
        self._set_aside(first, n_head, stop - 1, n_tail)

        self.symbols, lengths = symbols[run_bounds[:-1]], np.diff(run_bounds)
        runs = np.flatnonzero(lengths > 1)
        self.symbols[runs] = combine_hashes(self.symbols[runs], lengths[runs])
        return lengths > 1

    def _merge_pairs(
        self, round_no: int, is_new: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compress pairs, trimming an interior's leading right symbol and trailing left symbol."""
        symbols = self.symbols
        first = self.first
        stop = self.stop
        is_left = mix64(symbols + np.uint64(round_no)).view(np.int64) < 0
        trim_head = (first < stop) & ~is_left.take(first, mode="clip")
        trim_tail = (first < stop) & is_left[stop - 1]
        self._set_aside(first, trim_head, stop - 1, trim_tail)

        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        is_start = np.append(True, ~is_pair_start[:-1])
        starts = np.flatnonzero(is_start)
        start_cumsum = lengths_to_bounds(is_start)
        self.first, self.stop = (
            start_cumsum[first + trim_head],
            start_cumsum[stop - trim_tail],
        )
        left_symbols = symbols[starts]
        pairs = np.flatnonzero(is_pair_start[starts])
        self.symbols = left_symbols.copy()
        self.symbols[pairs] = combine_hashes(
            left_symbols[pairs], symbols[starts[pairs] + 1]
        )
        return (is_new | is_pair_start)[starts], left_symbols

    def _set_aside(
        self,
        first: np.ndarray,
        n_head: np.ndarray,
        last: np.ndarray,
        n_tail: np.ndarray,
    ) -> None:
        """Add trimmed symbols to the boundary hashes.

        Records ``n_head`` copies of each interior's first symbol and ``n_tail`` copies of its last.
        """
        self._left, self._right = (
            combine_hashes(
                boundary_hash + self.symbols.take(pos, mode="clip") * (count > 0), count
            )
            for boundary_hash, pos, count in (
                (self._left, first, n_head),
                (self._right, last, n_tail),
            )
        )
