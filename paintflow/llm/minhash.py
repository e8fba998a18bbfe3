"""Task-local MinHash: shingle sets, signatures, LSH band keys and pair verification per tile."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from paintflow.llm.hashing import (
    is_run_start,
    lengths_to_bounds,
    combine_hashes,
    hash_windows,
    hash_words,
    mix64,
)

ANY_BAND = -1
_SHINGLE_BATCH_SIZE = 1_024
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets (n-grams of
    ``shingle_words`` words) is at least ``threshold``. They become a candidate pair if all
    ``band_rows`` MinHash values match in any of the ``bands``. With the defaults, the false
    negative rate is 3e-6 at a similarity of exactly 0.8 and below 1e-8 at 0.85. Lower thresholds
    need fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold lies in (0, 1], and all counts are at least 1"
            )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text."""
        word_hashes, bounds = hash_words([text.lower() for text in texts])
        shingles = hash_windows(word_hashes, self.shingle_words)
        sets = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[is_run_start(sorted_shingles)])
            else:
                fallback_shingles = (
                    [xxh3_64_intdigest(word_hashes[start:end].tobytes())]
                    if end > start
                    else []
                )
                sets.append(np.array(fallback_shingles, np.uint64))
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the set's minimum under each multiply-add hash."""
        multipliers, addends = self._functions
        values = shingles.astype(np.uint32)
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            hashed = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            hashed += addends
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return min_hashes

    def sketch(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's shingle count, 128-bit shingle set digest and LSH band keys."""
        sets = self.shingle_sets(texts)
        signatures = np.array([*map(self.signature, sets)]).reshape(
            -1, self.bands, self.band_rows
        )
        band_keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            band_keys = combine_hashes(band_keys, signatures[:, :, row])
        digests = (xxh3_128_digest(shingles.tobytes()) for shingles in sets)
        return list(zip(map(len, sets), digests, band_keys.view(np.int64)))

    def evidence(self, texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
        """Return each text's signature and serialized shingle set, as input for ``link_tile``."""
        return [
            (self.signature(s).view(np.int32), s.tobytes())
            for s in self.shingle_sets(texts)
        ]

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge a tile's near-duplicate components and map each merged one to the smallest ID.

        Rows with ``probes`` set are compared with rows in other components; in a two-block tile,
        only with rows in the other block. A pair is considered only if ``band`` is its first
        matching band, so it is checked once across all buckets. It must pass an upper bound on
        shingle overlap, then a signature filter, and finally the exact Jaccard check.
        """
        initial_components = tile["component"].to_numpy()
        blocks = tile["block"].to_numpy()
        signatures = tile["signature"].combine_chunks().flatten().to_numpy()
        signatures = signatures.reshape(len(tile), self.bands, self.band_rows)
        sets = [
            np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
        ]
        band = tile["band"][0].as_py()
        is_single_block = tile["low"][0] == tile["high"][0]
        sizes, shared_counts = _count_shared_shingles(sets, initial_components)

        components = initial_components.copy()
        is_pending = np.ones(len(tile), bool)
        for row in np.flatnonzero(tile["probes"].to_numpy()):
            is_pending[row] = False
            is_eligible = (components != components[row]) & (
                is_single_block | (blocks != blocks[row])
            )
            max_overlap = np.minimum(shared_counts, shared_counts[row])
            candidates = np.flatnonzero(
                is_pending
                & is_eligible
                & self._suffices(max_overlap, sizes + sizes[row])
            )
            for candidate in candidates[
                self._look_alike(signatures[candidates] == signatures[row], band)
            ]:
                low, high = sorted((components[row], components[candidate]))
                if low != high and self._are_linked(sets[row], sets[candidate]):
                    components[components == high] = low
        merged_rows = np.flatnonzero(components != initial_components)
        return pa.table(
            {"node": initial_components[merged_rows], "root": components[merged_rows]}
        )

    def _look_alike(self, hash_matches: np.ndarray, band: int) -> np.ndarray:
        band_matches = hash_matches.all(axis=2)
        is_candidate = band_matches.any(axis=1) & (
            (band == ANY_BAND) | (band_matches.argmax(axis=1) == band)
        )
        return is_candidate & (hash_matches.sum(axis=(1, 2)) >= self.least_agreement)

    def _are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return self._suffices(overlap, len(left) + len(right))

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets with this overlap and total size meet the Jaccard threshold."""
        return overlap / (total_size - overlap) >= self.threshold

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values, which pairs at the threshold rarely miss."""
        n, p = self.bands * self.band_rows, self.ratio
        cdf = accumulate(
            float(comb(n, k) * p**k * (1 - p) ** (n - k)) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > _SIGNATURE_FALSE_NEGATIVE_RATE
        )

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_rows, 1)
        multipliers, addends = np.random.default_rng(self.seed).integers(
            2**32, size=shape
        )
        return (multipliers | 1).astype(np.uint32), addends.astype(np.uint32)


def _count_shared_shingles(
    sets: list[np.ndarray], components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and how many of its shingles also occur in another component."""
    bounds = lengths_to_bounds(map(len, sets))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    run_starts = np.flatnonzero(is_run_start(shingles[order]))
    component_ids = np.repeat(components, np.diff(bounds))[order]
    is_shared = np.empty(len(order), bool)
    is_cross_component = np.minimum.reduceat(
        component_ids, run_starts
    ) < np.maximum.reduceat(component_ids, run_starts)
    is_shared[order] = np.repeat(
        is_cross_component, np.diff(run_starts, append=len(order))
    )
    return np.diff(bounds), np.diff(lengths_to_bounds(is_shared)[bounds])
