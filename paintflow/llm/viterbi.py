"""Batched Viterbi decoding."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from paintflow.llm.hashing import lengths_to_bounds, segment_ids, segment_positions


def best_paths(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the label of each element on the highest-scoring path through its sequence.

    ``scores`` has a row per element and a column per label, and ``transitions[a, b]`` is added
    where ``b`` follows ``a``. Ties go to the lower label.
    """
    transitions_3d = transitions[:, :, None]
    return _decode(
        scores,
        bounds,
        transitions,
        lambda best: (best[:, None] + transitions_3d).max(axis=0),
    )


def best_switching_paths(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Like ``best_paths``, with a fixed ``penalty`` per label change. Linear in the label count."""
    transitions = (np.eye(scores.shape[1], dtype=scores.dtype) - 1) * penalty
    return _decode(
        scores, bounds, transitions, lambda b: np.maximum(b, b.max(axis=0) - penalty)
    )


def _decode(
    scores: np.ndarray,
    bounds: np.ndarray,
    transitions: np.ndarray,
    step_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Decode all sequences in lockstep, sorted longest first so the active ones form a prefix."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_bounds = lengths_to_bounds(batch_sizes)
    packed_indices = bounds[longest_first][
        segment_positions(step_bounds)
    ] + segment_ids(step_bounds)
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, start), (_, end) in pairwise(pairwise(step_bounds.tolist()))
    ]

    best = np.ascontiguousarray(scores.take(packed_indices, axis=0).T)
    for prev, curr in step_slices:
        best[:, curr] += step_fn(best[:, prev])

    path = np.empty(len(packed_indices), np.int64)
    non_empty = longest_first[: np.count_nonzero(lengths)]
    last_indices = step_bounds[lengths[non_empty] - 1] + np.arange(len(non_empty))
    path[last_indices] = best[:, last_indices].argmax(axis=0)
    for prev, curr in reversed(step_slices):
        path[prev] = (best[:, prev] + transitions.take(path[curr], axis=1)).argmax(
            axis=0
        )

    labels = np.empty_like(path)
    labels[packed_indices] = path
    return labels
