"""Tests for Viterbi decoding and linear-chain CRF gradients against brute-force enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paintflow.llm.crf import ChainCrf
from paintflow.llm.hashing import lengths_to_bounds
from paintflow.llm.viterbi import best_paths, best_switching_paths


def path_scores(scores, transitions):
    return {
        path: scores[range(len(path)), path].sum()
        + sum(transitions[edge] for edge in pairwise(path))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


def brute_force_best_labels(scores, bounds, transitions):
    scored_paths = [
        path_scores(scores[a:b], transitions) for a, b in pairwise(bounds) if b > a
    ]
    return [label for paths in scored_paths for label in max(paths, key=paths.get)]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 5), max_size=6), st.integers(0, 2**32))
def test_best_paths_match_brute_force_on_variable_length_batches(lengths, seed):
    rng = np.random.default_rng(seed)
    bounds = lengths_to_bounds(lengths)
    scores = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    actual = best_paths(scores, bounds, transitions)
    assert actual.tolist() == brute_force_best_labels(scores, bounds, transitions)
    actual = best_switching_paths(scores, bounds, 0.7)
    assert actual.tolist() == brute_force_best_labels(
        scores, bounds, 0.7 * (np.eye(3) - 1)
    )


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ChainCrf(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 4, 1])
    labels = rng.integers(3, size=7)

    def loss():
        total = 0.0
        for a, b in pairwise(lengths_to_bounds(lengths)):
            paths = path_scores(model.weights[a:b], model.transitions)
            total += np.logaddexp.reduce([*paths.values()]) - paths[tuple(labels[a:b])]
        return total

    gradients = model.gradients(
        np.arange(7)[None], labels, np.arange(4) < lengths[:, None]
    )
    for parameters, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(parameters.shape):
            base_loss = loss()
            parameters[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
