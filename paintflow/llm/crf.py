"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from paintflow.llm.viterbi import best_paths

_ROWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights (feature by label) and transition weights (label by next label).

    ``features`` arrays hold feature indices, with one row per template and one column per element.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 4,
        batch_size: int = 32,
        learning_rate: float = 0.3,
    ) -> "ChainCrf":
        """Fit by maximum likelihood using AdaGrad. ``shape`` is ``(n_features, n_labels)``."""
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        weight_grad_sq = np.ones(shape)
        transition_grad_sq = np.ones_like(model.transitions)
        lengths = np.diff(bounds)
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for start in rng.permutation(np.arange(0, len(by_length), batch_size)):
                batch = by_length[start : start + batch_size]
                steps = np.arange(lengths[batch].max())
                mask = steps < lengths[batch, None]
                indices = (bounds[batch, None] + steps)[mask]
                batch_features = features[:, indices]
                score_grad, grad = model.gradients(
                    batch_features, labels[indices], mask
                )

                transition_grad_sq += grad**2
                model.transitions[:] -= (
                    learning_rate * grad / np.sqrt(transition_grad_sq)
                )
                feature_ids, inverse = np.unique(batch_features, return_inverse=True)
                label_grads = np.tile(score_grad, (len(batch_features), 1)).T
                grad = np.column_stack(
                    [np.bincount(inverse.ravel(), g) for g in label_grads]
                )
                weight_grad_sq[feature_ids] += grad**2
                model.weights[feature_ids] -= (
                    learning_rate * grad / np.sqrt(weight_grad_sq[feature_ids])
                )
        return cls(
            model.weights.astype(np.float32), model.transitions.astype(np.float32)
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each label for each element."""
        scores = np.empty(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for start in range(0, len(scores), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            self.weights.take(features[:, rows], axis=0).sum(axis=0, out=scores[rows])
        return scores

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        return best_paths(self.scores(features), bounds, self.transitions)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to scores and transitions.

        ``mask`` has one row per sequence and marks its non-padding steps. Both gradients are
        expected counts, from the scaled forward-backward algorithm, minus observed counts.
        """
        scores = self.scores(features)
        exp_transitions = np.exp(self.transitions)
        emissions = np.ones((*mask.shape, len(exp_transitions)))
        emissions[mask] = np.exp(scores - scores.max(axis=1, keepdims=True))

        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for step in range(mask.shape[1]):
            if step:
                forward[:, step] *= forward[:, step - 1] @ exp_transitions
            scale = forward[:, step].sum(axis=1, keepdims=True)
            forward[:, step] /= scale
            emissions[:, step] /= scale
        for step in reversed(range(1, mask.shape[1])):
            message = (emissions[:, step] * backward[:, step]) @ exp_transitions.T
            backward[:, step - 1] = np.where(mask[:, step, None], message, 1)

        score_grad = (forward * backward)[mask]
        score_grad[np.arange(len(labels)), labels] -= 1
        transition_mask = mask[:, 1:]
        next_factors = (emissions * backward)[:, 1:][transition_mask]
        transition_grad = (
            np.einsum("na,nb->ab", forward[:, :-1][transition_mask], next_factors)
            * exp_transitions
        )
        next_indices = np.flatnonzero(np.nonzero(mask)[1])
        np.subtract.at(
            transition_grad, (labels[next_indices - 1], labels[next_indices]), 1
        )
        return score_grad, transition_grad
