"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class TrainingSequence:
    """A training sequence with per-position features and labels, and a sample weight."""

    features: np.ndarray
    labels: np.ndarray
    weight: float = 1.0


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission scores ``features @ weights`` for label 1 and a transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties go to label 1."""
        emissions = (features @ self.weights).tolist()
        labels = []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (score_0 + trans_00, score_1 + trans_10)
                to_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                score_0, score_1 = max(to_0), max(to_1) + emission
            path = [score_1 >= score_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def fit_crf(sequences: Sequence[TrainingSequence]) -> LinearChainCrf:
    """Maximise the conditional likelihood of short, non-empty sequences by BFGS, to convergence."""
    objective = _Objective(sequences)
    parameters = np.zeros(sequences[0].features.shape[1] + 4)
    inverse_hessian = identity = np.eye(len(parameters))
    loss, gradient = objective(parameters)
    while np.abs(gradient).max() > _TOLERANCE:
        step = -inverse_hessian @ gradient
        while (trial := objective(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta <= 0:
            break
        parameters, (loss, gradient) = parameters + step, trial
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T
        inverse_hessian += np.outer(step, step) / (step @ gradient_delta)
    return LinearChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


class _Objective:
    """Mean negative log likelihood and its gradient, by forward-backward over padded sequences."""

    def __init__(self, sequences: Sequence[TrainingSequence]):
        lengths = np.array([len(seq.labels) for seq in sequences])
        self._present = np.arange(lengths.max()) < lengths[:, None]
        self._features = np.zeros(
            (*self._present.shape, sequences[0].features.shape[1])
        )
        self._features[self._present] = np.concatenate(
            [seq.features for seq in sequences]
        )
        self._shares = np.array([seq.weight for seq in sequences], float)
        self._shares /= self._shares.sum()

        labels = np.zeros((*self._present.shape, 2))
        labels[self._present] = np.eye(2)[
            np.concatenate([seq.labels for seq in sequences]).astype(int)
        ]
        self._observed = self._totals(
            labels, labels[:, :-1, :, None] * labels[:, 1:, None, :]
        )

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = (self._features @ parameters[:-4])[:, :, None] * (0, 1)
        # Padded positions allow only zero-cost self-transitions, so they do not affect the sums.
        log_potentials = parameters[-4:].reshape(2, 2) + emissions[:, 1:, None, :]
        log_potentials[~self._present[:, 1:]] = [[0, -np.inf], [-np.inf, 0]]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(log_potentials.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + log_potentials[:, t], axis=1
            )
        for t in reversed(range(log_potentials.shape[1])):
            backward[:, t] = np.logaddexp.reduce(
                log_potentials[:, t] + backward[:, t + 1, None], axis=2
            )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_partition[:, None, None]

        pair_probs = np.exp(
            forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :]
        )
        expected = self._totals(np.exp(forward + backward), pair_probs)
        loss = self._shares @ log_partition + parameters @ (
            _L2_PENALTY / 2 * parameters - self._observed
        )
        return loss, expected - self._observed + _L2_PENALTY * parameters

    def _totals(self, label_probs: np.ndarray, pair_probs: np.ndarray) -> np.ndarray:
        """Compute expected sufficient statistics from the label and pairwise marginals."""
        position_weights = self._shares[:, None] * self._present
        feature_totals = np.tensordot(
            position_weights * label_probs[:, :, 1], self._features
        )
        return np.concatenate(
            (feature_totals, np.tensordot(position_weights[:, 1:], pair_probs).ravel())
        )
