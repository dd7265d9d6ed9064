"""A small linear-chain conditional random field over the labels outside, begin and inside."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_STEPS = 150
_RATE = 0.15
_PENALTY = 1e-3


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _expected(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities at every place, and expected label changes, by the forward-backward algorithm."""
    count, length, _ = emissions.shape
    forward, backward = np.empty_like(emissions), np.zeros_like(emissions)
    forward[:, 0] = emissions[:, 0]
    for t in range(1, length):
        forward[:, t] = emissions[:, t] + _log_sum(forward[:, t - 1, :, None] + moves, 1)
    for t in range(length - 2, -1, -1):
        backward[:, t] = _log_sum(moves + (emissions[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
    total = _log_sum(forward[:, -1], 1)[:, None]
    changes = np.zeros((3, 3))
    for t in range(length - 1):
        joint = forward[:, t, :, None] + moves + (emissions[:, t + 1] + backward[:, t + 1])[:, None, :]
        changes += np.exp(joint - total[:, :, None]).sum(axis=0)
    return np.exp(forward + backward - total[:, :, None]), changes


@dataclass(frozen=True)
class ChainModel:
    """``weights`` has a row of three label scores for each feature; ``moves`` scores each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, n_features: int) -> ChainModel:
        """Maximise the penalised likelihood of ``labels`` (sequences x places).

        ``features`` adds an axis with the numbers of the features that hold at each place.
        """
        weights, moves = np.zeros((n_features, 3)), np.zeros((3, 3))
        one_hot = np.eye(3)[labels]
        seen_moves = np.einsum("nti,ntj->ij", one_hot[:, :-1], one_hot[:, 1:])
        flat = features.reshape(-1, features.shape[2])
        state = [np.zeros_like(x) for x in (weights, weights, moves, moves)]
        for step in range(1, _STEPS + 1):
            chances, changes = _expected(weights[features].sum(axis=2), moves)
            error = (one_hot - chances).reshape(-1, 3)
            gradient = np.stack(
                [
                    np.bincount(flat.ravel(), np.repeat(error[:, y], flat.shape[1]), minlength=n_features)
                    for y in range(3)
                ],
                axis=1,
            )
            for value, slope, at in ((weights, gradient, 0), (moves, seen_moves - changes, 2)):
                slope = slope / len(labels) - _PENALTY * value
                mean, square = state[at], state[at + 1]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value += _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(weights, moves)

    def margin(self) -> np.ndarray:
        """By how much a label's transitions can at most be better than those of outside, for any neighbours."""
        into, out = self.moves - self.moves[:, :1], self.moves - self.moves[:1]
        return np.maximum(into.max(axis=0), 0) + np.maximum(out.max(axis=1), 0)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """The best labels of one sequence, by the Viterbi algorithm.

        Where outside leads by more than any transition could make up, it is part
        of every best sequence. Only the stretches between such places are searched.
        """
        labels = np.zeros(len(emissions), np.int8)
        open_places = np.flatnonzero((emissions[:, :1] - emissions[:, 1:] <= self.margin()[1:]).any(axis=1))
        if len(open_places):
            for stretch in np.split(open_places, np.flatnonzero(np.diff(open_places) > 1) + 1):
                first, last = int(stretch[0]), int(stretch[-1])
                labels[first : last + 1] = self._search(emissions[first : last + 1], first > 0, last + 1 < len(emissions))
        return labels

    def _search(self, emissions: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
        moves = self.moves.tolist()
        rows = emissions.tolist()
        scores = [score + (moves[OUTSIDE][y] if after_outside else 0.0) for y, score in enumerate(rows[0])]
        came_from = []
        for row in rows[1:]:
            best = [max(range(3), key=lambda x, y=y: scores[x] + moves[x][y]) for y in range(3)]
            scores = [row[y] + scores[best[y]] + moves[best[y]][y] for y in range(3)]
            came_from.append(best)
        if before_outside:
            scores = [score + moves[y][OUTSIDE] for y, score in enumerate(scores)]
        path = [max(range(3), key=scores.__getitem__)]
        for best in reversed(came_from):
            path.append(best[path[-1]])
        return path[::-1]
