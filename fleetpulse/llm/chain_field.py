"""A linear-chain conditional random field with two labels, in numpy."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainField:
    """Weights by feature name, and ``change[a, b]`` for label b after label a."""

    def __init__(self):
        self.weights: dict[str, tuple[float, float]] = {}
        self.change = np.zeros((2, 2))

    def fit(
        self, chains: list[list[tuple[str, ...]]], labels: list[list[int]],
        steps: int = 150, rate: float = 0.2, decay: float = 1e-3,
    ) -> ChainField:
        """Maximize the likelihood of the labels by gradient steps on all chains together."""
        names = {f: i for i, f in enumerate(sorted({f for c in chains for fs in c for f in fs}))}
        n, longest = len(chains), max(map(len, chains))
        rows, cells = [], []
        truth = np.zeros((n, longest, 2))
        for i, (chain, own) in enumerate(zip(chains, labels)):
            truth[i, np.arange(len(own)), own] = 1
            for t, features in enumerate(chain):
                rows += [names[f] for f in features]
                cells += [i * longest + t] * len(features)
        rows, cells = np.array(rows), np.array(cells)
        there = truth.sum(axis=2)
        weights = np.zeros((len(names), 2))
        squares, change_squares = np.full((len(names), 2), 1e-6), np.full((2, 2), 1e-6)
        pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        for _ in range(steps):
            scores = np.stack(
                [np.bincount(cells, weights[rows, k], n * longest) for k in (0, 1)], axis=1
            ).reshape(n, longest, 2)
            single, double = self._expected(scores, there)
            d = truth - single
            gradient = np.stack(
                [np.bincount(rows, d.reshape(-1, 2)[cells, k], len(names)) for k in (0, 1)], axis=1
            ) / n - decay * weights
            squares += gradient**2
            weights += rate * gradient / np.sqrt(squares)
            gradient = (pairs - double) / n - decay * self.change
            change_squares += gradient**2
            self.change = self.change + rate * gradient / np.sqrt(change_squares)
        self.weights = {f: tuple(weights[i].tolist()) for f, i in names.items()}
        return self

    def _expected(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every place, and expected counts of label pairs."""
        steps = scores.shape[1]
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + self.change, 1)
        for t in range(steps - 2, -1, -1):
            onward = _log_sum(self.change + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = onward * there[:, t + 1, None]  # nothing follows a chain's end
        both = ahead + back
        single = np.exp(both - _log_sum(both, 2)[..., None]) * there[..., None]
        joint = ahead[:, :-1, :, None] + self.change + (scores + back)[:, 1:, None]
        total = _log_sum(joint.reshape(*joint.shape[:2], 4), 2)[..., None, None]
        return single, (np.exp(joint - total) * there[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, scores: list[tuple[float, float]]) -> list[int]:
        """The likeliest labels (Viterbi) for summed feature weights of each place."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        best0 = best1 = 0.0
        back = []
        for i, (s0, s1) in enumerate(scores):
            if i:
                a, b, c, d = best0 + stay0, best1 + to0, best0 + to1, best1 + stay1
                back.append((b > a, d >= c))
                best0, best1 = max(a, b), max(c, d)
            best0, best1 = best0 + s0, best1 + s1
        if not scores:
            return []
        out = [int(best1 > best0)]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]
