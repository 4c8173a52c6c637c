"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word ids. A word's input is the mean of trained vectors for the
word itself and for its character runs, so unseen spellings of known stems
still carry meaning. ``gradients`` is the exact derivative of the loss.
"""

from __future__ import annotations

import zlib

import numpy as np

WORD_ROWS = 1 << 14
CHAR_ROWS = 1 << 15
RUNS = (4, 5, 6)  # bytes in a character run


def word_features(word: str) -> np.ndarray:
    """Rows of the input table for a word and its character runs."""
    raw = f"^{word}$".encode()
    rows = [zlib.crc32(raw) % WORD_ROWS]
    for n in RUNS:
        rows += [WORD_ROWS + zlib.crc32(raw[i : i + n]) % CHAR_ROWS for i in range(len(raw) - n + 1)]
    return np.array(rows, np.int32)


def _sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of the ``values`` that go to each of ``count`` rows."""
    width = values.shape[-1]
    at = rows.reshape(-1, 1).astype(np.int64) * width + np.arange(width)
    total = np.bincount(at.ravel(), values.ravel(), minlength=count * width)
    return total.reshape(count, width).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """``p`` holds the parameters by name; id 0 stands for padding."""

    def __init__(self, size: int = 12, inputs: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.size = size
        self.p = {
            "table": draw(WORD_ROWS + CHAR_ROWS, inputs, by=0.3),
            "w": draw(inputs, 6 * size, by=0.4),  # update, reset, new: forward then backward
            "b": np.zeros(6 * size, np.float32),
            "u0": draw(size, 3 * size, by=0.25),
            "u1": draw(size, 3 * size, by=0.25),
            "attend": draw(2 * size, by=0.1),
            "out": draw(2 * size, by=0.3),
            "bias": np.full(1, -1, np.float32),
        }

    def inputs(self, features: list[np.ndarray]) -> np.ndarray:
        """Gate inputs of words, with a row of zeros for padding before them."""
        out = np.zeros((len(features) + 1, self.p["w"].shape[1]), np.float32)
        if features:
            out[1:] = self._means(features)[0] @ self.p["w"] + self.p["b"]
        return out

    def _means(self, features: list[np.ndarray]):
        sizes = np.array([len(f) for f in features])
        rows = np.concatenate(features)
        starts = np.cumsum(sizes) - sizes
        total = np.add.reduceat(self.p["table"][rows], starts, axis=0)
        return total / sizes[:, None].astype(np.float32), rows, sizes

    def _states(self, x: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
        n, steps, _ = x.shape
        k = self.size
        h = np.zeros((n, k), np.float32)
        states = np.empty((n, steps, k), np.float32)
        for t in range(steps):
            g = h @ u
            gates = _sigmoid(x[:, t, : 2 * k] + g[:, : 2 * k])
            z, r = gates[:, :k], gates[:, k:]
            new = np.tanh(x[:, t, 2 * k :] + r * g[:, 2 * k :])
            if keep is not None:
                keep.append((h, z, r, new, g[:, 2 * k :]))
            h = new + z * (h - new)
            states[:, t] = h
        return states

    def logits(self, windows: np.ndarray, inputs: np.ndarray, memo: dict | None = None) -> np.ndarray:
        """Score of every window (rows of word ids, 0 after the end)."""
        k = 3 * self.size
        x = inputs[windows]
        keep = ([], []) if memo is not None else (None, None)
        ahead = self._states(x[:, :, :k], self.p["u0"], keep[0])
        back = self._states(x[:, ::-1, k:], self.p["u1"], keep[1])[:, ::-1]
        states = np.concatenate([ahead, back], axis=2)
        weight = states @ self.p["attend"]
        weight[:, 1:][windows[:, 1:] == 0] = -np.inf  # an empty window attends its first place
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,ntk->nk", weight, states)
        if memo is not None:
            memo.update(states=states, weight=weight, pooled=pooled, keep=keep)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, windows: np.ndarray, features: list[np.ndarray], target: np.ndarray) -> dict:
        """Derivatives of the mean cross-entropy by every parameter."""
        k = self.size
        means, rows, sizes = self._means(features)
        memo: dict = {}
        logits = self.logits(windows, self.inputs(features), memo)
        states, weight, pooled = memo["states"], memo["weight"], memo["pooled"]
        d = ((_sigmoid(logits) - target) / len(target)).astype(np.float32)
        grad = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("nk,ntk->nt", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        grad["attend"] = np.einsum("nt,ntk->k", d_weight, states)
        d_states = weight[:, :, None] * d_pooled[:, None] + d_weight[:, :, None] * self.p["attend"]
        d_x = [
            self._back(d_states[:, :, :k], memo["keep"][0], "u0", grad),
            self._back(d_states[:, ::-1, k:], memo["keep"][1], "u1", grad)[:, ::-1],
        ]
        d_inputs = _sum_rows(windows, np.concatenate(d_x, axis=2), len(features) + 1)[1:]
        grad["w"], grad["b"] = means.T @ d_inputs, d_inputs.sum(axis=0)
        d_means = d_inputs @ self.p["w"].T / sizes[:, None].astype(np.float32)
        grad["table"] = _sum_rows(rows, np.repeat(d_means, sizes, axis=0), len(self.p["table"]))
        return grad

    def _back(self, d_states: np.ndarray, keep: list, name: str, grad: dict) -> np.ndarray:
        u, k = self.p[name], self.size
        d_u, d_h = np.zeros_like(u), np.zeros_like(d_states[:, 0])
        d_x = np.empty((*d_states.shape[:2], 3 * k), np.float32)
        for t in range(d_states.shape[1] - 1, -1, -1):
            h, z, r, new, g = keep[t]
            d_h = d_h + d_states[:, t]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_z = d_h * (h - new) * z * (1 - z)
            d_r = d_new * g * r * (1 - r)
            d_x[:, t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_g = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_u += h.T @ d_g
            d_h = d_h * z + d_g @ u.T
        grad[name] = d_u
        return d_x


class Adam:
    """Gradient steps with running means of the gradient and its square."""

    def __init__(self, p: dict[str, np.ndarray], rate: float):
        self.p, self.rate, self.t = p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in p.items()}
        self.square = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, grad: dict[str, np.ndarray]) -> None:
        self.t += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        for k, g in grad.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.p[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
