"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

Time is the first axis of every array, so one step works on all windows at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class SequenceTagger:
    """`weights`: per direction (f, b) the gates' input table and recurrence, then output, bias and transitions."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, symbols: int, tags: int, hidden: int = 16, seed: int = 7) -> SequenceTagger:
        draw = np.random.default_rng(seed).normal
        w = {f"in_{d}": draw(0, 0.3, (symbols, 4 * hidden)) for d in "fb"} | {f"re_{d}": draw(0, 0.2, (hidden, 4 * hidden)) for d in "fb"}
        w |= {"out": draw(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, x: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """Hidden states of one direction; `trace` gets what the gradient needs."""
        table, recur = self.weights[f"in_{d}"], self.weights[f"re_{d}"]
        n = recur.shape[0]
        h = c = np.zeros((x.shape[1], n), dtype=np.float32)
        out = np.empty((*x.shape, n), dtype=np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = table[x[t]] + h @ recur
            gates, g = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            new = f * c + i * g
            squashed = np.tanh(new)
            if trace is not None:
                trace.append((t, i, f, o, g, c, squashed, h))
            c, h = new, o * squashed
            out[t] = h
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag at each step of windows `x` (steps, windows)."""
        states = np.concatenate([self._run(x, d) for d in "fb"], axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window (Viterbi)."""
        move = self.weights["move"]
        best, back = scores[0], np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + move
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.zeros(scores.shape[:2], dtype=np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(back[t], tags[t][:, None].astype(np.int64), 1)[:, 0]
        return tags

    def odds(self, scores: np.ndarray, tags: np.ndarray) -> float:
        """Log-odds of one tagged span against plain text (tag 0) in its place."""
        move, path = self.weights["move"], np.concatenate(([0], tags, [0]))
        steps = np.arange(len(tags))
        return float((scores[steps, tags] - scores[steps, 0]).sum() + move[path[:-1], path[1:]].sum() - (len(tags) + 1) * move[0, 0])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags `y` and its gradient in each weight."""
        w, steps, windows = self.weights, *x.shape
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(x, d, traces[d]) for d in "fb"], axis=2)
        scores = states @ w["out"] + w["bias"]

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + w["move"], 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(w["move"] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        likely = np.exp(ahead + behind - total[:, None])
        gold = np.take_along_axis(scores, y[:, :, None], 2).sum() + w["move"][y[:-1], y[1:]].sum()
        d_move = np.zeros_like(w["move"])
        for t in range(1, steps):
            d_move += np.exp(ahead[t - 1][:, :, None] + w["move"] + (scores[t] + behind[t] - total[:, None])[:, None, :]).sum(axis=0)
        np.subtract.at(d_move, (y[:-1].ravel(), y[1:].ravel()), 1)
        d_scores = likely
        np.put_along_axis(d_scores, y[:, :, None], np.take_along_axis(d_scores, y[:, :, None], 2) - 1, 2)
        d_scores /= windows

        grads = {"out": np.tensordot(states, d_scores, ((0, 1), (0, 1))), "bias": d_scores.sum(axis=(0, 1)), "move": d_move / windows}
        n = w["re_f"].shape[0]
        d_states, symbols = d_scores @ w["out"].T, np.arange(len(w["in_f"]))[:, None]
        for k, d in enumerate("fb"):
            table, recur = np.zeros_like(w[f"in_{d}"]), np.zeros_like(w[f"re_{d}"])
            dh = dc = np.zeros((windows, n), dtype=np.float32)
            for t, i, f, o, g, c, squashed, h in reversed(traces[d]):
                dh = dh + d_states[t][:, k * n : (k + 1) * n]
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1)
                table += (x[t] == symbols).astype(np.float32) @ dz
                recur += h.T @ dz
                dh, dc = dz @ w[f"re_{d}"].T, dc * f
            grads |= {f"in_{d}": table, f"re_{d}": recur}
        return float((total.sum() - gold) / windows), grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.01, seed: int = 7) -> float:
        """Train on windows `x` with tags `y` by Adam; returns the mean loss of the last epoch."""
        rng, step, losses = np.random.default_rng(seed), 0, [0.0]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order, losses = rng.permutation(x.shape[1]), []
            for at in range(0, len(order), batch):
                part, step = order[at : at + batch], step + 1
                loss, grads = self.gradients(x[:, part], y[:, part])
                losses.append(loss)
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    size = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[k] = (self.weights[k] - size * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        return float(np.mean(losses))
