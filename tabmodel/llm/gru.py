"""A small gated recurrent language model in NumPy, with a class-factored softmax."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Tokens the network is run on before its weights are corrected.
STEPS = 20
# Texts that are read side by side in training.
LANES = 512
RATE = 0.08


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities less 1 at each row's target, and the log probability of the target."""
    p = states @ weights.T
    p += bias
    # States lie within -1 and 1, which bounds the logits; only far larger weights could overflow.
    if np.abs(weights).sum(axis=1).max() + np.abs(bias).max() > 80:
        p -= p.max(axis=1, keepdims=True)
    rows = np.arange(len(p))
    found = p[rows, targets]
    np.exp(p, out=p)
    total = p @ np.ones(p.shape[1], dtype=p.dtype)
    p *= (1 / total)[:, None]
    p[rows, targets] -= 1
    return p, found - np.log(total)


class RecurrentModel:
    """Predicts the next token; tokens are numbered from 0, by falling frequency or nearly so.

    A token's probability is its class's times its own within the class, so a
    step costs two small softmaxes.  Classes are runs of tokens with about equal
    sums of root frequencies, which keeps those of frequent tokens the smallest.
    The state starts at zero with every text.
    """

    def __init__(self, frequencies: np.ndarray, hidden: int, classes: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        n, self.hidden = len(frequencies), hidden
        counts = np.maximum(frequencies.astype(np.float64), 0.01)
        mass = np.sqrt(counts)
        place = (np.cumsum(mass) - mass / 2) / mass.sum() * classes
        self.first = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
        self.class_of = np.repeat(np.arange(len(self.first)), np.diff(self.first, append=n))
        share = np.add.reduceat(counts, self.first)

        def small(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "input": small(n, 3 * hidden), "state": small(hidden, 3 * hidden),
            "class": small(len(share), hidden) * 0, "class_bias": np.log(share / share.sum()).astype(np.float32),
            "word": small(n, hidden) * 0, "word_bias": np.log(counts / share[self.class_of]).astype(np.float32),
        }
        self.scale = {k: np.full_like(w, 1e-3) for k, w in self.weights.items()}

    def packed(self, training: bool = False) -> bytes:
        """The weights; with ``training``, also the step sizes that further training goes on from."""
        return b"".join(w.tobytes() for part in (self.weights, self.scale)[: 1 + training] for w in part.values())

    def unpack(self, data: bytes) -> None:
        at = 0
        for part in (self.weights, self.scale):
            for k, w in part.items():
                if at == len(data):
                    return
                part[k] = np.frombuffer(data, dtype=np.float32, count=w.size, offset=at).reshape(w.shape).copy()
                at += w.nbytes

    def _step(self, tokens: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        d = self.hidden
        a, g = self.weights["input"].take(tokens, axis=0), h @ self.weights["state"]
        gates = _sigmoid(a[:, : 2 * d] + g[:, : 2 * d])
        z, r, gn = gates[:, :d], gates[:, d:], g[:, 2 * d :]
        n = np.tanh(a[:, 2 * d :] + r * gn)
        return n + z * (h - n), (h, z, r, gn, n)

    def _predict(self, states: np.ndarray, targets: np.ndarray, learn: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with ``learn``, also gradients of its negative."""
        w = self.weights
        # Sorted by class, so that each class finds its targets side by side.
        order = np.argsort(self.class_of[targets].astype(np.uint16), kind="stable")
        states, targets = states.take(order, axis=0), targets[order]
        classes = self.class_of[targets]
        p, sorted_out = _softmax(states, w["class"], w["class_bias"], classes)
        slope = None
        if learn is not None:
            learn["class"], learn["class_bias"] = p.T @ states, np.ones(len(p), dtype=p.dtype) @ p
            learn["word"], learn["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
            slope = p @ w["class"]
        bounds = np.searchsorted(classes, np.arange(len(self.first) + 1)).tolist()
        tokens = [*self.first.tolist(), len(self.class_of)]
        for a, b, low, high in zip(bounds[:-1], bounds[1:], tokens[:-1], tokens[1:], strict=True):
            # The only token of a class is certain once the class is.
            if a == b or high - low == 1:
                continue
            inside = w["word"][low:high]
            p, found = _softmax(states[a:b], inside, w["word_bias"][low:high], targets[a:b] - low)
            sorted_out[a:b] += found
            if learn is not None:
                learn["word"][low:high], learn["word_bias"][low:high] = p.T @ states[a:b], np.ones(b - a, dtype=p.dtype) @ p
                slope[a:b] += p @ inside
        out = np.empty_like(sorted_out)
        out[order] = sorted_out
        if slope is not None:
            unsorted = np.empty_like(slope)
            unsorted[order] = slope
            slope = unsorted
        return out, slope

    def train(self, tokens: np.ndarray, end: int) -> None:
        """One pass over a stream of texts that each close with ``end``, by truncated backpropagation.

        The stream is read in lanes side by side, and each lane's state is carried from window to window.
        """
        lanes = max(1, min(LANES, len(tokens) // STEPS))
        length = -(-len(tokens) // lanes)
        stream = np.concatenate((tokens, np.full(lanes * length - len(tokens), end))).reshape(lanes, length).T
        before = np.concatenate((np.full((1, lanes), end), stream[:-1]))
        h = np.zeros((lanes, self.hidden), dtype=np.float32)
        for start in range(0, length, STEPS):
            inputs, targets = before[start : start + STEPS], stream[start : start + STEPS]
            kept, states = [], []
            for x in inputs:
                h = h * (x != end)[:, None].astype(np.float32)
                h, memory = self._step(x, h)
                kept.append(memory)
                states.append(h)
            learn: dict[str, np.ndarray] = {}
            slope = self._predict(np.concatenate(states), targets.ravel(), learn)[1].reshape(len(inputs), lanes, self.hidden)
            self._backward(inputs, kept, slope, end, learn)
            for k, g in learn.items():
                g *= np.float32(1 / lanes)
                self.scale[k] += g * g
                g /= np.sqrt(self.scale[k])
                g *= np.float32(RATE)
                self.weights[k] -= g

    def _backward(self, inputs: np.ndarray, kept: list[tuple[np.ndarray, ...]], slope: np.ndarray, end: int, learn: dict[str, np.ndarray]) -> None:
        state, carried, width = self.weights["state"], np.zeros_like(slope[0]), self.hidden
        at_inputs = np.empty((len(inputs), slope.shape[1], 3 * width), dtype=np.float32)
        at_states = np.empty_like(at_inputs)
        for i in range(len(inputs) - 1, -1, -1):
            h, z, r, gn, n = kept[i]
            d = carried + slope[i]
            gates, through = at_inputs[i], at_states[i]
            dn = gates[:, 2 * width :]
            np.multiply(d * (1 - z), 1 - n * n, out=dn)
            np.multiply(d * (h - n), z * (1 - z), out=gates[:, :width])
            np.multiply(dn * gn, r * (1 - r), out=gates[:, width : 2 * width])
            through[:, : 2 * width] = gates[:, : 2 * width]
            np.multiply(dn, r, out=through[:, 2 * width :])
            carried = (d * z + through @ state.T) * (inputs[i] != end)[:, None].astype(np.float32)
        learn["state"] = np.concatenate([h for h, *_ in kept]).T @ at_states.reshape(-1, 3 * width)
        tokens, at_inputs = inputs.ravel(), at_inputs.reshape(-1, 3 * width)
        learn["input"] = np.zeros_like(self.weights["input"])
        # Token 0 is the most frequent by far, so its rows are added up without sorting them.
        learn["input"][0] = (tokens == 0).astype(np.float32) @ at_inputs
        others = np.flatnonzero(tokens)
        order = others[np.argsort(tokens[others].astype(np.uint16), kind="stable")]
        if len(order):
            opens = np.flatnonzero(np.diff(tokens[order], prepend=0))
            by_token = np.ascontiguousarray(at_inputs.take(order, axis=0).T)
            learn["input"][tokens[order[opens]]] = np.add.reduceat(by_token, opens, axis=1).T

    def score(self, texts: Sequence[np.ndarray], end: int) -> np.ndarray:
        """Log10 probability of each text, every one a run of tokens that closes with ``end``.

        Texts are read side by side, longest first, each to its very end.
        """
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.empty(0, dtype=np.int64)
        lengths = lengths[order]
        first = np.cumsum(lengths) - lengths
        total = np.zeros(len(texts))
        h, x = np.zeros((len(texts), self.hidden), dtype=np.float32), np.full(len(texts), end)
        states, targets, owners, waiting = [], [], [], 0
        steps = int(lengths[0]) if len(lengths) else 0
        reading = np.searchsorted(-lengths, -np.arange(steps), side="left")
        for t in range(steps):
            n = int(reading[t])
            h, _ = self._step(x[:n], h[:n])
            x = flat[first[:n] + t]
            states.append(h)
            targets.append(x)
            owners.append(n)
            waiting += n
            if waiting >= 16_384 or t == steps - 1:
                found = self._predict(np.concatenate(states), np.concatenate(targets))[0]
                total += np.bincount(np.concatenate([np.arange(n) for n in owners]), weights=found, minlength=len(texts))
                states, targets, owners, waiting = [], [], [], 0
        out = np.empty(len(texts))
        out[order] = total / np.log(10)
        return out
