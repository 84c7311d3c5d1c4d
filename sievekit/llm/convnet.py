"""A small convolutional network over bytes, trained and applied with numpy.

An example is a set of byte windows. Filters of ``width`` bytes slide over each
window and keep their largest response; the mean and the maximum over the
windows are combined into one probability. As bytes are symbols, a filter is a
table of weights per place and byte value, and applying it is a look-up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class ByteConvNet:
    filters: np.ndarray  # place, byte, filter
    bias: np.ndarray
    weights: np.ndarray  # of the means, then of the maxima over windows
    shift: np.ndarray

    @classmethod
    def new(cls, width: int, filters: int, seed: int = 0) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32),
            np.zeros(filters, np.float32),
            rng.normal(0, 0.3, 2 * filters).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Responses of all filters at each place of the last axis of ``data``."""
        width = len(self.filters)
        places = data.shape[-1] - width + 1
        total = self.filters[0][data[..., :places]]
        for k in range(1, width):
            total += self.filters[k][data[..., k : k + places]]
        return total

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        """Probability from the largest responses, ``(..., windows, filters)``."""
        hidden = np.maximum(pooled + self.bias, 0)
        features = np.concatenate([hidden.mean(axis=-2), hidden.max(axis=-2)], axis=-1)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.shift[0], -30, 30)))

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of examples shaped ``(examples, windows, bytes)``."""
        parts = [self.combine(self.respond(windows[i : i + 256]).max(axis=-2)) for i in range(0, len(windows), 256)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def peaks(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each row of ``windows``, and the bytes it answers to."""
        response = self.respond(windows)
        place = response.argmax(axis=-2)
        rows = np.arange(len(windows))[:, None, None]
        seen = windows[rows, place[..., None] + np.arange(len(self.filters))]
        return np.take_along_axis(response, place[:, None], axis=-2)[:, 0], seen

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, epochs: int, rate: float = 0.01, batch: int = 64,
        peaks: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None,
    ) -> None:
        """Adam on the log loss, both labels weighted alike.

        ``peaks`` pools one example as ``peaks`` above does, which is the default.
        Examples can have any number of windows; one at a time is held unpooled.
        """
        rng, pool = np.random.default_rng(1), peaks or self.peaks
        share = float(np.clip(labels.mean(), 0.01, 0.99))
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        params = [self.filters, self.bias, self.weights, self.shift]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        n = len(self.bias)
        for _ in range(epochs):
            order = rng.permutation(len(examples))
            for start in range(0, len(order), batch):
                at = order[start : start + batch]
                if peaks is None and isinstance(examples, np.ndarray):
                    pooled, seen = pool(examples[at].reshape(-1, examples.shape[-1]))
                    sizes = np.full(len(at), examples.shape[1])
                else:
                    made = [pool(examples[i]) for i in at]
                    pooled, seen = (np.concatenate(x) for x in zip(*made, strict=True))
                    sizes = np.array([len(top) for top, _ in made])
                starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(at)), sizes)
                hidden = np.maximum(pooled + self.bias, 0)
                highest = np.maximum.reduceat(hidden, starts)
                features = np.concatenate([np.add.reduceat(hidden, starts) / sizes[:, None], highest], axis=-1).astype(np.float32)
                chance = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.shift[0], -30, 30)))
                error = ((chance - labels[at]) * importance[at] / len(at)).astype(np.float32)
                top = hidden == highest[owner]
                shared = np.add.reduceat(top, starts, dtype=np.float32)[owner]
                back = error[owner, None] * (self.weights[:n] / sizes[owner, None] + self.weights[n:] * top / shared)
                back = (back * (hidden > 0)).astype(np.float32)
                slopes = [np.zeros_like(self.filters), back.sum(axis=0), error @ features, error.sum(keepdims=True)]
                for k in range(len(self.filters)):
                    np.add.at(slopes[0][k], (seen[..., k], np.arange(n)), back)
                step += 1
                for p, slope, m, v in zip(params, slopes, first, second, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
