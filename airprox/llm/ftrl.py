"""Sparse logistic regression trained with follow-the-regularised-leader.

An example is a set of feature numbers with their values. Each coordinate
has its own learning rate, and the L1 penalty leaves most weights exactly
zero, so a model is a short list of weights that fits in any task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LinearModel:
    """Non-zero rows of the weights, one column per class."""

    classes: list
    size: int
    rows: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def dense(self) -> np.ndarray:
        """All weights, for looking up by feature number."""
        table = np.zeros((self.size, len(self.classes)), dtype=np.float32)
        table[self.rows] = self.weights
        return table

    def probabilities(self, table: np.ndarray, features: np.ndarray, values: np.ndarray | float = 1.0) -> np.ndarray:
        """Class probabilities of one example; ``table`` comes from ``dense``."""
        found = table[features]
        scores = values @ found if isinstance(values, np.ndarray) else values * found.sum(axis=0)
        return softmax((scores + self.bias) / self.temperature)


def fit(
    examples: list[tuple[np.ndarray, np.ndarray | float]],
    labels: list,
    size: int,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 1.0,
    l2: float = 1.0,
    passes: int = 3,
) -> LinearModel:
    """Train on examples in the given order, ``passes`` times.

    The last fifth is held back to fit the temperature that makes the
    probabilities honest. Without any example, or with one class only, the
    model answers with what it has seen.
    """
    classes = sorted(set(labels))
    number = {c: i for i, c in enumerate(classes)}
    target = np.eye(len(classes))
    z = np.zeros((size + 1, len(classes)))
    n = np.zeros((size + 1, len(classes)))

    def weights(at) -> np.ndarray:
        # The last row is the bias, which carries no penalty.
        pull, free = np.abs(z[at]) - l1, (np.asarray(at) == size)[..., None]
        pull = np.where(free, np.abs(z[at]), np.maximum(pull, 0))
        return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + np.where(free, 0, l2))

    kept = len(examples) - len(examples) // 5
    for _ in range(passes):
        for (features, values), label in zip(examples[:kept], labels[:kept]):
            at = np.append(features, size)
            x = np.append(np.broadcast_to(values, len(features)), 1.0)[:, None]
            w = weights(at)
            error = softmax((x * w).sum(axis=0)) - target[number[label]]
            gradient = x * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown

    table = weights(np.arange(size + 1))
    rows = np.flatnonzero(table[:size].any(axis=1))
    model = LinearModel(classes, size, rows, table[rows].astype(np.float32), table[size])
    if len(examples) > kept and len(classes) > 1:
        table = model.dense()
        raw = [
            (np.broadcast_to(v, len(f)) @ table[f] + model.bias) for f, v in examples[kept:]
        ]
        model.temperature = _temperature(np.array(raw), np.array([number[y] for y in labels[kept:]]))
    return model


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores with the least log loss on held-back rows."""
    choices = np.geomspace(0.25, 8, 61)
    rows = np.arange(len(labels))
    losses = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])
