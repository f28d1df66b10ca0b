"""Sparse linear classifiers trained by follow-the-regularised-leader, and hashed text features for them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Sparse = tuple[np.ndarray, np.ndarray]  # feature numbers and their values


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


@dataclass
class Ftrl:
    """Multinomial logistic regression with per-coordinate learning rates and an elastic-net penalty.

    ``l1`` sets weights of little use to exactly zero, ``l2`` shrinks the others.
    """

    features: int
    classes: int
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.z = np.zeros((self.features, self.classes))
        self.n = np.zeros((self.features, self.classes))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, example: Sparse, label: int) -> None:
        at, values = example
        w = self.weights(at)
        error = softmax(values @ w)
        error[label] -= 1
        gradient = np.outer(values, error)
        squares = gradient ** 2
        self.z[at] += gradient - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += squares


def train(examples: list[Sparse], labels: np.ndarray, features: int, classes: int, epochs: int = 4, seed: int = 7,
          **settings: float) -> np.ndarray:
    """Weights (features x classes) after ``epochs`` passes over the examples in random order."""
    model, random = Ftrl(features, classes, **settings), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            model.learn(examples[i], int(labels[i]))
    return model.weights()


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])
