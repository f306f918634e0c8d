"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

N-grams are stored as matrices of code points, one n-gram per row, with the predicted character last.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from terrace.llm.arrays import GOLDEN_GAMMA, mix64

# Unigrams back off to a uniform distribution over all code points.
CODE_POINTS = 0x110000

DISCOUNT_RANGE = (0.3, 0.95)


def hash_columns(columns: np.ndarray | list[np.ndarray], n_rows: int) -> np.ndarray:
    """Compute a 64-bit hash for each of `n_rows` n-grams given in columnar form."""
    hashes = np.zeros(n_rows, np.uint64)
    for column in columns:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


@dataclass(frozen=True)
class HashArray:
    """N-gram lookup table backed by two parallel arrays, sorted by hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> Self:
        """Build a lookup table from distinct n-grams and a scalar or row of values for each."""
        hashes, sort_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
        return cls(hashes, values[sort_indices])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full((len(ngrams), *self.values.shape[1:]), default)
        query_hashes = _hash_ngrams(ngrams)
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices].T, default
        ).T


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    levels: list[tuple[HashArray, HashArray]]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Fit all orders from counts of distinct highest-order n-grams (at least one required)."""
        levels = []
        while ngrams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), *DISCOUNT_RANGE
            )
            context_hashes, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            discounted_probs = (
                (counts - discount) / context_totals[context_ids]
            ).astype(np.float32)
            backoff_weights = (
                discount * np.bincount(context_ids) / context_totals
            ).astype(np.float32)
            hashes, sort_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
            levels.append(
                (
                    HashArray(hashes, discounted_probs[sort_indices]),
                    HashArray(context_hashes, backoff_weights),
                )
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, unique_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_indices, 1:]
        return cls(levels[::-1])

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / CODE_POINTS)
        for n, (discounted_probs, backoff_weights) in enumerate(self.levels, start=1):
            probs = (
                discounted_probs.get(ngrams[:, -n:], 0)
                + backoff_weights.get(ngrams[:, -n:-1], 1) * probs
            )
        return -np.log2(probs)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return mix64(hash_columns(ngrams.T, len(ngrams)))
