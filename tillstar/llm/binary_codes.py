"""Binary vector quantization with unbiased cosine similarity estimates and error bounds.

Follows Gao and Long ("RaBitQ", 2024): apply a random rotation, keep the sign bits, and store their
alignment with the vector as a correction factor. Queries are quantized to one byte per component,
using stochastic rounding to avoid bias.
"""

from dataclasses import dataclass

import numpy as np

_QUERY_LEVELS = 126


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(np.random.default_rng([seed, 0]).normal(size=(dimension,) * 2))
    return q * np.sign(np.diag(r))


@dataclass(frozen=True)
class Codes:
    """Quantized vectors, each with packed ``signs``, a correction ``factor`` and a ``query`` code."""

    signs: np.ndarray
    factor: np.ndarray
    query: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray, seed: int) -> "Codes":
        """Encode rotated unit vectors."""
        dimension = rotated.shape[1]
        magnitudes = np.abs(rotated)
        step = magnitudes.max(axis=1) / _QUERY_LEVELS
        dither = np.random.default_rng([seed, 1]).random(dimension)
        return cls(
            signs=np.packbits(rotated > 0, axis=1),
            factor=magnitudes.sum(axis=1) / np.sqrt(dimension),
            query=np.floor(rotated / step[:, None] + dither).astype(np.int8),
            step=step,
        )

    def __getitem__(self, index: np.ndarray) -> "Codes":
        return type(self)(*(field[index] for field in vars(self).values()))

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Estimate the cosine similarity between these vectors (rows) and the queries (columns)."""
        dimension = self.query.shape[1]
        signs = (
            2 * np.unpackbits(self.signs, axis=1, count=dimension).astype(np.float32)
            - 1
        )
        similarities = signs @ queries.query.T.astype(np.float32)
        similarities *= queries.step.astype(np.float32)
        similarities /= (self.factor * np.sqrt(dimension)).astype(np.float32)[:, None]
        return similarities

    def may_reach(
        self, queries: "Codes", threshold: float, z_score: float
    ) -> np.ndarray:
        """Return a mask of pairs whose upper confidence bound on similarity reaches ``threshold``.

        For a pair at the threshold, error comes from sign quantization along the query's orthogonal
        component and from query rounding, whose step size is at most 1 / ``_QUERY_LEVELS``.
        """
        squared_residual = np.maximum(1 - self.factor**2, 0) * (1 - threshold**2)
        variance = (
            squared_residual / max(self.query.shape[1] - 1, 1)
            + (0.5 / _QUERY_LEVELS) ** 2
        )
        min_estimate = threshold - z_score * np.sqrt(variance) / self.factor
        return self.estimates(queries) >= min_estimate.astype(np.float32)[:, None]
