"""Improved consistent weighted sampling (Ioffe, 2010) and helpers for weighted Jaccard similarity."""

import numpy as np

from threadmill.llm import text_blocks as tb

_BATCH_ELEMENTS = 256


class WeightedMinHash:
    """Computes MinHash signatures of ``bands * band_size`` samples for weighted sets.

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity ``s``, so they collide on
    at least one band with probability ``1 - (1 - s ** band_size) ** bands``.
    """

    def __init__(self, bands: int, band_size: int, seed: int):
        self.bands = bands
        self._salts = np.random.default_rng(seed).integers(
            0, 1 << 64, bands * band_size, np.uint64
        )

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set, with one hash per sample.

        ``elements`` must be 64-bit hashes and ``weights`` must be positive.
        """
        sample_idx = np.arange(len(self._salts))
        min_ranks = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(elements), _BATCH_ELEMENTS):
            batch = slice(start, start + _BATCH_ELEMENTS)
            ranks, levels = self._ranks(elements[batch], weights[batch])
            min_idx = ranks.argmin(axis=0)
            is_lower = ranks[min_idx, sample_idx] < min_ranks
            min_ranks[is_lower] = ranks[min_idx, sample_idx][is_lower]
            signature[is_lower] = tb.combine_hashes(
                elements[batch][min_idx], levels[min_idx, sample_idx].astype(np.int64)
            )[is_lower]
        return signature

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band, salted so that different bands with equal samples get different keys."""
        return (
            tb.mix64(self.samples(elements, weights) + self._salts)
            .reshape(self.bands, -1)
            .sum(axis=1)
        )

    def _ranks(
        self, elements: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the paper's ``ln a`` and ``t`` for every element and sample."""
        bits = tb.mix64(elements[:, None] ^ self._salts)
        (gamma, high_byte), (step_sizes, low_byte) = _sample_gamma_and_byte(
            bits
        ), _sample_gamma_and_byte(tb.mix64(bits))
        offsets = (high_byte + low_byte / 256) / 256
        levels = np.floor(
            np.log(weights).astype(np.float32)[:, None] / step_sizes + offsets
        )
        return np.log(gamma) - step_sizes * (levels - offsets + 1), levels


def intersection_weight(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each element shared by two non-empty, sorted sets."""
    positions = np.minimum(
        other_elements.searchsorted(elements), len(other_elements) - 1
    )
    return np.minimum(weights, other_weights[positions]).sum(
        where=other_elements[positions] == elements
    )


def _sample_gamma_and_byte(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Derive a Gamma(2, 1) variate and an independent byte value from each random 64-bit integer."""
    halves = bits.view(np.uint32)
    uniform = (halves >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2.0**-24)
    return -np.log(uniform[:, ::2] * uniform[:, 1::2]), bits.astype(np.uint8).astype(
        np.float32
    )
