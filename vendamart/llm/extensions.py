"""Longest common extension (LCE) queries using binary search on Karp-Rabin fingerprints.

A query takes logarithmic time regardless of match length, so a text of one symbol repeated a
million times costs little more than any other. Two different substrings collide about once in
2^62 comparisons.
"""

from __future__ import annotations

import numpy as np

# (prime, base) pairs for the polynomial hashes. The product of two residues fits in 63 bits.
_MODULI = ((2**31 - 1, 950_706_376), (2**31 - 19, 1_343_714_438))


class LongestCommonExtensions:
    """Answers vectorized LCE queries over a text represented by its symbols' 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        self.symbols = (hashes >> np.uint64(1)).view(np.int64)
        self._tables = []
        for shift, (prime, base) in zip((0, 31), _MODULI, strict=True):
            powers = _modular_powers(base, prime, len(hashes) + 1)
            terms = (self.symbols >> shift & (2**31 - 1)) * powers[:-1] % prime
            prefix_sums = np.concatenate([[0], np.cumsum(terms) % prime])
            self._tables.append((prime, powers, prefix_sums.astype(np.int32)))

    def forwards(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the length of the match starting at each pair of positions, up to `limit`."""
        return self._search(left, right, limit, is_backwards=False)

    def backwards(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the length of the match just before each pair of positions, up to `limit`."""
        return self._search(left, right, limit, is_backwards=True)

    def _search(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, is_backwards: bool
    ) -> np.ndarray:
        low, high = np.zeros_like(limit), limit.copy()
        # Try the limit first, which resolves most pairs in one step.
        active, length = np.arange(len(limit)), limit
        while len(active):
            offset = length * is_backwards
            is_match = self._agree(
                left[active] - offset, right[active] - offset, length
            )
            low[active[is_match]], high[active[~is_match]] = (
                length[is_match],
                length[~is_match] - 1,
            )
            active = active[low[active] < high[active]]
            length = (low[active] + high[active] + 1) // 2
        return low

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(left), bool)
        for prime, powers, prefix_sums in self._tables:
            left_hash = prefix_sums[left + length] - prefix_sums[left]
            right_hash = prefix_sums[right + length] - prefix_sums[right]
            is_match &= (
                left_hash * powers[right] - right_hash * powers[left]
            ) % prime == 0
        return is_match


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        next_powers = (
            powers[: count - len(powers)] * pow(base, len(powers), prime) % prime
        )
        powers = np.concatenate([powers, next_powers])
    return powers
