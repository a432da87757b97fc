"""Relative Lempel-Ziv factorization of a document against reference blocks (Kuruppu, Puglisi and Zobel 2010).

Documents and blocks are arrays of non-negative word codes. Hashes are only used to find candidates;
every match is verified against the codes themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.batches import offsets_from_lengths
from shelfcast.llm.words import RollingHasher

_BLOCK_END, _DOCUMENT_END = -1, -2


class Factor(NamedTuple):
    """A match of ``length`` words at offset ``start`` in the document and offset ``source`` in the reference."""

    start: int
    length: int
    source: int


class Reference:
    """Concatenated reference blocks, each followed by a sentinel so that matches cannot cross block boundaries."""

    def __init__(self, blocks: Sequence[np.ndarray]):
        self._block_starts = offsets_from_lengths([len(block) + 1 for block in blocks])
        self._reach = max(map(len, blocks)) + 1
        padded = np.full(self._block_starts[-1] + self._reach, _BLOCK_END, np.int32)
        for start, block in zip(self._block_starts, blocks):
            padded[start : start + len(block)] = block
        self.words = padded[: self._block_starts[-1]]
        self._suffixes = sliding_window_view(padded, self._reach)
        self._hasher = RollingHasher(self.words)

    def block_of(self, sources: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._block_starts, sources, "right") - 1

    def _index(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of all n-grams of ``length`` words, and their positions in the reference."""
        hashes = self._hasher.windows(length)
        positions = np.argsort(hashes, kind="stable")
        return hashes[positions], positions

    def factorize(self, words: np.ndarray, min_length: int) -> list[Factor]:
        """Parse greedily from left to right, taking the longest match and breaking ties by earliest source.

        A word that starts no match of at least ``min_length`` words is a literal and is not part of any factor.
        """
        hashes, positions = self._index(min_length)
        seeds = RollingHasher(words).windows(min_length)
        lower_bounds = np.searchsorted(hashes, seeds)
        seed_hits = (
            np.flatnonzero(hashes.take(lower_bounds, mode="clip") == seeds)
            if len(hashes)
            else lower_bounds[:0]
        )
        padded = np.concatenate((words, np.full(self._reach, _DOCUMENT_END, np.int32)))
        factors, position = [], 0
        while (next_hit := seed_hits.searchsorted(position)) < len(seed_hits):
            start = int(seed_hits[next_hit])
            sources = positions[
                lower_bounds[start] : hashes.searchsorted(seeds[start], "right")
            ]
            lengths = (
                self._suffixes[sources] == padded[start : start + self._reach]
            ).argmin(axis=1)
            best = lengths.argmax()
            position = start + 1
            if lengths[best] >= min_length:
                factors.append(Factor(start, int(lengths[best]), int(sources[best])))
                position = start + factors[-1].length
        return factors

    def boundary_matches(
        self, words: np.ndarray, factors: Sequence[Factor], length: int
    ) -> list[Factor]:
        """Return the matches of ``length`` words that start inside a factor and extend past its end.

        A greedy parse can split such a match into two factors that are both too short. Every other match of
        that length is fully contained in one factor.
        """
        last_start = len(words) - length
        boundary_starts = [
            np.arange(
                max(start + 1, start + size - length + 1),
                min(start + size, last_start + 1),
            )
            for start, size, _ in factors
        ]
        if not any(map(len, boundary_starts)) or length >= self._reach:
            return []
        starts = np.concatenate(boundary_starts)
        hashes, positions = self._index(length)
        query_hashes = RollingHasher(words).between(starts, starts + length)
        indices = np.minimum(hashes.searchsorted(query_hashes), len(hashes) - 1)
        is_candidate = hashes[indices] == query_hashes
        starts, sources = starts[is_candidate], positions[indices[is_candidate]]
        is_match = (
            self._suffixes[sources, :length]
            == sliding_window_view(words, length)[starts]
        ).all(axis=1)
        return [
            Factor(start, length, source)
            for start, source in zip(
                starts[is_match].tolist(), sources[is_match].tolist()
            )
        ]

    def long_matches(
        self, words: np.ndarray, min_factor_length: int, length: int
    ) -> list[Factor]:
        """Return matches that together cover exactly the n-grams of ``length`` words that also occur in a block."""
        factors = self.factorize(words, min_factor_length)
        return [
            factor for factor in factors if factor.length >= length
        ] + self.boundary_matches(words, factors, length)
