"""Vectorized word splitting and rolling hashes for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfcast.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    offsets_from_lengths,
)

# An odd multiplier, 2**64 divided by the golden ratio, and its inverse modulo 2**64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)


class Words:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def of(self, text_index: int) -> slice:
        """Return the slice of word indices for one text."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self.data[self._in_word], offsets_from_lengths(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def codes(self) -> np.ndarray:
        """The dictionary code of each word. Codes are unique per distinct word, but only within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct_words = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(29))


class RollingHasher:
    """Computes the polynomial hash of any contiguous range of an integer sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_MULTIPLIER, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            _mix_bits(values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)) * powers,
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(values), _HASH_MULTIPLIER_INVERSE, np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return _mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` values."""
        return self.between(
            slice(0, max(len(self._sums) - length, 0)), slice(length, None)
        )
