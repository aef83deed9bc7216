"""Elias-Fano coding of non-decreasing integers, with access and successor search over many values at once."""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: Place of the k-th set bit of every byte.
_SELECT = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.int64)


class EliasFano:
    """Values split into low bits, packed side by side, and high bits, counted in unary.

    Takes about ``2 + log2(largest / count)`` bits a value. ``high`` and ``low`` are flat arrays that can be
    written to a file and used in place from there.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.count = len(values)
        largest = int(values[-1]) if self.count else 0
        self.low_bits = max(0, (largest // max(1, self.count)).bit_length() - 1)
        top = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros((int(top[-1]) if self.count else 0) + self.count + 2, np.uint8)
        bits[top + np.arange(self.count)] = 1
        self.high = np.packbits(bits, bitorder="little")
        self.low = _pack(values & np.uint64((1 << self.low_bits) - 1), self.low_bits)
        ones = _BITS.sum(axis=1, dtype=np.int64)[self.high]
        self._ones = np.concatenate([[0], np.cumsum(ones)])
        self._zeros = 8 * np.arange(len(self._ones)) - self._ones

    def _lows(self, index: np.ndarray) -> np.ndarray:
        at = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        upper = (self.low[word + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        return ((self.low[word] >> shift) | upper) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        byte = np.searchsorted(self._ones, index, side="right") - 1
        place = 8 * byte + _SELECT[self.high[byte], index - self._ones[byte]]
        return ((place - index).astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(index)

    def _below(self, top: np.ndarray) -> np.ndarray:
        """How many values have high bits below ``top``."""
        wanted = np.minimum(top, self._zeros[-1]) - 1
        byte = np.searchsorted(self._zeros, np.maximum(wanted, 0), side="right") - 1
        place = 8 * byte + _SELECT[~self.high[byte], np.maximum(wanted, 0) - self._zeros[byte]]
        return np.where(wanted < 0, 0, np.minimum(place - wanted, self.count))

    def successor(self, values: np.ndarray) -> np.ndarray:
        """For each of ``values`` the index of the first stored value that is not smaller (``count`` if none)."""
        values = values.astype(np.uint64)
        top = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        first, last = self._below(top), self._below(top + 1)
        active = np.flatnonzero(first < last)
        while len(active):
            middle = (first[active] + last[active]) // 2
            smaller = self._lows(middle) < low[active]
            first[active[smaller]] = middle[smaller] + 1
            last[active[~smaller]] = middle[~smaller]
            active = active[first[active] < last[active]]
        return first


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Values of ``width`` bits one after another in 64-bit words, with a spare word behind them."""
    words = np.zeros(len(values) * width // 64 + 2, np.uint64)
    if width:
        at = np.arange(len(values), dtype=np.uint64) * np.uint64(width)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(words, word, values << shift)
        np.bitwise_or.at(words, word + 1, (values >> np.uint64(1)) >> (np.uint64(63) - shift))
    return words
