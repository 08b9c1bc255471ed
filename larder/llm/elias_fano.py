"""Elias-Fano coding of non-decreasing integers: near-minimal space with random access.

Each value is split in two. The low bits are stored as they are; the high parts form one
bit string in which value ``i`` with high part ``h`` sets bit ``h + i``. Finding value ``i``
is finding the ``i``-th set bit, for which every 256th set bit's place is kept.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
HEAD = struct.Struct("<QqBQ")  # number of values, smallest value, low bits, bytes of the high part


class EliasFano:
    def __init__(self, n: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.base, self.low_bits, self.low, self.high = n, base, low_bits, low, high
        counts = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        self.samples = np.searchsorted(counts, np.arange(0, n, SAMPLE), "right") - 1  # byte with each 256th set bit
        self.before = counts[self.samples]  # set bits before that byte

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` are 64-bit integers in ascending order; repeats are allowed."""
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        base = int(values[0])
        rest = values.view(np.uint64) - values[:1].view(np.uint64)
        low_bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(n, base, low_bits, low, np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """Value ``i``, touching only the bits around it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i - int(self.before[i // SAMPLE])
        while (here := int(self.high[at]).bit_count()) <= left:
            at, left = at + 1, left - here
        bit = int(np.flatnonzero(np.unpackbits(self.high[at : at + 1], bitorder="little"))[left])
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        low = (packed >> first % 8) & ((1 << self.low_bits) - 1)
        return self.base + ((8 * at + bit - i << self.low_bits) | low)

    def values(self) -> np.ndarray:
        """All values in order."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        rest = (high.astype(np.uint64) << np.uint64(self.low_bits)) | low
        return (rest + np.uint64(self.base & (1 << 64) - 1)).view(np.int64)

    def to_bytes(self) -> bytes:
        head = HEAD.pack(self.n, self.base, self.low_bits, len(self.high))
        return head + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, base, low_bits, high = HEAD.unpack_from(data)
        low = -(-n * low_bits // 8)
        rest = np.frombuffer(data, np.uint8, low + high, HEAD.size)
        return cls(n, base, low_bits, rest[:low], rest[low:])
