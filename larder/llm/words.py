"""Words and word n-grams of whole texts, hashed with numpy instead of a Python loop.

Texts are UTF-8 bytes. A word is a maximal run of bytes that a 256-entry table accepts, so
word rules must be decidable byte by byte (all ASCII rules are, with bytes from 0x80 on as
parts of non-ASCII characters). A-Z count as a-z. Equal words always have equal hashes;
callers confirm matches on the texts where a collision would matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
STEP_INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))
GROUP_BYTES = 1 << 21
LONG = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

ALPHANUMERIC = np.zeros(256, bool)  # 0-9, a-z and everything outside ASCII
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are ascending and do not overlap.

    It is a polynomial hash, taken from differences of one running sum per group of ranges. Some long
    ranges agree in every such polynomial, so those of more than LONG bytes are hashed one by one.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):
        origin = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, origin + GROUP_BYTES)))
        first, last = starts[at:end] - origin, ends[at:end] - origin
        powers = np.full(int(last[-1]) + 1, STEP)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(len(powers), np.uint64)
        np.cumsum((data[origin : origin + last[-1]] + np.uint64(1)) * powers[:-1], out=sums[1:])
        back = np.full(len(powers), STEP_INVERSE)
        back[0] = 1
        np.cumprod(back, out=back)
        out[at:end] = (sums[last] - sums[first]) * back[first]
        at = end
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return mix(out)


class Words:
    """The words of several texts: byte ranges in ``data``, hashes, and where each text's words begin."""

    def __init__(self, texts: list[bytes], table: np.ndarray):
        self.data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
        self.text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        inside = table[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)  # text i has words bounds[i]:bounds[i+1]
        self.hashes = hash_ranges(self.data, self.starts, self.ends)

    def windows(self, n: int) -> np.ndarray:
        """Hash of the ``n`` consecutive words from each word on; the last n-1 places of a text hold nonsense."""
        total = np.zeros(max(0, len(self.hashes) - n + 1), np.uint64)
        for i in range(n):
            total = total * STEP + self.hashes[i : i + len(total)]
        return mix(total)

    def complete(self, n: int) -> np.ndarray:
        """For each place of :meth:`windows`, whether its words all lie in one text."""
        places = max(0, len(self.hashes) - n + 1)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))[:places]
        return np.arange(places) + n <= last

    def join(self, first: int, n: int) -> bytes:
        """The words from ``first`` on, separated by single spaces."""
        return b" ".join(self.data[self.starts[i] : self.ends[i]].tobytes() for i in range(first, first + n))


def in_groups(texts: list[bytes | None], table: np.ndarray, size: int = 4 << 20) -> Iterator[tuple[int, Words]]:
    """Split a batch into groups of about ``size`` bytes: the index of the first text, and the words.

    A NULL text counts as empty. A text longer than ``size`` makes a group of its own.
    """
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        if held and total + len(text or b"") > size:
            yield first, Words(held, table)
            first, held, total = i, [], 0
        held.append(text or b"")
        total += len(text or b"")
    if held:
        yield first, Words(held, table)
