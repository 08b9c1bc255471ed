"""HyperMinHash sketches of word shingles: compressed registers that estimate Jaccard similarity.

A shingle's 64-bit hash falls into one of 256 buckets by its first byte. Each bucket keeps its
smallest remaining value, of which a register stores the number of leading zeros and the ten
bits that follow the first one: two bytes in place of eight.
"""

from __future__ import annotations

import functools

import numpy as np

from larder.llm.words import Words, mix

SHINGLE = 5
BUCKETS = 256
VALUE_BITS = 56
MANTISSA_BITS = 10


@functools.cache
def _donors() -> np.ndarray:
    """For each bucket, the order in which the others are asked to fill it when it is empty."""
    pairs = mix(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
    return pairs.argsort(axis=1).argsort(axis=1).astype(np.uint8)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles.

    A text of fewer words has its whole sequence as one shingle, a text without words none.
    """
    long = words.windows(SHINGLE)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(long[a : b - SHINGLE + 1]))
        elif b > a:
            place = np.arange(b - a, dtype=np.uint64)
            out.append(mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + place), keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of one non-empty shingle set.

    An empty bucket copies the first filled one in an order of its own, which keeps the share
    of equal registers an estimate of the similarity for small sets too.
    """
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(VALUE_BITS)
    first = np.searchsorted(shingles, edges)
    filled = np.append(first[1:], len(shingles)) > first
    values = shingles[np.minimum(first, len(shingles) - 1)] & np.uint64((1 << VALUE_BITS) - 1)
    fraction, exponent = np.frexp(values.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64).clip(0, (1 << MANTISSA_BITS) - 1)
    out = ((VALUE_BITS - exponent) << MANTISSA_BITS | mantissa).astype(np.uint16)
    if not filled.all():
        full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        out[empty] = out[full[_donors()[np.ix_(empty, full)].argmin(axis=1)]]
    return out


@functools.cache
def _collisions(log_size: int) -> float:
    """How often registers of two unrelated sets of about 2**log_size shingles are equal."""
    share = 2.0**log_size / BUCKETS
    cells = 1 << MANTISSA_BITS
    edges = np.concatenate(
        [2.0 ** -(zeros + 1) * (1 + np.arange(cells, 0, -1) / cells) for zeros in range(VALUE_BITS)] + [[0.0]]
    )
    above = np.exp(max(share, 1.0) * np.log1p(-np.minimum(edges, 1 - 1e-12)))  # smallest value lies above the edge
    return float((np.diff(above) ** 2).sum())


def estimate(one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches row by row, corrected for registers that are equal by chance."""
    equal = (one == other).mean(axis=-1)
    chance = np.array([_collisions(int(s)) for s in np.ceil(np.log2(np.maximum(sizes, 1)))])
    return (equal - chance) / (1 - chance)


def least_estimate(similarity: float, sizes: np.ndarray) -> np.ndarray:
    """The estimate that pairs of at least this similarity stay above but for one in millions.

    It lies five standard errors below; small sets have fewer independent registers.
    """
    independent = np.minimum(BUCKETS, sizes)
    return similarity - 5 * np.sqrt(similarity * (1 - similarity) / np.maximum(independent, 1))
