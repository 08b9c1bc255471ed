"""Spelling variants: words of a corpus that differ from a much more frequent word by one letter.

Letters fall into sixteen groups, and a word's vector counts its letters of each group. One inserted,
deleted or replaced letter adds at most one to one count and takes at most one from another. So words
are arranged in a trie by successive counts, and a search spends a budget of one surplus and one
deficit on its way down. The few words in the leaves that it reaches are compared letter by letter.

Spark deals the trie out by its top levels: each word is stored where its own first counts lead, and
searches every part that its budget can reach. Parts report one row per word, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import freeze

LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5

# Letters (A-Z without case and U+00C0 to U+00FF) whose codes agree in the last four bits form a group.
# The groups of frequent letters come first: e t a i n o s r l h m g f k j p.
GROUPS = np.array([5, 4, 1, 9, 14, 15, 3, 2, 12, 8, 13, 7, 6, 11, 10, 0])
TOP = 6  # counts that decide where a word is stored
PART_WORDS = 20_000
SEARCHES = 2048  # words that descend the trie together
PAIRS = 1 << 20  # pairs compared at a time

_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_FACTORS = np.random.default_rng(11).integers(1, 2**62, TOP, np.uint64) | np.uint64(1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch["text"]:
            counts.update(map(itemgetter(0), _RUN.finditer((text.as_py() or b"").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all whole texts with their number of occurrences ``n``, A-Z in lower case."""
    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_words, "word string, n bigint")
    words = counted.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


class Letters:
    """Words as one array of letters, each word between two zeros."""

    def __init__(self, words: list[str]):
        self.data = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("latin-1"), np.uint8)
        zeros = np.flatnonzero(self.data == 0)
        self.starts, self.ends = zeros[:-1] + 1, zeros[1:]

    def counts(self) -> np.ndarray:
        """One row per word: how many letters it has of each group, in the order of GROUPS."""
        place = np.empty(16, np.int64)
        place[GROUPS] = np.arange(16)
        inside = self.data != 0
        word = np.cumsum(~inside)[inside] - 1
        cells = word * 16 + place[self.data[inside] & 15]
        return np.bincount(cells, minlength=16 * len(self.starts)).reshape(-1, 16)

    def _common(self, one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
        """How many letters agree from two places on, forwards or backwards."""
        length = np.zeros(len(one), np.int64)
        active = np.arange(len(one))
        while len(active):
            a, b = (self.data[side[active] + step * length[active]] for side in (one, other))
            active = active[(a == b) & (a != 0)]
            length[active] += 1
        return length

    def one_apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether two different words differ by exactly one inserted, deleted or replaced letter."""
        lengths = self.ends - self.starts
        longer, shorter = np.maximum(lengths[one], lengths[other]), np.minimum(lengths[one], lengths[other])
        same = self._common(self.starts[one], self.starts[other], 1)
        same += self._common(self.ends[one] - 1, self.ends[other] - 1, -1)
        return (same >= longer - 1) & (longer - shorter <= 1)


class CountTrie:
    """Vectors in a trie of successive counts. A level is the sorted array of its nodes: parent and count."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.width = int(counts.max(initial=0)) + 1
        self.levels = []
        new = np.zeros(len(counts), bool)
        new[:1] = True
        parent = np.zeros(len(counts), np.int64)
        for level in range(counts.shape[1]):
            new[1:] |= counts[1:, level] != counts[:-1, level]
            self.levels.append((parent * self.width + counts[:, level])[new])
            parent = np.cumsum(new) - 1
        self.starts = np.append(np.flatnonzero(new), len(counts))

    def search(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves within one surplus and one deficit of each vector: the vector, the leaf, whether both are equal.

        The surplus has to be spent first. Seen from the other word it is a deficit, so each pair of
        unequal vectors is found from one side only.
        """
        vector = np.arange(len(counts))
        node, spent = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int8)
        for level, nodes in enumerate(self.levels):
            found = []
            for before, after, change in ((None, None, 0), (0, 1, 1), (1, 2, -1)):
                some = slice(None) if before is None else spent == before
                count = counts[vector[some], level] + change
                wanted = node[some] * self.width + count
                place = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                hit = (nodes[place] == wanted) & (count >= 0) & (count < self.width)
                state = spent[some][hit]
                found.append((vector[some][hit], place[hit], state if after is None else np.full(len(state), after, np.int8)))
            vector, node, spent = (np.concatenate(side) for side in zip(*found))
        return vector, node, spent == 0


def _deal(parts: int):
    """Send each word to the part that stores it (``own``) and to those that it has to search."""

    def part_of(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            top = Letters(batch["word"].to_pylist()).counts()[:, :TOP].astype(np.uint64)
            own = top @ _FACTORS
            reached = [own] + [own + f for f in _FACTORS]
            reached += [own + _FACTORS[i] - _FACTORS[j] for i in range(TOP) for j in range(i + 1, TOP)]
            places = np.stack([part_of(keys) for keys in reached]).astype(np.int64)
            cells = np.unique(places + np.arange(len(own)) * parts)
            word, part = np.divmod(cells, parts)
            picked = pa.array(word)
            columns = [pa.array(part), batch["word"].take(picked), batch["n"].take(picked), pa.array(part == places[0][word])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "word", "n", "own"])

    return deal


def _search_part(table: pa.Table) -> pa.Table:
    """For each word with near words in this part: their number, and the most frequent of them."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    stored = np.flatnonzero(table["own"].to_numpy())
    letters = Letters(words)
    counts = letters.counts()
    trie = CountTrie(counts[stored])
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for at in range(0, len(words) if len(stored) else 0, SEARCHES):
        vector, leaf, equal = trie.search(counts[at : at + SEARCHES])
        sizes = trie.starts[leaf + 1] - trie.starts[leaf]
        ends = np.cumsum(sizes)
        first = 0
        while first < len(leaf):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + PAIRS)))
            some = slice(first, last)
            within = np.arange(sizes[some].sum()) - np.repeat(ends[some] - sizes[some] - ends[first] + sizes[first], sizes[some])
            one = np.repeat(vector[some] + at, sizes[some])
            other = stored[trie.order[np.repeat(trie.starts[leaf[some]], sizes[some]) + within]]
            once = ~np.repeat(equal[some], sizes[some]) | (rank[one] < rank[other])
            one, other = one[once], other[once]
            close = letters.one_apart(one, other)
            for a, b in ((one[close], other[close]), (other[close], one[close])):
                near += np.bincount(a, minlength=len(words))
                np.minimum.at(best, a, rank[b])
            first = last
    found = np.flatnonzero(near)
    form = order[best[found]]
    columns = [table["word"].take(pa.array(found)), pa.array(near[found]), table["word"].take(pa.array(form)), pa.array(n[form])]
    return pa.Table.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word`` values with near words: ``n_near``, and ``form`` with ``form_n``.

    Near words differ by exactly one letter; ``form`` is the one of largest ``n``, the first in code-point
    order among equals.
    """
    parts = -(-words.count() // PART_WORDS) or 1
    dealt = words.select("word", "n").mapInArrow(_deal(parts), "part bigint, word string, n bigint, own boolean")
    found = dealt.groupBy("part").applyInArrow(_search_part, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to; every round doubles the steps taken."""
    steps = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = freeze(steps.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next IS NOT NULL").isEmpty():
            return steps.drop("next")


def spelling_variants(
    docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Words of a corpus, each with the frequent word that it is probably a variant of.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF in the whole texts, with A-Z in
    lower case; rare and short ones are left out. Returns ``word``, ``form`` (its most frequent near word,
    if that occurs at least ``ratio`` times as often, else NULL), ``root`` (the last word that forms lead
    to, the word itself without a form), ``n`` (occurrences), ``n_near`` (number of near words) and
    ``form_n``. NULL texts have no words. Other columns of ``docs`` are not read.
    """
    words = freeze(vocabulary(docs, least_letters, least_count))
    known = words.join(near_words(words), "word", "left")
    often = F.col("form_n") >= ratio * F.col("n")
    known = freeze(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(often, F.col(c)).alias(c) for c in ("form", "form_n")]))
    found = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
