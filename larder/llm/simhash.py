"""Near-duplicate documents by SimHash fingerprints in a Gray-order hierarchical index.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of the document's
three-word shingles. Documents whose fingerprints differ in few bits belong together.

1. Two fingerprints that differ in at most d bits agree in one of d + 1 equal parts. So each distinct
   fingerprint is written d + 1 times, every time turned so that another part leads, and Spark sorts
   these rows by Gray rank. Like fingerprints then lie close together, whatever the size of their group.
2. Each stretch of sorted rows becomes an index: the bits that neighbours share move up into common
   nodes. A search adds up the differences from node to node and drops whole groups beyond d.
3. A group that goes on in another stretch is searched there as well, unless the bits that the two
   stretches share already differ too much.
4. Stretches pass on at most one link per fingerprint; connected components name the groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.tables import freeze

SHINGLE = 3
DISTANCE = 3
SEED = 42
PIECE_BYTES = 1 << 20
FAN = 8  # children of an index node
QUERIES = 256  # fingerprints that descend the index together

_SPACE = re.compile(rb"[\t-\r ]")
_ALL = ~np.uint64(0)
_NEAR_DDL = "a bigint, b bigint, turn int, lead bigint, first bigint, mask bigint, bits bigint, members binary, labels binary"


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """Words of about a megabyte of text at a time; each list repeats the last words of the one before."""
    words: list[bytes] = []
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[1 - SHINGLE :] + text[at:end].lower().split()
        yield words
        at = end


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's word shingles; a text without words has 0."""
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in _pieces(text or b""):
        count = max(0, len(words) - SHINGLE + 1)
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE))))
        hashes = np.fromiter(map(digest, shingles), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += count
    if not total:
        return digest(b" ".join(words)) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(t.as_py()) for t in batch["text"]], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], ["doc_id", "fingerprint"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the sequence in which neighbours differ in a single bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _turned(codes: np.ndarray, left: int) -> np.ndarray:
    left %= 64
    return codes if not left else (codes << np.uint64(left)) | (codes >> np.uint64(64 - left))


def _signed(values: np.ndarray) -> np.ndarray:
    """64-bit values as Spark's signed longs, in the same order."""
    return (values ^ np.uint64(1 << 63)).view(np.int64)


def _turns(distance: int):
    """Write each fingerprint once per part, with the part's bits in front, and its Gray rank."""
    width = 64 // (distance + 1)

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch["fingerprint"].to_numpy().view(np.uint64)
            for turn in range(distance + 1):
                ranks = _signed(gray_rank(_turned(marks, turn * width)))
                columns = [pa.array(np.full(len(marks), turn, np.int32)), pa.array(ranks), batch["fingerprint"]]
                yield pa.RecordBatch.from_arrays(columns, ["turn", "rank", "fingerprint"])

    return turns


class GrayIndex:
    """Codes in Gray order under nodes that hold the bits shared by all codes beneath them.

    Every level keeps only the bits that its parent level lacks, so a search that adds up the
    differences on its way down compares each bit once. ``lead`` marks bits that must agree.
    """

    def __init__(self, codes: np.ndarray, lead: np.uint64, distance: int):
        self.lead, self.distance, self.size = lead, distance, len(codes)
        self.levels = [(np.full(len(codes), _ALL), codes)]
        while len(codes) > FAN:
            mask, bits = self.levels[-1]
            starts = np.arange(0, len(codes), FAN)
            ones = np.bitwise_and.reduceat(bits, starts)
            shared = np.bitwise_and.reduceat(mask, starts) & ~(np.bitwise_or.reduceat(bits, starts) ^ ones)
            codes = ones & shared
            self.levels.append((shared, codes))
        for level in range(len(self.levels) - 1):
            mask, bits = self.levels[level]
            above = np.repeat(self.levels[level + 1][0], FAN)[: len(mask)]
            self.levels[level] = (mask & ~above, bits)

    def search(self, codes: np.ndarray, own: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``codes``, place in the index) within the distance whose labels differ.

        ``own`` are the labels of ``codes``, ``labels`` those of the indexed codes; groups that carry
        nothing but the searcher's own label are passed over.
        """
        low, high = [labels], [labels]
        while len(low) < len(self.levels):
            starts = np.arange(0, len(low[-1]), FAN)
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(codes)), top), np.tile(np.arange(top), len(codes))
        spent = np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            mask, bits = self.levels[level]
            apart = (codes[query] ^ bits[node]) & mask[node]
            spent = spent + np.bitwise_count(apart)
            new = (low[level][node] != own[query]) | (high[level][node] != own[query])
            keep = (spent <= self.distance) & ((apart & self.lead) == 0) & new
            query, node, spent = query[keep], node[keep], spent[keep]
            if level:
                query, spent = np.repeat(query, FAN), np.repeat(spent, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                inside = node < len(self.levels[level - 1][0])
                query, node, spent = query[inside], node[inside], spent[inside]
        return query, node


def _merge(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give places that a pair connects the same label, the smallest; labels are places themselves."""
    while True:
        a, b = labels[one], labels[other]
        apart = a != b
        if not apart.any():
            return
        onward = np.arange(len(labels))
        np.minimum.at(onward, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (further := onward[onward] != onward).any():
            onward[further] = onward[onward[further]]
        labels[:] = onward[labels]


def _connect(codes: np.ndarray, labels: np.ndarray, searchers: int, indexed: int, lead: np.uint64, distance: int) -> None:
    """Merge the labels of near codes: the first ``searchers`` search those from ``indexed`` on."""
    index = GrayIndex(codes[indexed:], lead, distance)
    for at in range(0, searchers, QUERIES):
        some = slice(at, min(searchers, at + QUERIES))
        query, found = index.search(codes[some], labels[some], labels[indexed:])
        _merge(labels, query + at, found + indexed)


def _near_in_stretch(distance: int):
    """Links within each sorted stretch, and its outermost groups, which may go on in others."""
    width = 64 // (distance + 1)
    lead = _ALL << np.uint64(64 - width)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            turns, ranks = batch["turn"].to_numpy(), batch["rank"].to_numpy()
            marks = batch["fingerprint"].to_numpy()
            rows: list[tuple] = []
            links = []
            for turn in np.unique(turns).tolist():
                here = np.flatnonzero(turns == turn)
                codes = _turned(marks[here].view(np.uint64), turn * width)
                labels = np.arange(len(codes))
                _connect(codes, labels, len(codes), 0, lead, distance)
                moved = np.flatnonzero(labels != np.arange(len(codes)))
                links.append((marks[here][moved], marks[here][labels[moved]]))
                edges = np.flatnonzero(np.diff(codes & lead, prepend=~codes[:1] & lead))
                ends = np.append(edges[1:], len(codes))
                for k in sorted({0, len(edges) - 1}):
                    part = slice(edges[k], ends[k])
                    ones = np.bitwise_and.reduce(codes[part])
                    mask = ~(np.bitwise_or.reduce(codes[part]) ^ ones)
                    shared = [int(v.astype(np.int64)) for v in (codes[edges[k]] & lead, mask, ones)]
                    own = labels[part].astype(np.int32).tobytes()
                    rows.append((turn, shared[0], int(ranks[here][edges[k]]), *shared[1:], codes[part].tobytes(), own))
            a, b = (np.concatenate(side) for side in zip(*links))
            linked, groups = len(a), len(rows)
            schema = pa.schema([(n, pa.int32() if n == "turn" else pa.binary() if n in ("members", "labels") else pa.int64()) for n in _COLUMNS])
            columns = [pa.concat_arrays([pa.array(side), pa.nulls(groups, pa.int64())]) for side in (a, b)]
            for k, field in enumerate(list(schema)[2:]):
                columns.append(pa.concat_arrays([pa.nulls(linked, field.type), pa.array([r[k] for r in rows], field.type)]))
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return near


_COLUMNS = [part.split()[0] for part in _NEAR_DDL.split(", ")]


def _near_between(distance: int):
    """Links between two stretches of one group; what is linked within a stretch is known by its labels."""
    width = 64 // (distance + 1)
    lead = _ALL << np.uint64(64 - width)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                sides = [np.frombuffer(row[m], np.uint64) for m in ("members", "others")]
                codes, first = np.concatenate(sides), len(sides[0])
                labels = [np.unique(np.frombuffer(row[m], np.int32), return_index=True, return_inverse=True) for m in ("labels", "other_labels")]
                before = np.concatenate([labels[0][1][labels[0][2]], first + labels[1][1][labels[1][2]]])
                after = before.copy()
                _connect(codes, after, first, first, lead, distance)
                moved = np.unique(before[after != before])
                marks = _turned(codes, 64 - row["turn"] * width).view(np.int64)
                a.append(marks[moved])
                b.append(marks[after[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in (a, b)], ["a", "b"])

    return near


def fingerprint_links(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``distance`` bits apart.

    Not every near pair is listed, but each is connected, directly or in steps of near pairs.
    """
    turned = marks.select("fingerprint").mapInArrow(_turns(distance), "turn int, rank bigint, fingerprint bigint")
    ordered = turned.repartitionByRange("turn", "rank").sortWithinPartitions("turn", "rank")
    found = freeze(ordered.mapInArrow(_near_in_stretch(distance), _NEAR_DDL))
    groups = found.where("members IS NOT NULL").drop("a", "b")
    others = groups.selectExpr(
        "turn", "lead", "first AS other", "mask AS other_mask", "bits AS other_bits", "members AS others", "labels AS other_labels"
    )
    met = groups.join(others, ["turn", "lead"]).where(
        (F.col("first") < F.col("other"))
        & (F.bit_count(F.expr("(bits ^ other_bits) & mask & other_mask")) <= distance)
    )
    between = met.select("turn", "members", "labels", "others", "other_labels").mapInArrow(_near_between(distance), "a bigint, b bigint")
    return found.where("a IS NOT NULL").select("a", "b").union(between)


def group_by_fingerprint(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint every whole text and group documents at most ``distance`` bits apart, directly or in steps.

    Returns one row for each row of ``docs``: doc_id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group. Words are runs of characters other than ASCII
    white space, with A-Z in lower case. A text of one or two words counts as one shingle. Documents
    without words, or with a NULL text, have fingerprint zero and are grouped like all others. A NULL
    doc_id names no group: ``component_id`` is NULL where a group has no other id. Other columns of
    ``docs`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    marked = freeze(texts.mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"))
    distinct = freeze(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = freeze(rooted.join(names, "root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
