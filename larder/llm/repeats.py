"""Removing repeated passages: sparse prefix doubling over the positions of all texts.

A position's rank at length ``h`` stands for the ``h`` bytes that begin there, and the rank at
``2h`` follows from the ranks of two positions ``h`` apart. Ranks are hashes, so a task doubles
them alone on the text it holds; Spark is only needed to sort (rank, position) pairs, which shows
which positions share a rank and which of them comes first. It does so at growing lengths, and
positions that turn out unique, or are settled past the threshold, drop out before the next sort.

1. Length 32, at sampled positions. Every window of ``length`` bytes is represented by the position
   within it whose 32-byte rank is smallest. Equal windows have equal representatives, so
   windows whose representative has a unique rank cannot repeat.
2. Past the threshold. Consecutive windows with one representative form a stretch. Where the same
   stretch exists earlier, all its windows do, and its bytes are settled as repeated.
3. Exactly ``length`` bytes, at every position that is still open: stretches that are the first of
   their kind but share the representative's rank with different ones.

Within a batch equal ranks are reduced to their first position before anything is shuffled, so a
passage found in a third of all documents reaches the sort once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import free_name, freeze
from larder.llm.words import STEP, mix

LENGTH = 100
SEED_LENGTH = 32
GROUP_BYTES = 1 << 20  # text ranked at once; its ranks then fit the processor's cache
SORT_BYTES = 16 << 20  # text whose pairs a task sorts before they are shuffled

# What is known of a stretch of window starts.
OPEN, RIVALLED, REPEATED, MARKER = 0, 1, 2, 3


class Texts:
    """Several texts in one byte array, with the window starts that lie wholly within one text."""

    def __init__(self, texts: list[bytes], length: int):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(text) for text in texts])
        self.origins = np.cumsum(sizes) - sizes
        windows = np.maximum(sizes - length + 1, 0)
        total = np.cumsum(windows)
        self.owner = np.repeat(np.arange(len(texts)), windows)
        self.starts = np.arange(total[-1]) + np.repeat(self.origins - total + windows, windows)

    def ranks(self, *lengths: int) -> list[np.ndarray]:
        """Ranks of the strings of each length from every byte on, doubling from single bytes.

        A length that is no power of two takes the two longest ranks within it, which overlap.
        """
        found: dict[int, np.ndarray] = {}
        rank, h = self.data + np.uint64(1), 1
        while True:
            for length in lengths:
                if h == length:
                    found[length] = mix(rank)
                elif h < length < 2 * h:
                    found[length] = pair(mix(rank), length - h)
            if 2 * h > max(lengths):
                return [found[length] for length in lengths]
            rank = rank[:-h] * np.uint64(pow(int(STEP), h, 1 << 64)) + rank[h:]
            h *= 2


def pair(ranks: np.ndarray, offset: int) -> np.ndarray:
    """One rank for every two ranks that lie ``offset`` positions apart."""
    return mix(ranks[: len(ranks) - offset] * STEP + ranks[offset:])


def representatives(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each position, which of the ``width`` positions from it on has the smallest rank, the first of equals."""
    if width > len(ranks):
        return np.zeros(0, np.int64)
    least = ranks & np.uint64(0xFFFFFFFF00000000) | np.arange(len(ranks), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    places = len(ranks) - width + 1
    least = np.minimum(least[:places], least[width - reach : width - reach + places])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _groups(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, Texts]]:
    """All windows of the texts in groups of about GROUP_BYTES: owners and offsets of the pieces, and the pieces.

    Long texts are cut into pieces that overlap by all but one byte of a window.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, GROUP_BYTES):
            held.append((i, at, text[at : at + GROUP_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= GROUP_BYTES:
                owners, offsets, pieces = zip(*held)
                yield np.array(owners), np.array(offsets), Texts(list(pieces), length)
                held, size = [], 0
    if held:
        owners, offsets, pieces = zip(*held)
        yield np.array(owners), np.array(offsets), Texts(list(pieces), length)


def _in_order(batch: pa.RecordBatch) -> np.ndarray:
    """Where each document of the batch stands among them; equal keys stand at the same place."""
    keys = np.stack([batch["doc"].to_numpy(), batch["tie"].to_numpy()])
    return np.unique(keys, axis=1, return_inverse=True)[1].ravel()


def _merged_stretches(owner: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of one document that follow on each other."""
    order = np.lexsort((start, owner))
    owner, start, n = owner[order], start[order], n[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + n[:-1])
    heads = np.flatnonzero(new)
    if not len(heads):
        return owner, start, n
    ends = np.maximum.reduceat(start + n, heads)
    return owner[heads], start[heads], ends - start[heads]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal batches out in parts of about SORT_BYTES of text, one document at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SORT_BYTES)))
            yield batch.slice(first, last - first)
            first = last


ROWS = "key bigint, name bigint, doc bigint, tie bigint, start int, n int, state tinyint"


def _rows(batch: pa.RecordBatch, key, name, owner, start, n, state) -> pa.RecordBatch:
    at = pa.array(owner, pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key.view(np.int64)),
            pa.array(name.view(np.int64)),
            batch["doc"].take(at),
            batch["tie"].take(at),
            pa.array(start, pa.int32()),
            pa.array(n, pa.int32()),
            pa.array(state, pa.int8()),
        ],
        names=["key", "name", "doc", "tie", "start", "n", "state"],
    )


def _reduce(batch: pa.RecordBatch, key, name, owner, start, n, settled=None) -> pa.RecordBatch:
    """Sort the batch's own (rank, position) pairs first: only the first of equals needs the shared sort.

    Stretches that come after an equal one are settled as repeated. Stretches that share a key with
    different ones are known to have rivals: they are sorted by name from now on, and one marker
    for each key tells the others.
    """
    place = _in_order(batch)[owner] << 32 | start
    order = np.lexsort((place, name, key))
    key, name, owner, start, n, place = (x[order] for x in (key, name, owner, start, n, place))
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new_name = new_key.copy()
    new_name[1:] |= name[1:] != name[:-1]
    heads = np.flatnonzero(new_name)
    first = place == place[heads[np.cumsum(new_name) - 1]]
    names = np.add.reduceat(new_name, np.flatnonzero(new_key)) if len(key) else np.zeros(0, int)
    rivals = (names > 1)[np.cumsum(new_key) - 1]
    state = np.where(rivals, RIVALLED, OPEN)
    marks = new_key & rivals
    routed = np.where(rivals, mix(key ^ name), key)

    late = [x[~first] for x in (owner, start, n)]
    late = _merged_stretches(*(map(np.concatenate, zip(settled, late)) if settled else late))
    spread = mix((late[0] << 32 | late[1]).astype(np.uint64))
    columns = [
        (routed[new_name], name[new_name], owner[new_name], start[new_name], n[new_name], state[new_name]),
        (key[marks], name[marks], owner[marks], start[marks], n[marks], np.full(marks.sum(), MARKER)),
        (spread, np.zeros(len(spread), np.uint64), *late, np.full(len(spread), REPEATED)),
    ]
    return _rows(batch, *(np.concatenate(column) for column in zip(*columns)))


def _sample(length: int):
    """Stretches of windows with one representative, keyed by its rank and named by all their bytes."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = []
            for owners, offsets, texts in _groups(batch["text"].to_pylist(), length):
                seeds, whole = texts.ranks(SEED_LENGTH, length)
                chosen = representatives(seeds, length - SEED_LENGTH + 1)[texts.starts]
                new = np.ones(len(chosen), bool)
                new[1:] = (chosen[1:] != chosen[:-1]) | (texts.owner[1:] != texts.owner[:-1])
                heads = np.flatnonzero(new)
                n = np.diff(np.append(heads, len(chosen)))
                first, piece = texts.starts[heads], texts.owner[heads]
                name = mix(whole[first] * STEP + whole[first + n - 1] + n.astype(np.uint64))
                start = first - texts.origins[piece] + offsets[piece]
                found.append((seeds[chosen[heads]], name, owners[piece], start, n))
            if found:
                yield _reduce(batch, *(np.concatenate(column) for column in zip(*found)))

    return sample


def _expand(length: int):
    """Every window of the stretches with rivals, keyed by its own rank; settled stretches pass through."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            lists, raw = batch["stretches"], batch["text"]
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
            start, n, state = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
            done, open_ = np.flatnonzero(state == REPEATED), np.flatnonzero(state != REPEATED)
            strings, last, text = [], -1, b""
            for i, at, count in zip(owner[open_].tolist(), start[open_].tolist(), n[open_].tolist()):
                if i != last:
                    last, text = i, raw[i].as_py()
                strings.append(text[at : at + count + length - 1])
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for owners, offsets, texts in _groups(strings, length):
                (ranks,) = texts.ranks(length)
                stretch = open_[owners[texts.owner]]
                at = texts.starts - texts.origins[texts.owner] + offsets[texts.owner]
                found.append((ranks[texts.starts], owner[stretch], at + start[stretch]))
            key, window_owner, at = (np.concatenate(column) for column in zip(*found))
            names, ones = np.zeros(len(key), np.uint64), np.ones(len(key), np.int64)
            yield _reduce(batch, key, names, window_owner, at, ones, (owner[done], start[done], n[done]))

    return expand


def _settle(rows: DataFrame) -> DataFrame:
    """Sort the pairs of all batches: per document, the stretches that are repeated or have rivals."""
    by_key = Window.partitionBy("key").orderBy("name", "doc", "tie", "start")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.partitionBy("key", "name").orderBy("doc", "tie", "start")
    contested = (F.min("name").over(whole) != F.max("name").over(whole)) | (F.max("state").over(whole) == MARKER)
    placed = rows.withColumns({"contested": contested, "earlier": F.rank().over(by_name) - 1})
    state = (
        F.when((F.col("state") == REPEATED) | (F.col("earlier") > 0), REPEATED)
        .when((F.col("state") == RIVALLED) | F.col("contested"), RIVALLED)
        .cast("int")
    )
    known = placed.where(F.col("state") != MARKER).select("doc", "tie", "start", "n", state.alias("state")).where("state IS NOT NULL")
    return known.groupBy("doc", "tie").agg(F.sort_array(F.collect_list(F.struct("start", "n", "state"))).alias("stretches"))


def _keyed(docs: DataFrame, doc: str, tie: str) -> DataFrame:
    """Add what orders the documents: the id, NULL first, and a hash of the text only where ids repeat."""
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"))
    unique = ids.groupBy("id").count().where("count > 1").isEmpty()
    return docs.withColumns(
        {
            doc: F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
            tie: F.lit(0).cast("long") if unique else F.xxhash64("text"),
        }
    )


def cut_repeats(docs: DataFrame, into: str, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Find each byte covered by a ``length``-byte string that also starts earlier, and cut it out.

    Earlier means in a document with a smaller doc_id (NULL is smallest) or further ahead in the
    same one. Texts are UTF-8 bytes and NULL counts as empty; matches never cross documents and are
    judged on the input. Rows that repeat an id are ordered by a hash of their texts, and rows that
    repeat both id and text count as one document, so that all of them are cut alike.

    Adds the struct column ``into``: ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``, the
    number of maximal removed runs. With ``whole_characters`` a run gives back characters that it
    covers only in part, so that what remains is valid text.
    """
    doc, tie = free_name(docs, "doc"), free_name(docs, "tie")
    keyed = _keyed(docs, doc, tie)
    raw = F.coalesce("text", F.lit("")).cast("binary")
    texts = keyed.select(F.col(doc).alias("doc"), F.col(tie).alias("tie"), raw.alias("text"))

    stretches = freeze(_settle(texts.mapInArrow(_sample(length), ROWS)))
    stretches = freeze(_settle(texts.join(stretches, ["doc", "tie"]).mapInArrow(_expand(length), ROWS)))

    found, text = free_name(keyed, "stretches"), free_name(keyed, "raw_text")
    marked = keyed.join(stretches.toDF(doc, tie, found), [doc, tie], "left").drop(doc, tie).withColumn(text, raw)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for stretches, whole in zip(batch[found], batch[text]):
                results.append(_without(whole.as_py(), stretches.as_py() or [], length, whole_characters))
            names = [name for name in batch.schema.names if name not in (found, text)]
            kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
            columns = [batch[name] for name in names] + [pa.array(results, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, into])

    kind = "struct<kept: binary, n_removed: bigint, n_spans: bigint>"
    return marked.mapInArrow(cut, docs.withColumn(into, F.lit(None).cast(kind)).schema)


def _without(text: bytes, stretches: list[dict], length: int, whole_characters: bool) -> dict:
    """What is left of a text without the windows of its stretches, which are sorted by start."""
    runs: list[list[int]] = []
    for stretch in stretches:
        start, end = stretch["start"], stretch["start"] + stretch["n"] - 1 + length
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    if whole_characters:
        for run in runs:
            while run[0] < run[1] and text[run[0]] & 0xC0 == 0x80:
                run[0] += 1
            while run[1] < len(text) and run[0] < run[1] and text[run[1]] & 0xC0 == 0x80:
                run[1] -= 1
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return {"kept": kept, "n_removed": len(text) - len(kept), "n_spans": len(runs)}


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    cut = cut_repeats(docs.select("doc_id", "text"), "cut", length)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut from ``text``; a text may become empty, a NULL text stays NULL.

    ``n_chars`` follows the text where the table has that column; other columns stay as they are.
    """
    into = free_name(docs, "cut")
    cut = cut_repeats(docs, into, length, whole_characters=True)
    cut = cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col(into)["kept"].cast("string")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
