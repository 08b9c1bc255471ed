"""Benchmark decontamination: finding test items' word windows in training texts.

The windows of all test items form a hash set that is broadcast; training texts are
scanned window by window with numpy, and each hit is verified on the words themselves.
Then either the documents with hits are dropped or only the words that were hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import free_name, freeze
from larder.llm.words import ALPHANUMERIC, in_groups

WINDOW = 10
# Most bytes of windows in one broadcast; the driver and each Python worker hold about one and a half times as many.
MAX_BROADCAST_BYTES = 64 << 20
ROW_BYTES = 24  # of a window's hash, and of where its words and its item's id end

HIT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
HIT_DDL = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct (length, hash, words, item) of the test items' word windows.

    An item of fewer words than ``window`` is one window; an item without words has none.
    An item without an id counts under the empty id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, rows = batch["item"].to_pylist(), []
            for first, words in in_groups(batch["text"].to_pylist(), ALPHANUMERIC):
                for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    n = min(window, b - a)
                    hashes = words.windows(n).view(np.int64) if n else []
                    rows += [(n, int(hashes[at]), words.join(at, n), items[first + i]) for at in range(a, b - n + 1) if n]
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int32(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n", "hash", "words", "item"]
            )

    texts = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(cut, "n int, hash bigint, words binary, item string").distinct()


@dataclass
class WindowSet:
    """Test windows by length: a table sorted by hash, its hashes, and a bitmap that rules out most other windows."""

    tables: dict[int, pa.Table]
    hashes: dict[int, np.ndarray]
    bitmaps: dict[int, np.ndarray]

    @classmethod
    def build(cls, rows: pa.Table) -> WindowSet:
        tables, hashes, bitmaps = {}, {}, {}
        for n in sorted(rows["n"].unique().to_pylist()):
            own = rows.filter(pc.equal(rows["n"], n))
            keys = own["hash"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            tables[n] = own.select(["words", "item"]).take(order).combine_chunks()
            hashes[n] = keys[order]
            bitmaps[n] = np.zeros(1 << 22, bool)
            bitmaps[n][hashes[n] >> np.uint64(42)] = True
        return cls(tables, hashes, bitmaps)

    def items(self, n: int, key: np.uint64, words: bytes) -> list[str]:
        """The ids of the items that hold exactly these ``n`` words."""
        first, last = (int(np.searchsorted(self.hashes[n], key, side)) for side in ("left", "right"))
        same = self.tables[n].slice(first, last - first)
        return same.filter(pc.equal(same["words"], pa.scalar(words, same["words"].type)))["item"].to_pylist()

    def hits(self, words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) of every verified occurrence."""
        for n, known in self.hashes.items():
            seen = words.windows(n)
            maybe = np.flatnonzero(self.bitmaps[n][seen >> np.uint64(42)])
            maybe = maybe[np.isin(seen[maybe], known)]
            told: dict[bytes, list[str]] = {}
            for at in maybe[words.complete(n)[maybe]].tolist():
                window = words.join(at, n)
                if window not in told:
                    told[window] = self.items(n, seen[at], window)
                if items := told[window]:
                    yield at, n, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def mark_hits(docs: DataFrame, benchmark: DataFrame, into: str, window: int = WINDOW,
              max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Add the struct column ``into`` to every document.

    ``n_words`` and ``n_hit`` count the words and those inside any occurrence of a test window,
    ``items`` are the distinct ids of the items found, and ``spans`` the hit word ranges
    (first word, word after the last). A NULL text has no words. Repeated rows are marked alike.

    Test windows of more than ``max_bytes`` in all are broadcast and scanned in several passes; the
    result is the same. A window that very many items share may be spread over several passes.
    """
    spark = docs.sparkSession
    windows = freeze(item_windows(benchmark, window))
    size = F.octet_length("words") + F.octet_length("item") + ROW_BYTES
    passes = max(1, -(-(windows.agg(F.sum(size.cast("long"))).first()[0] or 0) // max_bytes))
    empty = "named_struct('n_words', 0L, 'n_hit', 0L, 'items', array(), 'spans', array())"
    marked = docs.withColumn(into, F.expr(empty).cast(HIT_DDL))
    raw = free_name(marked, "raw_text")
    for part in range(passes):
        rows = windows.where(F.pmod(F.xxhash64("hash", "item"), F.lit(passes)) == part).toArrow()  # about max_bytes
        known = spark.sparkContext.broadcast(WindowSet.build(rows))
        ready = marked.withColumn(raw, F.col("text").cast("binary"))
        marked = ready.mapInArrow(_scan(known, raw, into), marked.schema)
        if passes > 1:
            marked = freeze(marked)
    return marked


def _scan(known, raw: str, into: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, marks = batch[into].to_pylist(), []
            for first, words in in_groups(batch[raw].to_pylist(), ALPHANUMERIC):
                bounds = words.bounds.tolist()
                found: dict[int, tuple[list, set]] = {}
                for at, n, items in known.value.hits(words):
                    text = int(np.searchsorted(words.bounds, at, "right")) - 1
                    spans, ids = found.setdefault(text, ([], set()))
                    spans.append((at - bounds[text], at + n - bounds[text]))
                    ids.update(items)
                for i in range(len(bounds) - 1):
                    old, (spans, ids) = before[first + i], found.get(i, ([], ()))
                    spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                    marks.append(
                        {
                            "n_words": bounds[i + 1] - bounds[i],
                            "n_hit": sum(b - a for a, b in spans),
                            "items": sorted({*ids, *old["items"]}),
                            "spans": [{"start": a, "end": b} for a, b in spans],
                        }
                    )
            names = [name for name in batch.schema.names if name != raw]
            columns = [pa.array(marks, HIT_TYPE) if name == into else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return scan


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, test items found and whether it is contaminated."""
    marked = mark_hits(docs.select("doc_id", "text"), benchmark, "hits")
    items = F.col("hits.items")
    return marked.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)).cast("binary"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any test window, with their columns unchanged."""
    into = free_name(docs, "hits")
    return mark_hits(docs, benchmark, into).where(F.col(into)["n_hit"] == 0).drop(into)
