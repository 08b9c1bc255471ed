"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Every document gets its set of five-word shingles, and documents with equal sets form a class.
2. Classes whose sketches agree in a band of registers share a bucket. In each bucket all classes
   are compared with one of them; this alone joins even huge groups of near copies.
3. Buckets that still hold several components compare the classes of different components.
4. Components of all confirmed links name each document's group.

Pairs are only looked at inside a task and only links leave it. Estimates discard most pairs;
the rest is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.sketches import BUCKETS, estimate, least_estimate, registers, shingle_sets
from larder.llm.tables import free_name, freeze
from larder.llm.words import NOT_SPACE, in_groups, mix

# 51 bands of five registers: two sets of similarity 0.75 miss each other once in a million.
BAND = 5
BANDS = BUCKETS // BAND
SIMILARITY = 0.75
# Classes of one bucket that one task compares; larger buckets are dealt out as pairs of blocks.
BLOCK = 2048

SKETCH_DDL = "doc_id bigint, text_key bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, a, b, sketches = [], [], [], []
        for _, words in in_groups(batch["text"].to_pylist(), NOT_SPACE):
            for shingles in shingle_sets(words):
                sizes.append(len(shingles))
                a.append(int(np.bitwise_xor.reduce(shingles, initial=0).astype(np.int64)))
                b.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
                sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        columns = [batch["doc_id"], batch["text_key"], sizes, a, b, pa.array(sketches, pa.binary())]
        names = ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "sketch"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) if isinstance(c, list) else c for c in columns], names)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, words in in_groups(batch["text"].to_pylist(), NOT_SPACE) for s in shingle_sets(words)]
        shingles = pa.array([s.tobytes() for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["class"], batch["sketch"], shingles], ["class", "sketch", "shingles"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a hash of the text, by which a single one can be found again in a later scan."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )


def _similar(one: np.ndarray, other: np.ndarray, similarity: float) -> bool:
    """Whether two sorted distinct arrays have at least this Jaccard similarity."""
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= round(100 * similarity) * (len(one) + len(other) - both)


def _confirm(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("sketch_a", "sketch_b")]
            sizes = (pc.binary_length(batch["set_a"]).to_numpy() + pc.binary_length(batch["set_b"]).to_numpy()) // 16
            likely = np.flatnonzero(estimate(*sketch, sizes) >= least_estimate(similarity, sizes))
            sets = batch["set_a"], batch["set_b"]
            found = [i for i in likely.tolist() if _similar(*(np.frombuffer(s[i].as_py(), np.uint64) for s in sets), similarity)]
            yield pa.RecordBatch.from_arrays([batch["a"].take(pa.array(found, pa.int64())), batch["b"].take(pa.array(found, pa.int64()))], ["a", "b"])

    return confirm


def _compare_bucket(similarity: float):
    """Links between different components within one bucket, or between two of its blocks."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, BUCKETS)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        root, block, nodes = rows["root"].to_numpy().copy(), rows["block"].to_numpy(), rows["class"].to_numpy()
        band = int(rows["band"].iloc[0])
        apart = block.min() != block.max()
        links = []
        for i in range(len(rows)):
            others = np.arange(i + 1, len(rows))
            others = others[(root[others] != root[i]) & ((block[others] != block[i]) | (not apart))]
            if not len(others):
                continue
            pair_sizes = (sizes[others] + sizes[i]) // 2
            equal = sketch[others] == sketch[i]
            # A pair that also shares an earlier band is compared in that band's bucket.
            earlier = equal[:, : band * BAND].reshape(len(others), band, BAND).all(axis=2).any(axis=1)
            likely = equal.mean(axis=1) >= least_estimate(similarity, pair_sizes)
            for j in others[likely & ~earlier].tolist():
                if root[i] != root[j] and _similar(sets[i], sets[j], similarity):
                    links.append((nodes[i], nodes[j]))
                    root[root == root[j]] = root[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets have at least this Jaccard similarity, directly or in steps.

    Returns doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id of the group) and ``kept``
    (whether the document is that one). Words are runs of characters other than ASCII white space,
    with A-Z in lower case. Documents without words, or with a NULL text, are groups of their own.
    A NULL doc_id is linked like any other, but names a group only where there is no other id.
    """
    return _grouped(docs, similarity).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, NULL being last.

    Columns stay as they are. Of rows that repeat both id and text one stays.
    """
    key, n, chosen_id, chosen_key = (free_name(docs, name) for name in ("text_key", "copies", "chosen_id", "chosen_key"))
    grouped = _grouped(docs, similarity)
    chosen = grouped.where("first").select("doc_id", "text_key")
    copies = grouped.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    same = [F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")), F.col("l.text_key").eqNullSafe(F.col("r.text_key"))]
    chosen = freeze(chosen.alias("l").join(copies.alias("r"), same).select("l.doc_id", "l.text_key", "r.copies"))
    chosen = chosen.toDF(chosen_id, chosen_key, n)
    keyed = docs.withColumn(key, F.xxhash64("text"))
    kept = keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen[chosen_id]) & (keyed[key] == chosen[chosen_key]))
    kept = kept.drop(chosen_id, chosen_key)
    if not chosen.where(F.col(n) > 1).isEmpty():
        kept = kept.where(F.col(n) == 1).union(kept.where(F.col(n) > 1).dropDuplicates(["doc_id", key]))
    return kept.drop(key, n)


def _grouped(docs: DataFrame, similarity: float) -> DataFrame:
    """Every document with its group, and in ``first`` whether it is the one that stands for the group."""
    sketched = freeze(_keyed(docs).mapInArrow(_sketch, SKETCH_DDL).withColumn("row", F.monotonically_increasing_id()))
    same = ["n_shingles", "set_a", "set_b"]
    groups = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("class"))
    members = sketched.join(groups, same, "left").withColumn("class", F.coalesce("class", "row"))
    classes = freeze(members.where("row = class AND n_shingles > 0").select("class", "doc_id", "text_key", "sketch"))

    links = _links(docs, classes, similarity)
    roots = connected_components(links).withColumnRenamed("node", "class")
    rooted = members.select("doc_id", "text_key", "n_shingles", "row", "class").join(roots, "class", "left")
    rooted = freeze(rooted.withColumn("root", F.coalesce("root", "class")).drop("class"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    names = rooted.groupBy("root").agg(F.min(order).alias("least"))
    return rooted.join(names, "root").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.col("least.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("least.doc_id")).alias("kept"),
        (F.col("row") == F.col("least.row")).alias("first"),
    )


def _links(docs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Confirmed links (a, b) that connect all classes of a component."""
    bands = [
        F.struct(F.lit(i).alias("band"), F.xxhash64(F.lit(i), F.substring("sketch", 2 * BAND * i + 1, 2 * BAND)).alias("key"))
        for i in range(BANDS)
    ]
    banded = classes.select("class", F.explode(F.array(*bands)).alias("at")).select("class", "at.band", "at.key")
    shared = banded.groupBy("key").agg(F.min("class").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = freeze(banded.join(shared, "key"))

    wanted = classes.join(shared.select("class").distinct(), "class")
    found = _keyed(docs).join(
        wanted.select("class", "sketch", F.col("doc_id").alias("id"), F.col("text_key").alias("key")),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
    )
    sets = found.select("class", "sketch", "text").mapInArrow(_shingles, "class bigint, sketch binary, shingles binary")
    sets = freeze(sets.dropDuplicates(["class"]))  # rows that repeat a document find its class twice

    def side(name: str) -> DataFrame:
        return sets.select(F.col("class").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("shingles").alias(f"set_{name}"))

    stars = shared.where("class <> first").select(F.col("class").alias("a"), F.col("first").alias("b")).distinct()
    stars = freeze(stars.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm(similarity), "a bigint, b bigint"))

    roots = connected_components(stars).withColumnRenamed("node", "class")
    placed = shared.select("key", "band", "class", "n").join(roots, "class", "left")
    placed = placed.withColumn("root", F.coalesce("root", "class"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    others = F.sequence(F.lit(0), blocks - 1)
    dealt = (
        placed.join(mixed.select("key"), "key", "left_semi")
        .withColumn("block", own)
        .withColumn("other", F.explode(others))
        .withColumn("part", F.struct(F.least("block", "other"), F.greatest("block", "other")))
        .join(sets, "class")
    )
    rest = freeze(dealt.groupBy("key", "part").applyInPandas(_compare_bucket(similarity), "a bigint, b bigint"))
    return stars.union(rest)
