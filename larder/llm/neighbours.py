"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

Every vector starts with the nearest ones from a few random cells of the space. NN-descent then
improves all lists at once: a neighbour of a neighbour is likely a neighbour, so each vector is
sent to the vectors on its list, where those that meet are compared with each other. A search
is for a vector of the graph. It starts there and at a few entry vectors, and keeps moving to the
neighbours of the nearest ones found.

Distances are Euclidean. The graph is built on single-precision copies, each scaled by itself; search
results are measured on the original vectors in double precision.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import freeze

DEGREE = 24  # neighbours on each list
CELL = 1024  # vectors in a cell, about; larger cells are split at random
CELLS_EACH = 8  # cells that each vector is put into, by different random planes
MEETING = 60  # vectors that meet at once, about; where more come, they are dealt into random groups
ROUNDS = 3
ENTRIES = 64  # vectors at which every search starts, besides its own
BEAM = 500  # nearest vectors that a search keeps
STRIDE = 128  # of these, how many are followed at once


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not NULL, not zero, and without NULL or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def pack_points(vectors: DataFrame) -> list[DataFrame]:
    """Number the usable rows of ``vectors`` (vec_id, embedding) and pack them for numpy, one table per vector length.

    The tables hold ``node``, ``vec_id``, ``exact`` (little-endian doubles) and ``rough`` (see :func:`_shrink`).
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable(F.col("v")))
    rows = freeze(rows.withColumn("node", F.monotonically_increasing_id()))
    lengths = [row[0] for row in rows.select(F.size("v").alias("length")).distinct().orderBy("length").collect()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1).astype("<f8")
            packed = [pa.array([row.tobytes() for row in matrix], pa.binary()) for matrix in (exact, _shrink(exact))]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["vec_id"], *packed], names=["node", "vec_id", "exact", "rough"])

    def packed(length: int) -> DataFrame:
        own = rows.where(F.size("v") == length).select("node", F.col("vec_id").cast("long").alias("vec_id"), "v")
        return freeze(own.mapInArrow(pack, "node bigint, vec_id bigint, exact binary, rough binary"))

    return [packed(length) for length in lengths or [0]]


def _shrink(exact: np.ndarray) -> np.ndarray:
    """Single-precision copies, each led by the power of two that it is divided by, so that no vector's size affects another."""
    powers = np.frexp(np.abs(exact).max(axis=1, keepdims=True))[1]
    return np.hstack([powers, np.ldexp(exact, -powers)]).astype("<f4")


def _matrix(column: pa.Array | pd.Series, kind: str) -> np.ndarray:
    packed = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)


def _rough(column: pa.Array | pd.Series) -> np.ndarray:
    """The vectors that :func:`_shrink` packed, at their own size."""
    packed = _matrix(column, "<f4")
    return np.ldexp(packed[:, 1:], packed[:, :1].astype(np.int32))


def _squared_distances(x: np.ndarray) -> np.ndarray:
    """All pairs' squared distances; a vector is infinitely far from itself."""
    norms = (x * x).sum(axis=1)
    apart = np.maximum(norms[:, None] + norms[None] - 2 * x @ x.T, 0)
    np.fill_diagonal(apart, np.inf)
    return apart


FOUND_DDL = "node bigint, id bigint, distance double"


def _first_lists(points: DataFrame, degree: int) -> DataFrame:
    """Candidate neighbours (node, id, distance): the nearest vectors within random cells."""
    bits = max(0, (points.count() // CELL).bit_length())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rough(batch["rough"])
            for table in range(CELLS_EACH):
                planes = np.random.default_rng(table).normal(size=(x.shape[1], bits))
                cells = (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                tables = pa.array(np.full(len(x), table), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [tables, pa.array(cells.astype(np.int64)), batch["node"], batch["rough"]], names=["table", "cell", "node", "rough"]
                )

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        apart, nodes = _squared_distances(_rough(rows["rough"])), rows["node"].to_numpy()
        k = min(degree, len(rows) - 1)
        near = np.argpartition(apart, max(k - 1, 0), axis=1)[:, :k]
        return pd.DataFrame(
            {"node": np.repeat(nodes, k), "id": nodes[near.ravel()], "distance": np.take_along_axis(apart, near, axis=1).ravel()}
        )

    placed = points.select("node", "rough").mapInArrow(place, "table int, cell bigint, node bigint, rough binary")
    placed = freeze(placed)
    parts = placed.groupBy("table", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).alias("parts"))
    split = placed.join(parts, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("node", "table"), "parts"))
    return split.groupBy("table", "cell", "part").applyInPandas(nearest, FOUND_DDL)


def _lists(found: DataFrame, degree: int) -> DataFrame:
    """Keep each node's ``degree`` nearest candidates as one list, nearest first."""
    pairs = found.repartition("node").groupBy("node", "id").agg(F.min("distance").alias("distance"))
    near = F.sort_array(F.collect_list(F.struct("distance", "id")))
    return freeze(pairs.groupBy("node").agg(F.slice(near, 1, degree).alias("near")))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all vectors that meet at a node, and keep what improves one of their lists."""
    for batch in batches:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for guests in batch["guests"]:
            flat = guests.values
            nodes, worst = flat.field("node").to_numpy(), flat.field("worst").to_numpy()
            apart = _squared_distances(_rough(flat.field("rough")))
            one, other = np.nonzero(apart < worst[:, None])
            found.append((nodes[one], nodes[other], apart[one, other]))
        columns = (np.concatenate(column) for column in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "id", "distance"])


def _deal(visits: DataFrame, turn: int) -> DataFrame:
    """Add ``part``, the group in which a visitor meets others at its host: all visitors take part, about MEETING at a time."""
    crowds = visits.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / MEETING).alias("parts")).where("parts > 1")
    lot = F.pmod(F.xxhash64("node", "host", F.lit(turn)), F.coalesce("parts", F.lit(1)))
    return visits.join(crowds, "host", "left").withColumn("part", lot).drop("parts")


def build_graph(points: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """The neighbour graph of packed points: ``node`` and ``near``, its list of (distance, id)."""
    graph = _lists(_first_lists(points, degree), degree)
    for turn in range(rounds):
        full = F.when(F.size("near") == degree, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
        known = graph.withColumn("worst", full.cast("double"))
        visits = _deal(known.select("node", "worst", F.explode(F.concat("near.id", F.array("node"))).alias("host")), turn)
        # Dealt by host and group, so that a crowded host's groups meet in different tasks.
        met = visits.join(points.select("node", "rough"), "node").repartition("host", "part")
        guests = met.groupBy("host", "part").agg(F.collect_list(F.struct("node", "rough", "worst")).alias("guests"))
        better = guests.select("guests").mapInArrow(_meet, FOUND_DDL)
        old = graph.select("node", F.explode("near").alias("one")).select("node", "one.id", "one.distance")
        graph = _lists(better.union(old), degree)
    return graph


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact distance between each row's two vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            apart = _matrix(part["sought"], "<f8") - _matrix(part["exact"], "<f8")
            score = pa.array(np.sqrt((apart * apart).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([part["query"], part["node"], score], names=["query", "node", "score"])


def search(points: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """Follow the graph towards every query (``query``: its node in the graph, ``sought``: packed doubles).

    A search starts at the query's own node as well as at the entry vectors: vectors in a group of their own
    list only each other, so no path from outside leads to them.

    Returns the ``beam`` nearest points found for each query: query, node and score. A search ends
    when the lists of all these have been followed.
    """
    exact = points.select("node", "exact")
    by_score = Window.partitionBy("query").orderBy("score", "node")

    def measured(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(exact, "node").join(queries, "query").select("query", "sought", "node", "exact")
        return rows.mapInArrow(_measure, "query bigint, node bigint, score double").withColumn("open", F.lit(True))

    entries = [row["node"] for row in exact.select("node").orderBy(F.xxhash64("node")).limit(ENTRIES).collect()]
    first = F.array_union(F.array("query"), F.lit(entries).cast("array<bigint>"))
    starts = queries.select("query", F.explode(first).alias("node"))
    held = freeze(measured(starts))
    while not held.where("open").isEmpty():
        turn = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("open"), "score", "node"))
        held = freeze(held.withColumn("follow", F.col("open") & (turn <= STRIDE)))
        onward = held.where("follow").join(graph, "node").select("query", F.explode("near.id").alias("node")).distinct()
        new = measured(onward.join(held.select("query", "node"), ["query", "node"], "left_anti"))
        both = held.select("query", "node", "score", (F.col("open") & ~F.col("follow")).alias("open")).union(new)
        held = freeze(both.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= beam).drop("place"))
    return held.select("query", "node", "score")


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of every row whose vec_id is divisible by ``every``, among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance. Equal distances
    are ranked by vec_id. Rows that repeat a vector or an id are candidates of their own. Vectors that are
    NULL, zero, or hold NULL or non-finite components take no part. Vectors of different lengths have no
    distance, so each length is searched by itself.
    """
    return functools.reduce(DataFrame.union, [_nearest(points, every, k) for points in pack_points(vectors)])


def _nearest(points: DataFrame, every: int, k: int) -> DataFrame:
    graph = build_graph(points)
    asked = points.where(F.col("vec_id") % every == 0)
    found = search(points, graph, asked.select(F.col("node").alias("query"), F.col("exact").alias("sought")))
    named = (
        found.where("query <> node")
        .join(points.select("node", "vec_id"), "node")
        .join(asked.select(F.col("node").alias("query"), F.col("vec_id").alias("query_id")), "query")
    )
    order = Window.partitionBy("query").orderBy("score", "vec_id", "node")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
