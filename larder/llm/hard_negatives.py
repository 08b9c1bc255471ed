"""Hard negatives for training embeddings: rows of another label that score just below a positive.

Each anchor has a few positives, and each positive asks for the best negatives within a window of
scores relative to its own. The windows overlap. Their upper limits cut the scores into disjoint
slots, highest first, and a slot keeps only its best rows: every block of rows hands over that many,
and Spark merges them. The best rows below any limit are then among those kept in its slot and the
slots after it, so one pass over the negatives answers all windows.

Every row is scored against every anchor, in blocks: rows and anchors are packed into matrices, and
each task multiplies two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import freeze

POSITIVES = 5
NEGATIVES = 10
# The window of a negative's score, as percentages of the positive's.
LOWEST, HIGHEST = 30, 90
SCALE = 256
# Rows of a block; two blocks and their scores take about 50 MB.
ROWS = 4096
ANCHORS = 512

_PACK_DDL = "width int, ids binary, labels binary, vectors binary, limits binary"
_MOST = 2**63 - 1


def _pack(size: int, scale: int):
    """Put rows of one width into matrices of whole numbers, up to ``size`` rows in each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            rows, ids, labels = (batch[c].to_numpy() for c in ("row", "id", "label"))
            packed = []
            for width in np.unique(widths).tolist():
                places = np.flatnonzero(widths == width)
                for at in range(0, len(places), size):
                    some = places[at : at + size]
                    values, limits = (batch[c].take(pa.array(some)).flatten().to_numpy() for c in ("vector", "limits"))
                    with np.errstate(over="ignore"):
                        whole = np.floor(values * scale).clip(-np.finfo(float).max, np.finfo(float).max)
                    sides = np.stack([rows[some], ids[some]]), labels[some], whole, limits
                    packed.append((width, *[side.tobytes() for side in sides]))
            kinds = [pa.int32()] + 4 * [pa.binary()]
            columns = [pa.array([p[k] for p in packed], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["width", "ids", "labels", "vectors", "limits"])

    return pack


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; what exceeds 64 bits counts as the largest or smallest such score.

    Floating point is exact while no sum can reach 2**53. Larger vectors, which are rare, use Python's integers.
    """
    limit = np.sqrt(2.0**53 / max(1, one.shape[1]))
    large = [np.flatnonzero(np.abs(side).max(axis=1, initial=0) >= limit) for side in (one, other)]
    with np.errstate(all="ignore"):
        plain = one @ other.T
        plain[large[0]], plain[:, large[1]] = 0, 0
        out = plain.astype(np.int64)

    def exact(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        whole = [np.array([[int(x) for x in v] for v in side], object).reshape(side.shape) for side in (rows, columns)]
        return np.clip(whole[0] @ whole[1].T, -_MOST, _MOST).astype(np.int64)

    if len(large[0]):
        out[large[0]] = exact(one[large[0]], other)
    if len(large[1]):
        out[:, large[1]] = exact(one, other[large[1]])
    return out


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each anchor and block of rows: the anchor's row, id, label and limits, the rows' columns, and all scores."""
    for batch in batches:
        for i in range(batch.num_rows):
            pair = batch.slice(i, 1).to_pylist()[0]
            sides = []
            for side in ("anchor_", ""):
                keys = np.frombuffer(pair[f"{side}ids"], np.int64).reshape(2, -1)
                vectors = np.frombuffer(pair[f"{side}vectors"], np.float64).reshape(keys.shape[1], pair["width"])
                sides.append((*keys, np.frombuffer(pair[f"{side}labels"], np.int64), vectors))
            (anchors, anchor_ids, anchor_labels, left), (rows, ids, labels, right) = sides
            limits = np.frombuffer(pair["anchor_limits"], np.int64).reshape(len(anchors), -1)
            for k, scores in enumerate(inner_products(left, right)):
                yield (anchors[k], anchor_ids[k], anchor_labels[k], limits[k]), (rows, ids, labels), scores


def _best(scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` of these places by falling score, then by id."""
    if len(places) > most:  # sort only what can be among them
        places = places[scores[places] >= np.partition(scores[places], -most)[-most]]
    return places[np.lexsort((rows[places], ids[places], -scores[places]))[:most]]


def _batches(found: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Results of several anchors together: the last fields are arrays, the ones before count for all their rows."""
    held: list[tuple] = []
    for item in found:
        held.append([np.broadcast_to(field, len(item[-1])) for field in item])
        if len(held) == ANCHORS:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _positives(most: int):
    """The best rows of each anchor's own label in each block."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (anchor, anchor_id, label, _), (rows, ids, labels), scores in _scored(batches):
            best = _best(scores, rows, ids, np.flatnonzero((labels == label) & (rows != anchor)), most)
            yield anchor, anchor_id, rows[best], ids[best], scores[best]

    return lambda batches: _batches(found(batches), ["anchor", "anchor_id", "row", "id", "score"])


def _negatives(most: int):
    """The best rows of other labels in each block, for each slot between an anchor's limits."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (anchor, _, label, limits), (rows, ids, labels), scores in _scored(batches):
            fit = np.flatnonzero((labels != label) & (scores >= limits[0]) & (scores <= limits[1]))
            slots = np.searchsorted(-limits[1:], -scores[fit], side="right")  # how many limits a score keeps to
            for slot in np.unique(slots).tolist():
                best = _best(scores, rows, ids, fit[slots == slot], most)
                yield anchor, slot, rows[best], ids[best], scores[best]

    return lambda batches: _batches(found(batches), ["anchor", "slot", "row", "id", "score"])


def _percent(score: str, percent: int) -> Column:
    return F.col(score).cast("decimal(19,0)") * F.lit(percent).cast("decimal(5,0)")


def _first(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The best ``most`` rows of each key, their ``place`` counting from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _meet(rows: DataFrame, anchors: DataFrame, scale: int) -> DataFrame:
    """Blocks of all rows beside blocks of all anchors, dealt over the cells of a grid."""
    n_rows, n_anchors = rows.count(), anchors.count()
    down, across = max(1, n_rows // (4 * ROWS)), -(-n_anchors // ANCHORS) or 1

    def dealt(packed: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        placed = packed.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(n_own)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    left = dealt(rows.mapInArrow(_pack(ROWS, scale), _PACK_DDL).drop("limits"), "down", down, "across", across)
    right = dealt(anchors.repartition(across).mapInArrow(_pack(ANCHORS, scale), _PACK_DDL), "across", across, "down", down)
    right = right.withColumnsRenamed({c: f"anchor_{c}" for c in ("ids", "labels", "vectors", "limits")})
    return left.join(right, ["width", "down", "across"]).drop("down", "across")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = (LOWEST, HIGHEST),
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window below it.

    ``vectors`` has vec_id, ``embedding`` and ``label``; ``anchors`` is a condition on its columns. Each
    component x counts as floor(scale * x), so scores, which are inner products, are whole numbers.
    Positives are the other rows of the anchor's label with the highest scores. Negatives have another
    label and a score from ``window[0]`` to ``window[1]`` per cent of the positive's. Equal scores are
    ordered by vec_id. Returns anchor_id, positive_id, ``rank``, negative_id, positive_score and
    negative_score.

    Rows without id, label or vector take no part, nor do vectors with a NULL or non-finite component.
    A repeated row counts as a row of its own. Vectors of different lengths are not compared. An anchor
    without positives, or a positive without negatives, has no rows.
    """
    low, high = window
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = freeze(
        vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("long").alias("label"),
            F.size(value).alias("width"),
            value.alias("vector"),
            F.array().cast("array<bigint>").alias("limits"),
            F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        )
    )
    asking, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    found = _meet(rows, asking, scale).mapInArrow(_positives(positives), "anchor bigint, anchor_id bigint, row bigint, id bigint, score bigint")
    best = freeze(_first(found, ["anchor"], positives))

    # An anchor's limits: the lowest score that any window takes, then the upper end of each window, falling.
    upper = F.greatest(F.floor(_percent("score", high) / 100).cast("long"), F.lit(-_MOST))
    lowest = F.floor(F.min(_percent("score", low)) / 100).cast("long")
    uppers = F.sort_array(F.collect_list(upper), asc=False)
    padded = F.concat(uppers, F.array_repeat(F.element_at(uppers, -1), F.lit(positives) - F.size(uppers)))
    limits = best.groupBy(F.col("anchor").alias("row")).agg(F.concat(F.array(lowest), padded).alias("limits"))
    limited = freeze(asking.drop("limits").join(limits, "row"))

    found = _meet(rows, limited, scale).mapInArrow(_negatives(negatives), "anchor bigint, slot bigint, row bigint, id bigint, score bigint")
    kept = _first(found, ["anchor", "slot"], negatives).drop("place")

    wanted = best.select("anchor", "anchor_id", F.col("place").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    within = (F.col("slot") >= F.col("positive")) & (_percent("score", 100) >= _percent("positive_score", low))
    merged = _first(wanted.join(kept, "anchor").where(within), ["anchor", "positive"], negatives)
    return merged.select(
        "anchor_id",
        "positive_id",
        F.col("place").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
