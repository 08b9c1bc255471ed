"""Hard negatives against a plain comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from larder.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<double>, label int, row int, slot int, score double"


def plain(rows: list[tuple], positives: int, negatives: int, low: int, high: int) -> list[tuple]:
    whole = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, (anchor, vector, label) in enumerate(whole):
        if anchor % 5:
            continue
        scores = [(-sum(map(int.__mul__, vector, v)), i, own) for k, (i, v, own) in enumerate(whole) if k != at and len(v) == len(vector)]
        scores = sorted((max(-(2**63 - 1), min(2**63 - 1, s)), i, own) for s, i, own in scores)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [(s, i) for s, i, own in scores if own != label and low * -score <= 100 * -s <= high * -score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(fit[:negatives])]
    return sorted(out)


def test_negatives_match_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", 16)
    monkeypatch.setattr(mining, "ANCHORS", 4)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0.2, 0.3) for _ in range(6)], rng.randrange(3), 1, 2, 3.0) for i in range(150)]
    rows += [(200 + i, rows[i % 4][1], i % 3, 1, 2, 3.0) for i in range(24)]  # ties
    rows += [(10, rows[10][1], rows[10][2], 1, 2, 3.0)] * 2  # a repeated row
    rows += [(300, [1e17] * 6, 0, 0, 0, None), (305, [1e200, -1e300, 0.0, 0.0, 0.0, 0.0], 1, 0, 0, None)]
    rows += [(310, [0.5, 0.5], 1, 0, 0, None), (311, [0.5, 0.4], 1, 0, 0, None), (312, [0.3, 0.3], 2, 0, 0, None)]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("-inf")] * 6]
    rows += [(320, v, 1, 0, 0, None) for v in odd] + [(325, [1.0] * 6, None, 0, 0, None), (None, [1.0] * 6, 1, 0, 0, None)]
    rows += [(330, [], 1, 0, 0, None), (331, [], 1, 0, 0, None), (332, [0.0] * 6, 2, 0, 0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for positives, negatives, window in [(5, 10, (30, 90)), (2, 3, (-50, 100)), (40, 4, (0, 95))]:
        found = mining.hard_negatives(df, F.col("vec_id") % 5 == 0, positives, negatives, window)
        assert sorted(map(tuple, found.collect())) == plain(rows, positives, negatives, *window)
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert mining.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_products_are_exact_beyond_floating_point():
    one = np.array([[2.0**52 + 1, 3.0], [5.0, 7.0]])
    assert mining.inner_products(one, one).tolist() == [[2**63 - 1, 5 * (2**52 + 1) + 21], [5 * (2**52 + 1) + 21, 74]]
