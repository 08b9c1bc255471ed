"""Generic operators checked against brute-force Python versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from larder.operators import consecutive_runs, fill_calendar, latest_per_key, trailing_sum
from larder.operators.asof import as_of_join
from larder.operators.neighbours import with_neighbours
from larder.operators.ranking import rank_below
from tests.plan_text import plan_text


def test_latest_per_key_breaks_ties_by_remaining_columns_nulls_last(spark):
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        ("k1", 1, t1),
        ("k1", 2, t2),
        ("k2", 5, t2),
        ("k2", 7, t2),  # same time: the greater remaining value wins
        ("k3", None, t1),
        ("k3", 3, t1),  # same time: NULL ranks last
        (None, 1, t1),
        (None, 9, t2),  # NULL keys form one group
    ]
    df = spark.createDataFrame(rows, "k string, v int, _ingested_at timestamp")
    out = {r["k"]: r["v"] for r in latest_per_key(df, ["k"]).collect()}
    assert out == {"k1": 2, "k2": 7, "k3": 3, None: 9}


def test_latest_per_key_ignores_input_order(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"k{rng.randint(0, 30)}", rng.randint(0, 5), base + dt.timedelta(hours=rng.randint(0, 3))) for _ in range(500)]
    schema = "k string, v int, _ingested_at timestamp"
    a = sorted(latest_per_key(spark.createDataFrame(rows, schema), ["k"]).collect())
    shuffled = rows[:]
    rng.shuffle(shuffled)
    b = sorted(latest_per_key(spark.createDataFrame(shuffled, schema).repartition(7), ["k"]).collect())
    assert a == b


def _brute_rank(values, descending):
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        worse = [w for w in values if w is not None and ((w > v) if descending else (w < v))]
        out.append(1 + len(worse))
    return out


def test_rank_below_matches_brute_force(spark):
    rng = random.Random(11)
    values = [rng.choice([None] + list(range(40))) for _ in range(300)] + [rng.randint(0, 10**6) for _ in range(200)]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v long")
    for descending in (False, True):
        got = {r["id"]: r["rank"] for r in rank_below(df, "v", "rank", descending=descending, buckets=8).collect()}
        expected = _brute_rank(values, descending)
        assert [got[i] for i in range(len(values))] == expected


def test_consecutive_runs_match_brute_force(spark):
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    days = {(k, start + dt.timedelta(days=d)) for k in "abc" for d in range(60) if rng.random() < 0.5}
    df = spark.createDataFrame(sorted(days), "k string, d date")
    got = sorted((r["k"], r["run_start"], r["run_end"]) for r in consecutive_runs(df, ["k"], "d").collect())
    expected = []
    for k in "abc":
        ds = sorted(d for kk, d in days if kk == k)
        run_start = prev = None
        for d in ds:
            if prev is None or (d - prev).days != 1:
                if run_start is not None:
                    expected.append((k, run_start, prev))
                run_start = d
            prev = d
        if run_start is not None:
            expected.append((k, run_start, prev))
    assert got == sorted(expected)


def test_fill_calendar_and_trailing_sum(spark):
    start = dt.date(2024, 1, 1)
    rows = [("s1", start, 5), ("s1", start + dt.timedelta(days=3), 7), ("s1", start + dt.timedelta(days=9), 1), ("s2", start, 2)]
    df = spark.createDataFrame(rows, "s string, d date, v long")
    filled = fill_calendar(df, ["s"], "d", {"v": 0})
    out = filled.select("s", "d", "v", trailing_sum("v", ["s"], "d", 7).alias("t")).orderBy("s", "d").collect()
    per_store = defaultdict(dict)
    for s, d, v in rows:
        per_store[s][d] = v
    expected = []
    for s, series in sorted(per_store.items()):
        first, last = min(series), max(series)
        for i in range((last - first).days + 1):
            d = first + dt.timedelta(days=i)
            window = sum(series.get(d - dt.timedelta(days=j), 0) for j in range(7))
            expected.append((s, d, series.get(d, 0), window))
    assert [tuple(r) for r in out] == expected


def test_no_python_evaluation_in_operator_plans(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v long").withColumn("_ingested_at", F.current_timestamp())
    plan = plan_text(latest_per_key(df, ["k"]))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_neighbours_span_partitions_for_a_hot_key(spark):
    rng = random.Random(21)
    rows = [("hot", t, rng.randint(0, 3)) for t in range(300)]  # one key holds most rows
    rows += [(f"k{i}", t, rng.randint(0, 3)) for i in range(12) for t in range(rng.randint(1, 9))]
    rows += [(None, 5, 1)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = {(r["k"], r["t"]): r for r in with_neighbours(df, "k", "t", ["v"], partitions=8).collect()}
    ordered = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1]))
    for i, (k, t, v) in enumerate(ordered):
        got = out[(k, t)]
        prev = ordered[i - 1] if i > 0 else (None, None, None)
        nxt = ordered[i + 1] if i + 1 < len(ordered) else (None, None, None)
        assert (got["_prev_k"], got["_prev_t"], got["_prev_v"]) == prev, (k, t)
        assert (got["_next_k"], got["_next_t"], got["_next_v"]) == nxt, (k, t)


def test_as_of_join_spreads_a_busy_key(spark):
    rng = random.Random(9)
    events = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, *range(40)])) for i in range(400)]
    versions = [(k, t, f"{k}{t}" if t % 3 else None) for k, times in {"a": range(5, 40, 4), "b": [20]}.items() for t in times]
    versions += [(None, 1, "x"), ("c", None, "x")]
    found = as_of_join(
        spark.createDataFrame(events, "id int, k string, at int"),
        spark.createDataFrame(versions, "k string, since int, v string"),
        "k", "at", "since", ["since", "v"], partitions=7,
    )

    def valid(key, at):
        earlier = [(t, v) for k, t, v in versions if k == key and None not in (k, t, at) and t <= at]
        return max(earlier, key=lambda x: x[0]) if earlier else (None, None)

    assert sorted(map(tuple, found.collect())) == [(i, k, at, *valid(k, at)) for i, k, at in events]
