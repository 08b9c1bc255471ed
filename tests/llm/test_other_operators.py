"""Elias-Fano coding, url rules, nearest vectors and preference pairs."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from larder.llm import neighbours, preferences, url_filter
from larder.llm.elias_fano import EliasFano
from larder.llm.jobs import URL_RULES


@given(st.lists(st.one_of(st.integers(-(2**63), 2**63 - 1), st.integers(0, 50))))
def test_elias_fano_returns_every_value(values):
    values.sort()
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.values().tolist() == values and [coded.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(100, 1000, 100_000))
    assert len(EliasFano.encode(ends).to_bytes()) < 100_000 * 12 / 8 + 100


def test_longest_fitting_rule_judges_a_url(spark):
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTP://EXAMPLE.Net/fr/?q#x": ("example.net", "/fr/", "net/", "block"),
        "x://net": ("net", "", None, "allow"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://w.example.com/de/a?b": ("w.example.com", "/de/a", "example.com/de/", "block"),
        "x://a.org/fr/://b": ("a.org", "/fr/://b", "org/fr/", "allow"),
        "x://" + "a." * 50_000 + "net/b": ("a." * 50_000 + "net", "/b", "net/", "block"),
        "no host": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    found = url_filter.judge_urls(spark, pages, URL_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())
    assert url_filter.judge_urls(spark, pages.limit(0), []).count() == 0


def test_nearest_vectors_of_a_small_table_are_exact(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(60)]
    table = [(i, v) for i, v in enumerate(vectors)] + [(100, vectors[7]), (200, None), (300, [0.0] * 8), (400, [float("nan")] * 8)]
    table += [(500, [None] * 8), (None, vectors[3]), (7, vectors[7]), (600, [1.0]), (700, [3.0, 4.0]), (701, [3.0, 5.0])]
    df = spark.createDataFrame([(*row, 1) for row in table], "vec_id bigint, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(df).orderBy("query_id", "rank").collect()
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in table[:61] + table[65:67]]
    for query in (0, 100):
        at = next(k for k, (i, _) in enumerate(usable) if i == query)
        others = [(float(np.linalg.norm(v - usable[at][1])), -1 if i is None else i) for k, (i, v) in enumerate(usable) if k != at]
        own = [r for r in found if r.query_id == query]
        assert [(r["rank"], -1 if r.vec_id is None else r.vec_id) for r in own] == [(k + 1, i) for k, (_, i) in enumerate(sorted(others)[:10])]
        np.testing.assert_allclose([r.score for r in own], [d for d, _ in sorted(others)[:10]])
    assert [tuple(r) for r in found if r.query_id in (600, 700)] == [(700, 1, 701, 1.0)]  # only equal lengths compare
    assert neighbours.nearest_neighbours(df.limit(0)).count() == 0


def test_preference_pairs_share_their_prompt(spark):
    # made-up chat turns
    ask, good, bad = ("user", "Two and two?"), ("assistant", "Four."), ("assistant", "Five.")
    pairs = [
        (1, [ask, good], [ask, bad]),
        (2, [ask, good], [ask, good]),
        (3, [ask, good, ask], [ask, good]),
        (4, [good], [ask, bad]),
        (5, None, [ask]),
        (6, [], [bad]),
    ]
    turns = "array<struct<role: string, text: string>>"
    df = spark.createDataFrame(pairs, f"pair_id bigint, chosen {turns}, rejected {turns}")
    found = {r.pair_id: r for r in preferences.format_preferences(df).collect()}
    assert {i: r.prompt_turns for i, r in found.items()} == {1: 1, 3: 2, 4: 0, 6: 0}
    assert found[1].prompt == "<|user|>\nTwo and two?<|end|>\n" and found[3].rejected == ""
    for row, side, words in ((found[1], "chosen", "Four."), (found[1], "rejected", "Five."), (found[4], "rejected", "Five.")):
        assert [row[side][s.start : s.end] for s in row[f"{side}_trained"]] == [f"{words}<|end|>"]


def recall(spark, vectors: np.ndarray) -> float:
    """The share of the ten nearest vectors that are found, for every hundredth vector."""
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(df).toPandas()
    right = []
    for query in range(0, len(vectors), 100):
        apart = np.delete(np.linalg.norm(vectors - vectors[query], axis=1), query)
        scores = found.loc[found["query_id"] == query, "score"]
        right.append((scores <= np.sort(apart)[9] * (1 + 1e-9)).sum() / 10)
    return float(np.mean(right))


def test_neighbours_within_separate_groups_are_found(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(100, 16)), 30, axis=0)
    assert recall(spark, rng.permutation(centres + 0.01 * rng.normal(size=centres.shape))) > 0.99


def test_one_huge_vector_leaves_the_others_their_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 16))
    vectors[1, 2] = 1e30
    assert recall(spark, vectors) > 0.99


def test_every_visitor_of_a_crowded_vector_meets_others(spark):
    visits = spark.range(1000).selectExpr("id AS node", "0D AS worst", "if(id < 900, 7, id) AS host")
    groups = neighbours._deal(visits, 0).groupBy("host", "part").count().collect()
    assert sum(r["count"] for r in groups) == 1000 and len(groups) == 15 + 100
    assert max(r["count"] for r in groups) < 2 * neighbours.MEETING
