"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from larder.llm import simhash
from tests.llm.texts import SCHEMA, documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks: list[int], distance: int = 3) -> list[int]:
    """For each mark, the first place in the list that it can reach."""
    groups = list(range(len(marks)))
    for i, mark in enumerate(marks):
        for j in range(i):
            if groups[i] != groups[j] and (mark ^ marks[j]).bit_count() <= distance:
                one, other = sorted((groups[i], groups[j]))
                groups = [one if g == other else g for g in groups]
    return groups


def test_groups_match_all_pairs(spark):
    rows = documents() + [(500 + i, text, *[None] * 7) for i, text in enumerate(["One", " one\n", "b A", None])]
    found = simhash.group_by_fingerprint(spark.createDataFrame(rows, SCHEMA)).collect()
    marks = [plain_fingerprint(row[1]) for row in rows]
    groups = plain_groups(marks)
    least = {g: min(r[0] for r, other in zip(rows, groups) if other == g and r[0] is not None) for g in groups}
    expected = sorted((-1 if r[0] is None else r[0], f"{m:016x}", least[g]) for r, m, g in zip(rows, marks, groups))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert simhash.group_by_fingerprint(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = prose(random.Random(2), 500)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 40)
    for some in (text, "x" * 300, "a " + "y" * 100 + " b", f"  {text}\n "):
        assert simhash.fingerprint(some.encode()) == plain_fingerprint(some)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_connect_every_near_fingerprint(spark, distance):
    """Crowded groups spread over many short stretches, next to lone fingerprints."""
    rng = random.Random(distance)
    marks = {rng.getrandbits(64) for _ in range(300)}
    for centre in [0, rng.getrandbits(64), rng.getrandbits(64)]:
        for _ in range(250):
            marks.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    marks = sorted(marks)
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        df = spark.createDataFrame([(m,) for m in signed], "fingerprint bigint")
        links = [(signed.index(r.a), signed.index(r.b)) for r in simhash.fingerprint_links(df, distance).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    labels = np.arange(len(marks))
    if links:
        simhash._merge(labels, *np.array(links).T)
    assert labels.tolist() == plain_groups(marks, distance)
