"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from larder.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n int, part int"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts: list[str | None], letters: int, count: int, ratio: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= letters and c >= count}
    near = {w: sorted((-n[o], o) for o in n if one_apart(w, o)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * n[w] else None for w in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def misspelt(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("aeéÿÉx")
    return word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1 :]


def test_variants_match_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 60)
    monkeypatch.setattr(spelling, "SEARCHES", 7)
    monkeypatch.setattr(spelling, "PAIRS", 50)
    rng = random.Random(8)
    base = ["".join(rng.choices("aeinrst", k=rng.randint(5, 8))) for _ in range(60)] + ["é" * 6, "PQRSTU", "x" * 3000]
    words = [w for w in base for _ in range(rng.randint(1, 60))]
    for _ in range(4):
        words += [misspelt(rng, rng.choice(words)) for _ in range(150)]
    rng.shuffle(words)
    texts = [" ".join(words[i::9]) + rng.choice(["", "!", "1Ā"]) for i in range(9)] + [None, "", "× ... 12", "PQRSTU"]
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    for letters, count, ratio in [(6, 1, 5), (3, 2, 2)]:
        found = spelling.spelling_variants(df, letters, count, ratio).collect()
        assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == plain(texts, letters, count, ratio)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


@given(st.lists(st.text("abqé", min_size=1, max_size=5), min_size=2, max_size=12, unique=True))
def test_letters_tell_single_edits(words):
    pairs = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j])
    found = spelling.Letters(words).one_apart(*pairs.T).tolist()
    assert found == [one_apart(words[i], words[j]) for i, j in pairs.tolist()]
