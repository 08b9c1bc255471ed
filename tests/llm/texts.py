"""Made-up documents for the tests: prose of invented words with copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, hits int, cut int, found int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(["ta", "Ro", "mé", "li", "sun", "ö", "k"], k=rng.randint(1, 4))) for _ in range(words))


def documents(seed: int = 1) -> list[tuple]:
    """Rows of SCHEMA; the last columns have names that operators might want for themselves."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    texts: list[str | None] = [prose(rng, rng.choice([3, 30, 120, 300])) for _ in range(40)]
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(5)]
    base = prose(rng, 150).split()
    for _ in range(8):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [texts[3], texts[3], texts[20], None, "", " \n\t ", "one", "a b c d", "!!! ... ???", "ab" * 300, prose(rng, 9000)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[j], "en" if j % 3 else None, "web", None, "x", 1, 2, 3) for i, j in enumerate(order)]
    return rows + [rows[5], (None, texts[7], None, None, None, None, None, None, None)]  # a repeated row and one without id
