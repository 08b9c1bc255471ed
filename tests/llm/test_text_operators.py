"""Every text operator against a brute-force version on small, odd tables."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.config import new_run_dir
from larder.llm import bpe, decontaminate, language, near_duplicates, repeats, shards, token_files
from larder.llm.jobs import tokenizer_json
from tests.llm.texts import SCHEMA, documents

ROWS = documents()
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_shards_are_stable_and_slots_have_no_gaps(docs, none):
    placed = shards.place_documents(docs).collect()
    assert len(placed) == len(ROWS) and shards.place_documents(none).count() == 0
    slots, by_id = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        by_id[r.doc_id].add(r.shard)
        assert r.grown_shard in (r.shard, 8) and 0 <= r.shard < 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in by_id.values())
    sizes = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == sizes


def test_weights_decide_how_many_keys_a_shard_gets(spark):
    shard = shards.rendezvous_shard([F.col("id")], {0: 1.0, 1: 3.0})
    share = spark.range(20_000).select(shard.alias("s")).where("s = 1").count() / 20_000
    assert abs(share - 0.75) < 0.02


def test_repeated_bytes_are_cut_as_by_brute_force(docs, none):
    seen: set[bytes] = set()
    expected = {}
    for doc_id, text in sorted({r[:2] for r in ROWS}, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        covered = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                covered[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        expected[doc_id] = (len(raw), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    assert any(e[2] > 0 for e in expected.values())
    assert rows(repeats.repeat_report(docs)) == Counter((r[0], *expected[r[0]]) for r in ROWS)
    assert repeats.repeat_report(none).count() == 0
    cleaned = repeats.without_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(ROWS)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_those_of_all_pairs(docs, none):
    sets = [(r[0], _shingles(r[1])) for r in ROWS]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    expected = Counter((d, len(s), names[g], d == names[g]) for (d, s), g in zip(sets, group))
    assert rows(near_duplicates.near_duplicates(docs)) == expected
    assert near_duplicates.near_duplicates(none).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    distinct = {g if sets[i][1] else ("empty", ROWS[i][:2]) for i, g in enumerate(group)}
    assert kept.columns == docs.columns and kept.count() == len(distinct)


def test_benchmark_windows_are_found_in_one_pass_or_several(spark, docs, none):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r[1] or "").translate(LOWER)) for r in ROWS]
    long = max(words, key=len)
    items = [(7, " ".join(long[50:75])), (11, " ".join(long[60:72]).upper()), (3, "a b c D"), (5, None), (6, "?!"), (8, "not to be found")]
    windows = defaultdict(set)
    for item, text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        for i in range(len(own) - min(10, len(own)) + 1):
            if own:
                windows[tuple(own[i : i + 10])].add(str(item))
    expected = Counter()
    for row, own in zip(ROWS, words):
        hit, found = set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[(row[0], len(own), len(hit), len(found), digest, bool(hit))] += 1
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert rows(decontaminate.contamination_report(docs, benchmark)) == expected
    few = decontaminate.mark_hits(docs, benchmark, "marks", max_bytes=300).select("doc_id", "marks.n_words", "marks.n_hit")
    assert rows(few) == Counter({k[:3]: 0 for k in expected} | Counter(k[:3] for k in expected.elements()))
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(n for k, n in expected.items() if not k[5])
    assert decontaminate.contamination_report(none, benchmark).count() == 0
    assert decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_word_encoding_equals_the_tokenizer_library(docs, none):
    spec = tokenizer_json("word_bpe_49k.json")
    library, own = Tokenizer.from_str(spec), bpe.WordBpe(spec)
    odd = ["a<|endoftext|>B", "ΣΑΣ İ ß ﬁ", "it's 12٣ \x1c\x85\xa0x", "x" * 70 + "y" * 500, "日本語 é e\u0301", "\0 <|ENDOFTEXT|>"]
    texts = odd + [r[1] or "" for r in ROWS]
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected and own.decode(ids) == library.decode(expected, skip_special_tokens=False)
    every = [c for c in map(chr, range(0x110000)) if not "\ud800" <= c <= "\udfff"]
    for at in range(0, len(every), 1000):
        text = " ".join(f"a{c}1" for c in every[at : at + 1000])
        assert next(own.encode([text])).tolist() == library.encode(text, add_special_tokens=False).ids, hex(at)
    assert rows(bpe.encoding_digests(docs, spec).select("doc_id", "n_tokens")) == Counter(
        (r[0], len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in ROWS
    )
    assert bpe.encoding_digests(none, spec).count() == 0


def test_token_files_read_back_in_order(spark, docs, none):
    spec = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    path = new_run_dir(spark, "token_test") + "/files"
    token_files.write_token_files(docs, spec, path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == len(ROWS)
    at = 0
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in found:
        expected = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        packed = b"".join(i.to_bytes(4, "little") for i in expected)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(expected), zlib.crc32(packed))
        at += len(expected)
    token_files.write_token_files(none, spec, path + "_none")
    assert token_files.read_token_files(spark, path + "_none").count() == 0


def test_languages_of_held_out_documents(spark, none):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "the")], "doc_id bigint, text string")
    profiles = language.learn_profiles(docs.limit(50))
    assert [r[0] for r in language.identify(odd, profiles, "x").orderBy("doc_id").select("x.language").collect()][:3] == ["und"] * 3
    assert language.predict_languages(none).count() == 0
    assert language.keep_identified(docs).count() == docs.count()


def test_every_labelled_document_teaches(spark):
    # made-up texts: ten long ones among 6,000 short ones, each with a letter of its own
    long = {i * 599: "bdfghklmnp"[i] * 3 + " " for i in range(10)}
    rows = [(i, "xx", long[i] * 9000 if i in long else "a") for i in range(6000)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    assert all(set(language.grams(text)[0]) <= set(profiles.grams) for text in long.values())


def test_only_texts_in_the_languages_of_the_labels_stay(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rng = random.Random(2)
    go = [  # Italian, Polish and Finnish, which no label names, and letter noise made up for the test
        "Questa mattina siamo andati al mercato per comprare il pane e la frutta, poi abbiamo camminato lungo il fiume "
        "con i nostri amici e abbiamo parlato della scuola, del lavoro e di quello che faremo durante le vacanze.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)),
        base64.b64encode(rng.randbytes(300)).decode(),
        "Все люди рождаются свободными.",
        "12 ?!",
    ]
    stay = ["That it.", "Von.", "Des enberge die enver.", "Pachque çaneux et.", "We walked home along the river with our friends."]
    added = spark.createDataFrame([(-i, text) for i, text in enumerate(go + stay, 1)], "doc_id bigint, text string")
    kept = language.keep_identified(docs.unionByName(added, allowMissingColumns=True)).where("doc_id < 0")
    assert {r.text for r in kept.collect()} == set(stay)
