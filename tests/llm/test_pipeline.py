"""The whole corpus pipeline on a small table, and words that only a comparison of their bytes tells apart."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from larder.llm import near_duplicates, words

EXTRA = {"ids": "'mine'", "chosen_id": "7", "text_key": "doc_id", "copies": "0", "hits": "1.5D"}


def colliding(length: int = 1024) -> tuple[str, str]:
    """Two words, made up for the test, that agree in every polynomial hash modulo 2**64."""
    bits = [i.bit_count() % 2 for i in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_all_stages_keep_clean_rows_and_extra_columns(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = os.path.join(scratch, "pipeline")
    docs = spark.read.parquet(f"{source}/documents.parquet").selectExpr("*", *[f"{v} AS {c}" for c, v in EXTRA.items()])
    odd = docs.limit(1).selectExpr("-1L AS doc_id", "CAST(NULL AS STRING) AS text", "NULL AS lang", "NULL AS source")
    again = docs.where("doc_id = 5")
    docs.unionByName(again).unionByName(odd, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")

    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [c for c in docs.columns if c != "text"] + ["ids_", "decoded"]
    rows = {r.doc_id: r for r in done.collect()}
    assert len(rows) == done.count() and 500 < len(rows) < docs.count() and -1 not in rows
    assert all((r.ids, r.chosen_id, r.text_key, r.copies, r.hits) == ("mine", 7, i, 0, 1.5) for i, r in rows.items())


def test_colliding_words_differ(spark):
    one, other = colliding()
    data = np.frombuffer((one + other).encode(), np.uint8)
    assert len(set(words.hash_ranges(data, np.array([0, 1024]), np.array([1024, 2048])).tolist())) == 2
    docs = spark.createDataFrame([(1, f"x {one} y z w"), (2, f"x {other} y z w")], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 2
