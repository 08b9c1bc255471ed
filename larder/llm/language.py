"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, most frequent first. A text gets
such a list too, and its distance to a language is the sum over its n-grams of how many places
each is out of place; one that the profile lacks counts as far as possible. The nearest profile wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import free_name

PROFILE = 400
UNDETERMINED = "und"
# A text must score this share of what is usual in its language. Related languages reach about half.
LEAST_SHARE = 0.55
# The least score in a language with too few labelled documents to tell what is usual. An unknown alphabet scores 0.
LEAST_SCORE = 0.1


GRAM_DDL = "language string, gram bigint, n bigint"


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, a number from 1 to 1023 for its lower-case letter, and 0 for what is no letter.

    Alphabets with more letters share numbers, which blurs single letters but not whole profiles.
    """
    chars = map(chr, range(0x110000))
    return np.fromiter((1 + ord(c.lower()[0]) % 1023 if c.isalpha() else 0 for c in chars), np.uint32, 0x110000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and their counts.

    N-grams are one to three characters of the text in lower case, with everything between two
    words as a single space; a lone space does not count.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)]
    if len(codes) < 2:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    two = codes[:-1] << np.uint32(10) | codes[1:]
    three = two[:-1] << np.uint32(10) | codes[2:]
    tagged = [codes[codes > 0] | np.uint32(1 << 30), two | np.uint32(2 << 30), three | np.uint32(3 << 30)]
    return np.unique(np.concatenate(tagged), return_counts=True)


def most_frequent(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE most frequent n-grams, most frequent first; equally frequent ones by value."""
    return values[np.argsort(-counts, kind="stable")[:PROFILE]]


class Profiles:
    """The places of all languages' n-grams, ready to compare a text with every language at once."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint32)])).astype(np.uint32)
        self.places = np.full((len(self.grams) + 1, len(self.languages)), -1)
        for i, language in enumerate(self.languages):
            own = profiles[language]
            self.places[np.searchsorted(self.grams, own), i] = np.arange(len(own))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest distance, and how near it is: 1 for the very same order, 0 for nothing shared."""
        own = most_frequent(*grams(text or ""))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (PROFILE * len(own))


def _labelled(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of all documents that have both."""
    return docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")


def learn_profiles(docs: DataFrame) -> Profiles:
    """Count n-grams over all texts of each ``lang`` and keep each language's most frequent ones.

    Rows without a text or a language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            for language in set(languages):
                found = [grams(batch["text"][int(i)].as_py()) for i in np.flatnonzero(languages == language)]
                values, where = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
                totals = np.bincount(where, np.concatenate([n for _, n in found]), len(values)).astype(np.int64)
                yield pa.record_batch(
                    {"language": pa.array([language] * len(values)), "gram": values.astype(np.int64), "n": totals}
                )

    totals = _labelled(docs).mapInArrow(count, GRAM_DDL).groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("language", "place").collect():  # PROFILE rows for each language
        profiles.setdefault(row["language"], []).append(row["gram"])
    return Profiles({language: np.array(own, np.uint32) for language, own in profiles.items()})


def identify(docs: DataFrame, profiles: Profiles, into: str) -> DataFrame:
    """Add the struct column ``into``: the ``language`` of each whole ``text`` and its ``score`` from 0 to 1.

    A NULL text and one without a letter are undetermined, as is every text when there are no profiles.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shipped.value.nearest(text.as_py()) for text in batch["text"]]
            kind = pa.struct([("language", pa.string()), ("score", pa.float64())])
            column = pa.array([{"language": language, "score": score} for language, score in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, into])

    kind = "struct<language: string, score: double>"
    return docs.mapInArrow(run, docs.withColumn(into, F.lit(None).cast(kind)).schema)


def held_out() -> Column:
    """A quarter of all documents, by their ids, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all of them."""
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), profiles, "found")
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )


def least_scores(docs: DataFrame) -> dict[str, float]:
    """The score that a text needs in each language, from all labelled documents that taught nothing.

    It is LEAST_SHARE of their median score, or less where more than one in a hundred of them would miss that.
    """
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify(_labelled(docs.where(held_out())), profiles, "found").where("found.language = lang")
    usual = found.groupBy("lang").agg(F.percentile_approx("found.score", [0.01, 0.5]).alias("score"))
    return {row["lang"]: min(row["score"][0], LEAST_SHARE * row["score"][1]) for row in usual.collect()}


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in one of the languages that their own ``lang`` labels teach.

    Those without a letter go, and those that resemble no language as much as its labelled documents
    do. Short texts have few n-grams to go by, so less is asked of them. If nothing is labelled there is
    nothing to judge by, and all documents with letters stay. Columns stay as they are.
    """
    into, profiles = free_name(docs, "found"), learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    least = least_scores(docs)
    needed = F.create_map(*(F.lit(x) for name in profiles.languages for x in (name, least.get(name, LEAST_SCORE))))
    length = F.length("text")
    found = identify(docs, profiles, into)
    return found.where(F.col(into)["score"] >= needed[F.col(into)["language"]] * length / (length + 8)).drop(into)
