"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every (key, shard) pair has a score that depends on nothing else; a record goes to the
shard with its highest score. Adding a shard therefore moves only the records whose
highest score is now the new shard's, and removing one moves only its own records.
Everything here is built from SQL functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import freeze


def rendezvous_shard(keys: list[Column], weights: Mapping[int, float]) -> Column:
    """The shard (a key of ``weights``) that a record with these key columns belongs to.

    A shard of weight 2 receives twice the records of a shard of weight 1. The key's hash
    with the shard number becomes a uniform u in (0, 1), and the score is weight / -ln(u).
    NULL keys are a key value of their own. Equal scores go to the greater shard number.
    """
    if not weights or any(not w > 0 for w in weights.values()):
        raise ValueError("weights must name at least one shard, each with a positive weight")

    def score(shard: int, weight: float) -> Column:
        nulls = [k.isNull() for k in keys]
        bits = F.shiftrightunsigned(F.xxhash64(*keys, *nulls, F.lit(shard)), 11)
        u = (bits.cast("double") + 0.5) / float(2**53)
        return F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(s, w) for s, w in weights.items()]))["shard"]


def number_within_shards(rows: DataFrame, shard: str, slot: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps within each value of ``shard``.

    Rows are first frozen, then numbered within (shard, input partition) and moved up by
    the rows that earlier partitions hold for that shard. No task sees a whole shard, so
    a shard or key with a large share of all rows is numbered by many tasks.
    """
    placed = freeze(rows.withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(shard, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(shard, "_part").orderBy("_row")
    return (
        placed.withColumn("_rank", F.row_number().over(within) - 1)
        .join(offsets, [shard, "_part"])
        .withColumn(slot, F.col("_offset") + F.col("_rank"))
        .drop("_row", "_part", "_rank", "_offset")
    )


def place_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document into one of ``shards`` equal shards by its ``doc_id``.

    Returns doc_id, ``size`` (UTF-8 bytes of the text plus 1; 1 for a NULL text),
    ``text_crc32`` (0 for a NULL or empty text), ``law`` (always ``key``: document id and
    shard count alone decide), ``shard``, ``slot`` within the shard, and ``grown_shard``:
    the shard once there is one more. Repeated rows and NULL ids keep a slot for each row.
    """
    equal = {s: 1.0 for s in range(shards)}
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard([F.col("doc_id")], equal).alias("shard"),
        rendezvous_shard([F.col("doc_id")], {**equal, shards: 1.0}).alias("grown_shard"),
    )
    return number_within_shards(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
