"""Keeping a current customer table by applying the source database's change log as a stream.

Changes arrive late, twice and out of order. For every customer the change with the greatest
commit number decides, whatever batch brought it, so results do not depend on how the stream
is cut. Deletions are remembered: an older change that arrives later does not undo them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import CUSTOMER_CHANGES
from larder.streaming.pos import _run_changelog, _run_file_sink, read_changelog

CUSTOMER_FIELDS = [field.name for field in CUSTOMER_CHANGES["after"].dataType]
DECIDING_COLUMNS = ["customer_id", "op", *CUSTOMER_FIELDS, "commit_seq", "committed_at"]


def applies() -> "F.Column":
    """A known operation on a named customer, with the row it leaves unless it is a deletion."""
    known = F.col("op").isin("read", "insert", "update") & F.col("after").isNotNull() | (F.col("op") == "delete")
    return F.coalesce(known & F.col("customer_id").isNotNull(), F.lit(False))


def deciding_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest commit number for each customer, on a tie the one that arrived last."""
    newest = F.max(F.struct("commit_seq", "change_offset", "op", "committed_at", "after")).alias("last")
    last = changes.where(applies()).groupBy("customer_id").agg(newest)
    fields = [F.col(f"last.after.{name}").alias(name) for name in CUSTOMER_FIELDS]
    return last.select("customer_id", "last.op", *fields, "last.commit_seq", "last.committed_at")


def apply_customer_changes(
    spark: SparkSession, source: str, file_glob: str | None, base: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply all changes that have landed in ``source`` to the table kept under ``base``, and return it.

    Messages that do not apply are kept in ``<base>/quarantine`` with their offset. Progress is kept
    under ``base`` too: a restart goes on where the last run ended.
    """
    reader = spark.readStream.schema(CUSTOMER_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(source)
    rejected = _run_file_sink(
        changes.where(~applies()), f"{base}/quarantine", f"{base}/_checkpoints/quarantine", "customer_quarantine"
    )
    schema = _run_changelog(
        deciding_changes(changes), f"{base}/customers", f"{base}/_checkpoints/customers", "customers", ["customer_id"]
    )
    rejected.awaitTermination()
    current = read_changelog(spark, f"{base}/customers", ["customer_id"], DECIDING_COLUMNS, schema)
    return current.where("op <> 'delete'").drop("op")
