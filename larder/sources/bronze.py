"""Landing raw feed files in append-only bronze tables.

Every delivered row is kept unchanged, repeats included, with its lineage columns. A row that does not
fit the feed's declared schema goes to the feed's quarantine instead of being dropped.

A load writes its rows into a folder of its own, and an entry in the manifest makes that folder part of
the table. If a load dies before the entry, nobody ever sees its rows, and loading the batch again lands
them once. A batch that is in the manifest is not loaded again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import FEEDS
from larder.sources.feeds import files_mark
from larder.sources.sinks import is_missing

MANIFEST_DDL = (
    "feed string, batch_id string, load string, rows_read bigint, rows_appended bigint, rows_quarantined bigint, loaded_at timestamp"
)
LOAD_RESULT_COLUMNS = ["feed", "rows_read", "rows_appended", "rows_quarantined"]

_CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class Bronze:
    """Folder layout of the bronze layer: one table per feed, plus quarantine and manifest."""

    root: str

    def table(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/{FEEDS[feed][0]}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/_quarantine/{feed}"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/_manifest"

    def query(self, feed: str) -> str:
        """The feed's rows as query text: all loads that the manifest lists at the time it runs."""
        columns = ", ".join(FEEDS[feed][1].fieldNames())
        return f"SELECT {columns} FROM parquet.`{self.table(feed)}` WHERE load IN (SELECT load FROM parquet.`{self.manifest}`)"


def read_landed(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Landed files with the declared columns, ``_fits`` and ``_delivered``, the row as it came, in JSON.

    Text files are parsed with the declared schema. Parquet files have types of their own; where these
    differ, a value fits if it survives the way to the declared type and back. All files of a Parquet
    batch must have the same types.
    """
    if fmt == "parquet":
        own = spark.read.parquet(path)
        there = {c.lower(): c for c in own.columns}
        fits, columns = F.lit(True), []
        for field in schema:
            if field.name.lower() not in there:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            source = own[there[field.name.lower()]]
            kind = own.schema[there[field.name.lower()]].dataType
            value = source if kind == field.dataType else source.try_cast(field.dataType)
            if kind != field.dataType:
                fits = fits & value.try_cast(kind).eqNullSafe(source)
            columns.append(value.alias(field.name))
        return own.select(*columns, fits.alias("_fits"), F.to_json(F.struct(*own.columns)).alias("_delivered"))
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(_CORRUPT, T.StringType())]))
    reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
    if fmt == "csv":
        # A bare empty field is NULL, a quoted "" stays an empty string.
        rows = reader.option("header", True).option("nullValue", "\\N").csv(path)
    elif fmt == "json":
        rows = reader.json(path)
    else:
        raise ValueError(f"unsupported landed format: {fmt}")
    delivered = F.coalesce(_CORRUPT, F.to_json(F.struct(*schema.fieldNames())))
    return rows.select(*schema.fieldNames(), F.col(_CORRUPT).isNull().alias("_fits"), delivered.alias("_delivered"))


def _stamped(column: str, value: object) -> Column:
    """Lineage as delivered, or else as given for the load."""
    return F.col(column) if value is None else F.coalesce(F.col(column), F.lit(value))


def manifest(spark: SparkSession, bronze: Bronze) -> DataFrame:
    """All finished loads."""
    try:
        return spark.read.schema(MANIFEST_DDL).parquet(bronze.manifest)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], MANIFEST_DDL)


def load_bronze(
    spark: SparkSession,
    bronze: Bronze,
    feed: str,
    path: str,
    fmt: str = "parquet",
    loaded_at: dt.datetime | None = None,
    source: str | None = None,
) -> dict[str, object]:
    """Append one landed batch of a feed to its bronze table; returns its load counts.

    Lineage columns are kept as delivered. Files landed without them are stamped: a missing load time
    becomes ``loaded_at`` and a missing source ``source``, when given. A batch is known by its files' names,
    sizes and times; if it was loaded before, it is reported with nothing read or appended.
    """
    _, schema, _ = FEEDS[feed]
    batch = files_mark(spark, path)
    if not manifest(spark, bronze).where((F.col("feed") == feed) & (F.col("batch_id") == batch)).isEmpty():
        return {"feed": feed, "rows_read": 0, "rows_appended": 0, "rows_quarantined": 0}

    lineage = {"_ingested_at": _stamped("_ingested_at", loaded_at), "_source_system": _stamped("_source_system", source)}
    landed = read_landed(spark, path, fmt, schema).withColumns(lineage)
    landed = landed.withColumn("_fits", F.col("_fits") & F.col("_ingested_at").isNotNull() & F.col("_source_system").isNotNull())
    load, counts = f"load-{uuid.uuid4().hex}", Observation()
    counted = landed.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if("_fits").alias("fit"))
    counted.where("_fits").select(*schema.fieldNames()).write.parquet(f"{bronze.table(feed)}/load={load}")
    read, fit = counts.get["read"], counts.get["fit"]
    if read > fit:
        landed.where("NOT _fits").select("_delivered").write.parquet(f"{bronze.quarantine(feed)}/load={load}")
    when = loaded_at or dt.datetime.now(tz=dt.timezone.utc)
    finished = spark.createDataFrame([(feed, batch, load, read, fit, read - fit, when)], MANIFEST_DDL)
    finished.coalesce(1).write.mode("append").parquet(bronze.manifest)
    return {"feed": feed, "rows_read": read, "rows_appended": fit, "rows_quarantined": read - fit}


def read_bronze(spark: SparkSession, bronze: Bronze, feed: str) -> DataFrame:
    """Current contents of a feed's bronze table."""
    return spark.sql(bronze.query(feed))


def read_quarantine(spark: SparkSession, bronze: Bronze, feed: str) -> DataFrame:
    """Rows of a feed that did not fit, as they were delivered (``_delivered``), with their ``load``."""
    rows = spark.read.parquet(bronze.quarantine(feed))
    return rows.join(manifest(spark, bronze).select("load"), "load", "left_semi")
