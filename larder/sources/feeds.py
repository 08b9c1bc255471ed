"""Reading the raw feeds and the message log with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import TABLE_SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of a landed table under a feed root folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def files_mark(spark: SparkSession, *paths: str) -> str:
    """A digest of the files at some paths: their names, sizes and modification times; no data is read."""
    files = spark.read.format("binaryFile").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(each).alias("mark"), F.sum("length").alias("size")).first()
    return f"{row['n']}:{row['size']}:{row['mark']}"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema (never inferred).

    Parquet lets Spark prune columns and push filters into the scan, so models
    that need few columns read only those.
    """
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(root, table))


class Feeds:
    """The raw feeds under one root folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def stores(self) -> DataFrame:
        return self.table("raw_stores")

    @property
    def inventory(self) -> DataFrame:
        return self.table("raw_inventory")

    @property
    def pos_events(self) -> DataFrame:
        return self.table("pos_events")
