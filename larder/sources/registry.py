"""A warehouse's databases and their tables and views, found by name in every session.

Spark forgets its catalog at the end of an application unless a metastore database runs beside it.
Here the catalog is a log of files under the warehouse's root instead: each entry says which query a
name stands for. A stored table is a query over the folder of its current version, a silver view a query
over bronze, so both list their files anew on each use. :meth:`Registry.attach` makes all names known to
a session. Publishing several names is one append, so readers see all of them change or none.

A name can also stand for a table in buckets (see :func:`bucketed`). A session keeps the list of such a
table's files once it has read them: rows that another session appended show after the next ``attach``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources.sinks import COMPRESSION, is_missing, write_table

# Later databases may refer to names in earlier ones.
DATABASES = ("retail_bronze", "retail_silver", "retail_gold", "retail_data_quality")

_ENTRY = "name string, query string, state string, published_at timestamp"


def select_files(path: str, columns: Sequence[str] = ("*",)) -> str:
    """A query over all Parquet files that are in a folder at the time it runs."""
    names = [c if c == "*" else f"`{c}`" for c in columns]
    return f"SELECT {', '.join(names)} FROM parquet.`{path}`"


def bucketed(path: str, schema: StructType, keys: Sequence[str], buckets: int) -> str:
    """A table in a folder whose rows are dealt by keys, so that Spark groups by these keys without moving rows."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{key}`" for key in keys)
    storage = f"USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION '{path}'"
    return f"({columns}) {storage} CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS"


class Registry:
    """Names of the warehouse under ``root``, each ``<database>.<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def folder(self, name: str) -> str:
        """Where the files of a name live."""
        return f"{self.root}/{name.replace('.', '/')}"

    def entries(self) -> DataFrame:
        """Everything ever published; the latest entry of a name counts."""
        try:
            return self.spark.read.schema(_ENTRY).parquet(f"{self.root}/_names")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], _ENTRY)

    def query(self, name: str, state: str | None = None) -> str | None:
        """The query that a name stands for, or did when it was last published with this ``state``."""
        found = self.entries().where(F.col("name") == name)
        if state is not None:
            found = found.where(F.col("state") == state)
        latest = found.orderBy(F.desc("published_at")).select("query").first()
        return latest["query"] if latest else None

    def publish(self, queries: Mapping[str, str], state: str = "") -> None:
        """Let each name stand for a query from now on, all at once, and attach them to this session."""
        now = dt.datetime.now(tz=dt.timezone.utc)
        rows = [(name, query, state, now) for name, query in queries.items()]
        self.define(queries)
        self.spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/_names")

    def attach(self) -> list[str]:
        """Make all names known to this session; returns them."""
        latest = self.entries().groupBy("name").agg(F.max_by("query", "published_at").alias("query")).collect()
        self.define({row["name"]: row["query"] for row in latest})
        return sorted(row["name"] for row in latest)

    def define(self, queries: Mapping[str, str]) -> None:
        """Make names known to this session alone; tables in buckets come before the views that read them."""
        in_buckets = {name for name, query in queries.items() if query.startswith("(")}
        for name in sorted(queries, key=lambda n: (DATABASES.index(n.split(".")[0]), n not in in_buckets)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
            if name in in_buckets:
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {queries[name]}")
                self.spark.catalog.refreshTable(name)
            else:
                self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {queries[name]}")

    def write_version(
        self, name: str, df: DataFrame, order_by: Sequence[str] = (), date_col: str | None = None, placed: bool = False
    ) -> tuple[str, DataFrame]:
        """Store ``df`` as a new version of a table, which readers see once its query is published.

        Rows that are ``placed`` by day already are not moved again. Returns the query and the stored rows.
        """
        stamp = dt.datetime.now(tz=dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        path = f"{self.folder(name)}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        write_table(df, path, order_by, date_col, placed=placed)
        typed = {f.name: f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema}
        # Folder names keep no type, so a table of NULL days alone would have none.
        columns = ", ".join(typed[c].format(f"`{c}`") if c == date_col else f"`{c}`" for c in df.columns)
        query = f"SELECT {columns} FROM parquet.`{path}`"
        try:
            return query, self.spark.sql(query)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        query = f"SELECT {', '.join(t.format('NULL') for t in typed.values())} WHERE false"  # no row, and so no file
        return query, self.spark.sql(query)
