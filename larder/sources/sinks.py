"""Writing tables as Parquet files, laid out so that readers can skip what they do not need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Stored tables take about a quarter less room than with Spark's default codec.
COMPRESSION = "zstd"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet; other failures must surface."""
    return error.getCondition() == "PATH_NOT_FOUND"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view that stores nothing; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def by_day(df: DataFrame, date_col: str) -> DataFrame:
    """Bring the rows of a day together; a busy day is split over several tasks, quiet days share one."""
    return df.hint("rebalance", date_col)


def layout(df: DataFrame, order_by: Sequence[str] = (), date_col: str | None = None, placed: bool = False) -> DataFrame:
    """Arrange rows for storage so readers can skip what they do not need.

    Day-partitioned facts are rebalanced by day: one shuffle, after which
    adaptive execution splits a busy day over several tasks and packs quiet
    days together; each file is sorted by (day, order columns), so Parquet
    row-group statistics let key filters skip within a day. Range partitioning
    would give non-overlapping files but costs an extra pass over the input to
    sample its bounds. Tables without days (the dimensions, which are small) are
    range partitioned on the order columns, so files hold disjoint key ranges.
    ``placed`` rows have been through :func:`by_day` already and are only sorted.
    """
    keys = ([date_col] if date_col else []) + list(order_by)
    if not keys:
        return df
    if date_col:
        return (df if placed else by_day(df, date_col)).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    date_col: str | None = None,
    mode: str = "overwrite",
    placed: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, partitioned by ``date_col`` when given."""
    writer = layout(df, order_by, date_col, placed).write.mode(mode).option("compression", COMPRESSION)
    if date_col:
        writer = writer.partitionBy(date_col)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a published table, restoring the column order (partition columns load last)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def publish_partitioned(
    df: DataFrame, path: str, date_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Store a fact by day, rows ordered by ``order_by`` within each day; returns it read back."""
    write_table(df, path, order_by, date_col)
    return read_table(df.sparkSession, path, df.columns)


def publish_clustered(
    df: DataFrame, path: str, cols: Sequence[str], date_col: str | None = None
) -> DataFrame:
    """Store rows with like values of ``cols`` together (by day first when ``date_col`` is given).

    Parquet keeps min/max statistics per file and row group, so readers
    filtering on these columns skip everything outside their range. The files
    of a large day hold ranges that do not overlap. For that Spark samples
    ``df`` first, which computes it once more: pass a stored table if it is costly.
    """
    if not date_col:
        return publish_table(df, path, cols)
    keys = [date_col, *cols]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged.write.mode("overwrite").partitionBy(date_col).parquet(path)
    return read_table(df.sparkSession, path, df.columns)


def publish_table(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table with a query result, rows stored in ``order_by`` order; returns it read back."""
    write_table(df, path, order_by)
    return read_table(df.sparkSession, path, df.columns)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a history table (never overwrites); returns the whole history."""
    df.write.mode("append").parquet(path)
    return read_table(df.sparkSession, path, df.columns)
