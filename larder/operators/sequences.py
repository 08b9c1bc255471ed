"""Calendar and run-length building blocks over date-keyed rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if reversed.

    Generated by ``spark.range`` so the rows are produced in parallel tasks.
    """
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def fill_calendar(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    fill: dict[str, object],
) -> DataFrame:
    """Add a row for every day between each key's first and last date.

    ``df`` holds at most one row per key and day. Each key's day list is bounded
    by the length of its calendar span, not by its data volume. Missing days get
    the ``fill`` values; other columns are NULL there.
    """
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    days = bounds.select(*keys, F.explode(F.sequence("_first", "_last")).alias(date_col))
    filled = days.join(df, on=keys + [date_col], how="left")
    return filled.fillna(fill) if fill else filled


def trailing_sum(value: str, keys: Sequence[str], date_col: str, days: int) -> "F.Column":
    """Sum of ``value`` over the row's day and the ``days - 1`` days before it, per key."""
    day_number = F.unix_date(F.col(date_col))
    w = Window.partitionBy(*keys).orderBy(day_number).rangeBetween(-(days - 1), 0)
    return F.sum(value).over(w)


def consecutive_runs(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Collapse rows on consecutive calendar days into runs (gaps and islands).

    ``df`` holds at most one row per key and day. Days minus their position in
    the key's ordered days is constant exactly within a run, so one window and
    one aggregation find every run. Returns ``keys``, ``run_start``, ``run_end``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date_col)
    islands = df.select(
        *keys,
        F.col(date_col),
        (F.unix_date(F.col(date_col)) - F.row_number().over(w)).alias("_island"),
    )
    return islands.groupBy(*keys, "_island").agg(
        F.min(date_col).alias("run_start"), F.max(date_col).alias("run_end")
    ).drop("_island")
