"""Aggregate expressions used by the models, as Columns for ``groupBy().agg()``.

Each is a built-in aggregate, so Spark computes it partially before the
shuffle; the exact ratios are finished after aggregation with
:func:`larder.functions.exact_ratio`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import exact_ratio


def group_totals(df: DataFrame, keys: Sequence[str], cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Grouped sums and a row count. NULL keys form a group; an all-NULL sum is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols], F.count(F.lit(1)).alias(count_name))


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct values of each column per group (NULL is not a value)."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def first_last(col: str, first_name: str, last_name: str) -> list[Column]:
    """Earliest and latest value, e.g. first and last purchase dates."""
    return [F.min(col).alias(first_name), F.max(col).alias(last_name)]


def share_of_rows(cond: Column, digits: int = 1) -> Column:
    """Percentage of rows meeting ``cond``; a NULL condition counts only in the denominator."""
    return exact_ratio(F.count_if(cond), F.count(F.lit(1)), times=100, digits=digits, num_scale=0, den_scale=0)


def mean_money(col: str, digits: int = 2, scale: int = 2) -> Column:
    """Exact mean of a money column's non-NULL values, rounded half away from zero."""
    return exact_ratio(F.sum(col), F.count(col), times=1, digits=digits, num_scale=scale, den_scale=0)


def ratio_of_sums(num: str, den: str, times: int = 100, digits: int = 2) -> Column:
    """Exact ``sum(num) / sum(den) * times``, e.g. a revenue-weighted margin."""
    return exact_ratio(F.sum(num), F.sum(den), times=times, digits=digits)
