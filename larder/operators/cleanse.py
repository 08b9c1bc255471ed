"""Projection, key and default handling shared by the models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE = ("_ingested_at", "_source_system")


def project_contract(
    df: DataFrame, columns: Sequence[str | Column] | Mapping[str, str | Column], lineage: bool = True
) -> DataFrame:
    """Select, rename and derive a model's columns, then pass the lineage columns through.

    ``columns`` lists names or aliased Columns, or maps each output name to a
    source column name or expression.
    """
    if isinstance(columns, Mapping):
        exprs = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    else:
        exprs = [F.col(c) if isinstance(c, str) else c for c in columns]
    if lineage:
        exprs += [F.col(c) for c in LINEAGE if c in df.columns]
    return df.select(*exprs)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column; empty strings pass."""
    return df.where(reduce(lambda acc, k: acc & F.col(k).isNotNull(), keys, F.lit(True)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types; under ANSI mode bad input fails the query.

    Fractions headed for an integer type are rounded first (a plain cast would
    truncate 2.5 to 2).
    """
    integral = {"tinyint", "smallint", "int", "integer", "bigint", "long"}
    out = {}
    source_types = dict(df.dtypes)
    for name, sql_type in types.items():
        c = F.col(name)
        src = source_types[name]
        if sql_type.lower() in integral and (src in ("double", "float") or src.startswith("decimal")):
            c = F.round(c, 0)
        out[name] = c.cast(sql_type)
    return df.withColumns(out)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column (0, 9999, 'unknown', ...), keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value).cast(types[name])) for name, value in defaults.items()}
    )


def attach_metrics(
    dim: DataFrame, metrics: DataFrame, key: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Left-join per-key metrics (already aggregated) onto every dimension row.

    Keys present only in ``metrics`` disappear; dimension rows without metrics
    get ``defaults``.
    """
    joined = dim.join(metrics, on=key, how="left")
    return fill_defaults(joined, defaults) if defaults else joined


def stamp_run(df: DataFrame, run_ts: dt.datetime, column: str = "_updated_at") -> DataFrame:
    """Add the run's instant, fixed once per run rather than read per row."""
    return df.withColumn(column, F.lit(run_ts))
