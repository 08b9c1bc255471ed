"""Comparing a Spark result with a DuckDB result: same columns, same multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = (
    "raw_transactions", "raw_customers", "raw_products", "raw_stores", "raw_inventory", "pos_events", "fx_rates", "customer_changes",
    "store_opening_hours", "raw_inventory_history",
)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value, rel: float):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        digits = max(0, int(-math.floor(math.log10(rel))) - int(math.floor(math.log10(abs(value)))) - 1)
        return round(value, digits)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect with timestamps as epoch microseconds, so no time zone is involved."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(r) for r in rows]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def compare(spark_result: tuple[list[str], list[tuple]], duck_result: tuple[list[str], list[tuple]], rel=1e-9,
            skip: tuple[str, ...] = ()) -> list[str]:
    """Differences between the two results; empty when they agree."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    keep = [i for i, c in enumerate(s_cols) if c not in skip]

    def canon(rows):
        return Counter(tuple(_norm(r[i], rel) for i in keep) for r in rows)

    a, b = canon(s_rows), canon(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}; "
            f"only in spark (first 5): {only_s}; only in duckdb (first 5): {only_d}"
        )
    return problems
