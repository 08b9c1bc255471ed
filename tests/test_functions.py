"""Edge cases of the column functions and business rules, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from larder.functions import (
    activity_status,
    blank_to_default,
    customer_segment,
    exact_ratio,
    hierarchy_path,
    inventory_status,
    line_profit,
    normalize_lower,
    price_tier,
    stock_flags,
    surrogate_key,
    transaction_tier,
    trim_text,
    utc_hour,
    week_start,
    years_between,
)
from larder.plans.gold import dim_date


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_trim_removes_unicode_white_space(spark):
    rows = [("  a b \t\n",), (" x　",), ("",), (None,), (" ",)]
    assert _values(spark, rows, "s string", trim_text("s")) == ["a b", "x", "", None, ""]


def test_defaults_apply_before_trimming(spark):
    rows = [(None,), ("",), (" ",), (" GOLD ",)]
    out = _values(spark, rows, "s string", normalize_lower(blank_to_default("s", "none")))
    assert out == ["none", "none", "", "gold"]


def test_transaction_tier_bounds_are_strict(spark):
    rows = [(Decimal("100.00"),), (Decimal("100.01"),), (Decimal("500.00"),), (Decimal("500.01"),), (None,)]
    out = _values(spark, rows, "t decimal(18,2)", transaction_tier("t"))
    assert out == ["low", "medium", "medium", "high", "low"]


def test_price_tier_includes_its_lower_bounds(spark):
    rows = [(None,), (Decimal("99.99"),), (Decimal("100.00"),), (Decimal("500.00"),)]
    assert _values(spark, rows, "p decimal(18,2)", price_tier("p")) == ["value", "value", "mid_range", "premium"]


def test_activity_status_thresholds(spark):
    rows = [(-1,), (30,), (31,), (90,), (91,), (365,), (366,), (None,)]
    out = _values(spark, rows, "d long", activity_status("d"))
    assert out == ["active", "active", "at_risk", "at_risk", "lapsed", "lapsed", "dormant", "dormant"]


def test_customer_segments(spark):
    rows = [
        (Decimal("5000"), 1, 30),
        (Decimal("5000"), 1, 31),
        (Decimal("1000"), 1, 60),
        (Decimal("1000"), 3, 61),
        (Decimal("999"), 3, 91),
        (Decimal("0"), 0, 9999),
    ]
    out = _values(spark, rows, "r decimal(38,2), n long, d long", customer_segment("r", "n", "d"))
    assert out == ["vip_active", "vip_at_risk", "loyal", "regular", "occasional", "prospect"]


def test_inventory_status_quirks(spark):
    rows = [(0, 10), (10, 10), (50, 10), (51, 10), (-1, 10), (1, None), (None, 10)]
    df = spark.createDataFrame(rows, "s long, r long").withColumn("r", F.coalesce("r", F.lit(0).cast("long")))
    flags = stock_flags("s", "r")
    df = df.withColumns(flags)
    out = [r[0] for r in df.select(inventory_status("is_stockout", "is_below_reorder_point", "s", "r")).collect()]
    assert out == ["stockout", "low_stock", "healthy", "overstock", "low_stock", "overstock", "healthy"]


def test_category_path_is_null_when_a_level_is_null(spark):
    rows = [("a", "b", "c"), (None, "b", "c")]
    assert _values(spark, rows, "a string, b string, c string", hierarchy_path("a", "b", "c")) == ["a > b > c", None]


def test_years_open_counts_calendar_years(spark):
    rows = [(dt.date(2023, 12, 31),), (None,)]
    assert _values(spark, rows, "d date", years_between(dt.date(2024, 1, 1), "d")) == [1, None]


def test_margin_rounds_once_exactly(spark):
    rows = [(Decimal("12344.96"), Decimal("100000.00")), (Decimal("1.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    out = _values(spark, rows, "n decimal(18,2), d decimal(18,2)", exact_ratio("n", "d", times=100, digits=2))
    assert out == [Decimal("12.34"), None, None]


def test_exact_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        n = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        d = Decimal(rng.choice([1, -1]) * rng.randint(1, 10**7)).scaleb(-2)
        rows.append((n, d))
    # ties: values whose exact percentage ends in 5 at the third decimal
    rows += [(Decimal("1.00"), Decimal("800.00")), (Decimal("-1.00"), Decimal("800.00")), (Decimal("0.00"), Decimal("3.00"))]
    out = _values(spark, rows, "n decimal(18,2), d decimal(18,2)", exact_ratio("n", "d", times=100, digits=2))
    expected = [(n * 100 / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in rows]
    assert out == expected


def test_line_profit_is_null_without_cost(spark):
    rows = [(Decimal("100.00"), Decimal("60.00"), 1), (Decimal("100.00"), None, 1), (Decimal("0.00"), Decimal("5.00"), 1)]
    out = _values(spark, rows, "t decimal(18,2), c decimal(18,2), q long", line_profit("t", "c", "q"))
    assert out == [Decimal("40.00"), None, Decimal("-5.00")]


def test_surrogate_key_is_stable_and_null_propagating(spark):
    rows = [("T1", "P1"), ("T1", None)]
    out = _values(spark, rows, "a string, b string", surrogate_key("a", "b"))
    assert out == [52345666811884731, None]


def test_utc_hour_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _values(spark, [(ts,)], "t timestamp", utc_hour("t")) == [23]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 2922
    assert cal.where("is_weekend").count() == 834
    row = cal.where(F.col("date_day") == dt.date(2021, 1, 1)).first()
    assert row["week_of_year"] == 0
    row = cal.where(F.col("date_day") == dt.date(2023, 1, 1)).first()
    assert (row["week_of_year"], row["day_of_week"], row["day_name"], row["date_key"]) == (1, 1, "Sunday", "20230101")


def test_week_start_is_the_sunday_on_or_before(spark):
    rows = [(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)]
    assert _values(spark, rows, "d date", week_start("d")) == [dt.date(2023, 12, 31), dt.date(2024, 1, 7), dt.date(2024, 1, 7)]
