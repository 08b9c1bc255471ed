"""Store forecasts: accuracy on a month held back, and what may influence them."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from larder.plans import forecast, jobs
from tests.conftest import data_folder

DECEMBER = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))

# Squared errors of the forecast and of the mean of the same weekday in the four weeks before.
ERRORS_SQL = """
WITH lines AS (
    SELECT known, raw.* FROM raw, (VALUES (true), (false)) AS sides(known)
    WHERE NOT known OR _ingested_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY known, transaction_id, product_id ORDER BY _ingested_at DESC) = 1
), daily AS (
    SELECT known, store_id, transaction_date AS day, count(DISTINCT transaction_id) AS n FROM lines
    WHERE total_amount >= 0 AND quantity > 0 GROUP BY ALL
), compared AS (
    SELECT f.expected_baskets AS expected, coalesce(a.n, 0) AS actual,
        (SELECT coalesce(sum(n), 0) / 4 FROM daily d WHERE d.known AND d.store_id = f.store_id
            AND d.day BETWEEN '2024-11-03' AND '2024-11-30' AND dayofweek(d.day) = dayofweek(f.forecast_date)) AS usual
    FROM forecast f LEFT JOIN daily a ON NOT a.known AND a.store_id = f.store_id AND a.day = f.forecast_date
)
SELECT sum((actual - expected) ** 2), sum((actual - usual) ** 2), sum(actual) FROM compared
"""


def test_december_is_forecast_better_than_by_recent_weekdays(spark):
    found = jobs.forecast_store_baskets(spark, data_folder("sf0.1")).toPandas()
    assert not found.duplicated(["store_id", "forecast_date"]).any() and len(found) == 31 * found["store_id"].nunique()
    assert found["expected_baskets"].between(0, 1e6).all()
    db = duckdb.connect()
    db.register("forecast", found)
    db.execute(f"CREATE VIEW raw AS FROM '{data_folder('sf0.1')}/raw_transactions.parquet'")
    own, usual, actual = db.execute(ERRORS_SQL).fetchone()
    assert actual >= 4000 and own <= 0.8 * usual


def sales(spark, days: dict[str, list[dt.date | None]]):
    rows = [(f"{store}-{i}", day, store) for store, all_days in days.items() for i, day in enumerate(all_days)]
    return spark.createDataFrame([*rows, ("x", DECEMBER[0], None)], "transaction_id string, transaction_date date, store_id string")


def test_levels_of_steady_new_closed_and_undated_stores(spark):
    steady = [dt.date(2022, 12, 1) + dt.timedelta(days=i) for i in range(728)]
    days = {"steady": steady, "new": steady[-10:] * 3, "closed": steady[:300], "undated": [None], "late": [DECEMBER[0]]}
    found = forecast.forecast_store_baskets(spark, sales(spark, days), *DECEMBER).toPandas()
    mean = found.groupby("store_id")["expected_baskets"].mean()
    assert len(found) == 5 * 31 and mean["closed"] == mean["undated"] == mean["late"] == 0
    assert mean["new"] == pytest.approx(3 * mean["steady"]) and 0.5 < mean["steady"] < 2


def test_no_history_gives_zero_and_no_lines_give_no_rows(spark):
    undated = forecast.forecast_store_baskets(spark, sales(spark, {"a": [None]}), *DECEMBER)
    assert {r.expected_baskets for r in undated.collect()} == {0.0} and undated.count() == 31
    assert forecast.forecast_store_baskets(spark, sales(spark, {}), *DECEMBER).count() == 0
