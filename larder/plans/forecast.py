"""Forecasting each store's daily baskets, to plan staff and stock ahead of a season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import day_of_week
from larder.operators import date_spine

HISTORY_DAYS = 728  # whole weeks over two years, so that weekdays and seasons are weighed alike
LEVEL_DAYS = 182  # recent days that tell how busy a store is
SETTLING_DAYS = 3  # sales of the last days before the forecast have not all been loaded
SEASON_REACH = 3  # days on either side of the same date a year earlier


def daily_baskets(lines: DataFrame) -> DataFrame:
    """Distinct transactions of each store and day; a store's undated lines make a row without a date."""
    named = lines.where(F.col("store_id").isNotNull())
    return named.groupBy("store_id", "transaction_date").agg(F.count_distinct("transaction_id").alias("baskets"))


def day_factors(chain: DataFrame, horizon: DataFrame) -> DataFrame:
    """How busy each day of ``horizon`` (forecast_date) is, as a multiple of the chain's average day.

    ``chain`` holds every day of the history with all stores' ``baskets``. A day's factor is that of its
    weekday times that of its season: what the days around the same date a year earlier sold, against what
    their weekdays alone would let expect. Without such days the season counts as average.
    """
    average = chain.agg(F.avg("baskets")).scalar()
    weekdays = chain.groupBy(day_of_week("date_day").alias("weekday")).agg((F.avg("baskets") / average).alias("weekday_factor"))
    usual = chain.withColumn("weekday", day_of_week("date_day")).join(weekdays, "weekday").drop("weekday")
    last_year = F.add_months("forecast_date", -12)
    around = F.sequence(F.date_sub(last_year, SEASON_REACH), F.date_add(last_year, SEASON_REACH))
    seasons = (
        horizon.withColumn("date_day", F.explode(around))
        .join(usual, "date_day")
        .groupBy("forecast_date")
        .agg(F.try_divide(F.sum("baskets"), F.sum("weekday_factor") * average).alias("season_factor"))
    )
    dated = horizon.withColumn("weekday", day_of_week("forecast_date")).join(weekdays, "weekday", "left")
    factor = F.coalesce("weekday_factor", F.lit(1.0)) * F.coalesce("season_factor", F.lit(1.0))
    return dated.join(seasons, "forecast_date", "left").select("forecast_date", factor.alias("factor"))


def forecast_store_baskets(spark: SparkSession, lines: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Expected baskets of every store in ``lines`` for each day from ``first_day`` to ``last_day``.

    A store's level is its average day within the last LEVEL_DAYS, counted from its first sale if that is
    later; a store without sales in that time is expected to sell nothing. Weekdays and seasons are learned
    from all stores together, as one store alone sells too little to tell them from chance. The forecast
    may reach at most a year ahead.
    """
    known = daily_baskets(lines).checkpoint()  # small beside the lines, and read four times below
    end = first_day - dt.timedelta(days=SETTLING_DAYS)
    history = known.where(F.col("transaction_date").between(end - dt.timedelta(days=HISTORY_DAYS), end - dt.timedelta(days=1)))

    totals = history.groupBy(F.col("transaction_date").alias("date_day")).agg(F.sum("baskets").alias("baskets"))
    opened = totals.agg(F.min("date_day")).scalar()
    days = date_spine(spark, end - dt.timedelta(days=HISTORY_DAYS), end - dt.timedelta(days=1)).where(F.col("date_day") >= opened)
    chain = days.join(totals, "date_day", "left").na.fill(0, ["baskets"])
    factors = day_factors(chain, date_spine(spark, first_day, last_day, "forecast_date"))

    recent = F.lit(end - dt.timedelta(days=LEVEL_DAYS))
    sold = F.sum(F.when(F.col("transaction_date") >= recent, F.col("baskets")))
    level = sold / F.date_diff(F.lit(end), F.greatest(F.min("transaction_date"), recent))
    levels = history.groupBy("store_id").agg(level.alias("level"))
    stores = known.select("store_id").distinct().join(levels, "store_id", "left")
    expected = F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0))
    # Every store has the same days, so each row is meant to meet all of the few factors.
    by_day = F.array_sort(F.collect_list(F.struct("forecast_date", "factor")))
    calendar = factors.agg(by_day).scalar()
    return stores.select("store_id", "level", F.inline(calendar)).select("store_id", "forecast_date", expected.alias("expected_baskets"))
