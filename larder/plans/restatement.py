"""How late lines, corrections and voids change the months that were already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans.silver import TRANSACTION_KEY, valid_sale

CLOSING_DAY = 3  # of the next month, at 00:00 UTC
_MICROS_PER_DAY = 86_400_000_000


def month_close_restatement(raw: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Each month's lines and revenue as known at its closing, beside what is known today.

    A version of a line holds from its load until the next one's. Of all closings only that of the month
    it is dated in can count it, so one pass over the versions finds the lines of every closing: those
    that held at that moment and were valid sales. A later version may move a line to another month.
    """
    others = [c for c in raw.columns if c not in (*TRANSACTION_KEY, "_ingested_at")]
    order = [F.col(c).asc_nulls_first() for c in ["_ingested_at", *others]]  # the winner of equal times comes last
    versions = Window.partitionBy(*TRANSACTION_KEY).orderBy(*order)
    month = F.trunc("transaction_date", "month")
    closing = F.unix_date(F.date_add(F.add_months(month, 1), closing_day - 1)).cast("long") * _MICROS_PER_DAY
    loaded, replaced = F.unix_micros("_ingested_at"), F.unix_micros("next_load")
    known = (
        raw.where(F.col("transaction_id").isNotNull())
        .withColumns({"next_load": F.lead("_ingested_at").over(versions), "is_last": F.lead(F.lit(1)).over(versions).isNull()})
        .where(valid_sale() & F.col("transaction_date").isNotNull())
        .select(
            *TRANSACTION_KEY,
            month.alias("month"),
            F.when((loaded < closing) & (F.col("is_last") | (replaced >= closing)), F.col("total_amount")).alias("closing"),
            F.when(F.col("is_last"), F.col("total_amount")).alias("current"),
        )
        .where("closing IS NOT NULL OR current IS NOT NULL")
    )
    lines = known.groupBy(*TRANSACTION_KEY, "month").agg(F.max("closing").alias("closing"), F.max("current").alias("current"))
    was, now = F.col("closing").isNotNull(), F.col("current").isNotNull()

    def revenue(column: str) -> "F.Column":
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias(f"{column}_revenue")

    return lines.groupBy("month").agg(
        F.count("closing").alias("closing_lines"),
        F.count("current").alias("current_lines"),
        F.count_if(now & ~was).alias("lines_added"),
        F.count_if(was & ~now).alias("lines_removed"),
        F.count_if(was & now & (F.col("closing") != F.col("current"))).alias("lines_changed"),
        revenue("closing"),
        revenue("current"),
    )
