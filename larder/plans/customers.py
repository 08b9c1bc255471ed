"""Customer analytics: cohorts, first-time buyers, RFM scores and attribute history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.config import ensure_checkpoint_dir
from larder.functions import exact_ratio, month_start, normalize_lower, normalize_title, normalize_upper, trim_text
from larder.functions.text import blank_to_default
from larder.operators import latest_per_key
from larder.operators.asof import as_of_join
from larder.operators.neighbours import with_neighbours
from larder.operators.ranking import rank_columns
from larder.plans.gold import identified


def _dated_buyer_lines(lines: DataFrame) -> DataFrame:
    return identified(lines).where(F.col("transaction_date").isNotNull())


def customer_first_purchase_cohorts(lines: DataFrame) -> DataFrame:
    """Monthly retention of each first-purchase cohort.

    Lines are first reduced to one row per customer and active month; the
    cohort is the smallest of a customer's months (a window per customer, whose
    size is bounded by the number of months), so no join back to the lines is
    needed. Every customer is active in their cohort month, which gives the
    cohort size.
    """
    months = _dated_buyer_lines(lines).select(
        "customer_id", month_start("transaction_date").alias("activity_month")
    ).distinct()
    with_cohort = months.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id"))
    )
    cells = with_cohort.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    months_since = (
        (F.year("activity_month") - F.year("cohort_month")) * 12 + F.month("activity_month") - F.month("cohort_month")
    )
    return cells.select(
        "cohort_month",
        "activity_month",
        months_since.cast("int").alias("months_since"),
        size.cast("long").alias("cohort_size"),
        "active_customers",
    ).withColumn(
        "retention_pct",
        exact_ratio("active_customers", "cohort_size", times=100, digits=2, num_scale=0, den_scale=0),
    )


def new_vs_returning_customers_daily(lines: DataFrame) -> DataFrame:
    """Per sale day, identified buyers buying for the first time and those who bought before."""
    days = _dated_buyer_lines(lines).select("customer_id", "transaction_date").distinct()
    first = F.min("transaction_date").over(Window.partitionBy("customer_id"))
    flagged = days.withColumn("_is_new", F.col("transaction_date") == first)
    agg = flagged.groupBy("transaction_date").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if("_is_new").cast("long").alias("new_customers"),
    )
    return agg.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def rfm_quintile_scores(customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) for every buying customer.

    A customer's rank is 1 + the number of buyers strictly worse on a measure,
    and the score is ``1 + floor(5 * (rank - 1) / n)``. Ranks are exact and
    computed without a single-task global window.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    # Materialised once: the buyers feed a bounds pass, a count and three rank joins.
    buyers = (
        customers.where(F.col("lifetime_orders") >= 1)
        .select("customer_id", "days_since_last_purchase", "lifetime_orders", "lifetime_revenue")
        .checkpoint(eager=True)
    )
    ranked = rank_columns(
        buyers,
        {
            "_r": ("days_since_last_purchase", True),
            "_f": ("lifetime_orders", False),
            "_m": ("lifetime_revenue", False),
        },
    )

    ranked = ranked.withColumn("_n", buyers.agg(F.count(F.lit(1))).scalar())

    def score(rank: str) -> "F.Column":
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank) - 1) / F.col("_n"))).cast("int")

    scored = ranked.select(
        "customer_id", score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score")
    )
    return scored.withColumn("rfm_cell", F.concat_ws("", "r_score", "f_score", "m_score"))


HISTORY_ATTRIBUTES = ["email", "address_line1", "city", "country_code", "loyalty_tier"]


def customer_scd2_history(raw_customers: DataFrame) -> DataFrame:
    """Type 2 history of cleaned customer attributes from bronze versions.

    Versions sharing an ingestion time are resolved by the same tie rule as the
    silver view; consecutive versions with equal cleaned values (NULL equal to
    NULL) merge into one validity interval. Previous and next versions are
    found without a window per customer (see :func:`with_neighbours`).
    """
    versions = latest_per_key(
        raw_customers.where(F.col("customer_id").isNotNull()),
        ["customer_id", "_ingested_at"],
        order="_ingested_at",
    )
    cleaned = versions.select(
        "customer_id",
        "_ingested_at",
        normalize_lower("email").alias("email"),
        trim_text("address_line1").alias("address_line1"),
        normalize_title("city").alias("city"),
        normalize_upper("country_code").alias("country_code"),
        normalize_lower(blank_to_default("loyalty_tier", "none")).alias("loyalty_tier"),
    )
    # Neighbouring versions come from range partitions, not one window per
    # customer, so a customer with very many versions is spread over tasks.
    versions_around = with_neighbours(cleaned, "customer_id", "_ingested_at", HISTORY_ATTRIBUTES)
    same_customer = F.coalesce(F.col("_prev_customer_id") == F.col("customer_id"), F.lit(False))
    unchanged = reduce(
        lambda acc, c: acc & F.col(c).eqNullSafe(F.col(f"_prev_{c}")), HISTORY_ATTRIBUTES, same_customer
    )
    starts = versions_around.where(~unchanged).select("customer_id", "_ingested_at", *HISTORY_ATTRIBUTES)
    runs = with_neighbours(starts, "customer_id", "_ingested_at", [])
    next_same = F.col("_next_customer_id") == F.col("customer_id")
    history = runs.select(
        "customer_id",
        F.col("_ingested_at").alias("valid_from"),
        F.when(next_same, F.col("_next__ingested_at")).alias("valid_to"),
        *HISTORY_ATTRIBUTES,
    )
    return history.select(
        "customer_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *HISTORY_ATTRIBUTES,
    )


STATE_AT_SALE = ["valid_from", "city", "country_code", "loyalty_tier"]


def customer_state_at_sale(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Every identified sale line with the customer's attributes as they were when it was sold.

    ``history`` is the type 2 history. A line from before the customer's first version stays, with NULLs.
    """
    sold = identified(lines).select(
        "transaction_id", "product_id", "transaction_timestamp", "store_id", "customer_id", "total_amount"
    )
    return as_of_join(sold, history, "customer_id", "transaction_timestamp", "valid_from", STATE_AT_SALE)
