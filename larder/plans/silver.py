"""Silver models: deduplicated, typed, standardised views over bronze.

Each model is a lazy ``DataFrame -> DataFrame`` function; nothing is stored.
Deduplication always comes before validation: when the latest version of a
line is invalid the line disappears, even if an older version was valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_AS_OF
from larder.functions import (
    activity_status,
    blank_to_default,
    days_between,
    normalize_lower,
    normalize_title,
    normalize_upper,
    price_tier,
    product_margin,
    stock_flags,
    transaction_tier,
    trim_text,
    years_between,
)
from larder.operators import latest_per_key, require_keys

LINEAGE = ["_ingested_at", "_source_system"]
TRANSACTION_KEY = ["transaction_id", "product_id"]


def latest_transactions(raw: DataFrame) -> DataFrame:
    """The latest delivered version of every (transaction, product) line, unvalidated."""
    return latest_per_key(raw, TRANSACTION_KEY)


def valid_sale() -> "F.Column":
    """A line is valid with a transaction id, a non-negative total and a positive quantity."""
    return (
        F.col("transaction_id").isNotNull()
        & (F.col("total_amount").cast("decimal(18,2)") >= 0)
        & (F.col("quantity").cast("long") > 0)
    )


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Current valid version of every sale line, typed, cleaned and tiered.

    Latest row per (transaction_id, product_id); lines without a transaction id,
    with a NULL or negative total, or a NULL or non-positive quantity are then
    dropped (zero totals stay). Discount and tax default to 0, payment method to
    'unknown' (only when NULL, so '' stays ''); payment and channel are trimmed
    and lower-cased, currency trimmed and upper-cased.
    """
    latest = latest_transactions(raw).where(valid_sale())
    total = F.col("total_amount").cast("decimal(18,2)")
    return latest.select(
        "transaction_id",
        "transaction_date",
        "transaction_timestamp",
        "store_id",
        "customer_id",
        "product_id",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.coalesce(F.col("discount_amount").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias(
            "discount_amount"
        ),
        F.coalesce(F.col("tax_amount").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("tax_amount"),
        total.alias("total_amount"),
        normalize_lower(F.coalesce(F.col("payment_method"), F.lit("unknown"))).alias("payment_method"),
        normalize_lower("channel").alias("channel"),
        normalize_upper("currency_code").alias("currency_code"),
        transaction_tier(total).alias("transaction_tier"),
        *LINEAGE,
    )


def stg_customers(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current version of every customer, standardised, with tenure and activity status."""
    latest = require_keys(latest_per_key(raw, ["customer_id"]), ["customer_id"])
    since_activity = days_between(as_of, "last_activity_date")
    return latest.select(
        "customer_id",
        normalize_title("first_name").alias("first_name"),
        normalize_title("last_name").alias("last_name"),
        normalize_lower("email").alias("email"),
        "phone",
        "date_of_birth",
        normalize_lower("gender").alias("gender"),
        trim_text("address_line1").alias("address_line1"),
        normalize_title("city").alias("city"),
        normalize_upper("state_province").alias("state_province"),
        normalize_upper("postal_code").alias("postal_code"),
        normalize_upper("country_code").alias("country_code"),
        normalize_lower(blank_to_default("loyalty_tier", "none")).alias("loyalty_tier"),
        "signup_date",
        "last_activity_date",
        "is_active",
        "marketing_opt_in",
        days_between(as_of, "signup_date").alias("days_since_signup"),
        since_activity.alias("days_since_last_activity"),
        activity_status(since_activity).alias("activity_status"),
        *LINEAGE,
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Current version of every product with cleaned categories, margin and price tier."""
    latest = require_keys(latest_per_key(raw, ["product_id"]), ["product_id"])
    return latest.select(
        "product_id",
        trim_text("product_name").alias("product_name"),
        normalize_lower("category_l1").alias("category_l1"),
        normalize_lower(blank_to_default("category_l2", "uncategorized")).alias("category_l2"),
        normalize_lower(blank_to_default("category_l3", "uncategorized")).alias("category_l3"),
        normalize_lower(blank_to_default("brand", "unbranded")).alias("brand"),
        "supplier_id",
        F.col("unit_cost").cast("decimal(18,2)").alias("unit_cost"),
        F.col("list_price").cast("decimal(18,2)").alias("list_price"),
        "weight_kg",
        "is_active",
        "launch_date",
        product_margin("list_price", "unit_cost").alias("margin_pct"),
        price_tier("list_price").alias("price_tier"),
        *LINEAGE,
    )


def _clean_stores(rows: DataFrame, as_of: dt.date) -> DataFrame:
    return rows.select(
        "store_id",
        trim_text("store_name").alias("store_name"),
        normalize_lower("store_type").alias("store_type"),
        trim_text("address").alias("address"),
        normalize_title("city").alias("city"),
        normalize_upper("state_province").alias("state_province"),
        normalize_upper("country_code").alias("country_code"),
        normalize_upper("region").alias("region"),
        "timezone",
        "square_footage",
        "open_date",
        "close_date",
        "is_active",
        trim_text("manager_name").alias("manager_name"),
        years_between(as_of, "open_date").alias("years_open"),
        *LINEAGE,
    )


def stg_stores(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, dedupe: bool = False) -> DataFrame:
    """Every delivered store row with a store id, standardised, with years open.

    Stores carry no version key, so by default a store delivered twice stays
    twice (and multiplies its sales in the fact). ``dedupe=True`` keeps only the
    latest delivery of each store instead.
    """
    rows = latest_per_key(raw, ["store_id"]) if dedupe else raw
    return _clean_stores(require_keys(rows, ["store_id"]), as_of)


def stg_stores_deduplicated(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest delivery of each store only, so reloaded stores stop multiplying sales."""
    return stg_stores(raw, as_of, dedupe=True)


def stg_inventory(raw: DataFrame) -> DataFrame:
    """Current version of each daily stock snapshot per store and product, with flags.

    A NULL snapshot date survives as its own group; rows without store or
    product are dropped after deduplication.
    """
    latest = require_keys(latest_per_key(raw, ["snapshot_date", "store_id", "product_id"]), ["store_id", "product_id"])
    reorder = F.coalesce(F.col("reorder_point").cast("long"), F.lit(0).cast("long"))
    on_hand = F.col("stock_on_hand").cast("long")
    flags = stock_flags(on_hand, reorder)
    return latest.select(
        "snapshot_date",
        "store_id",
        "product_id",
        on_hand.alias("stock_on_hand"),
        F.coalesce(F.col("stock_on_order").cast("long"), F.lit(0).cast("long")).alias("stock_on_order"),
        reorder.alias("reorder_point"),
        "last_received_date",
        "last_sold_date",
        flags["is_below_reorder_point"].alias("is_below_reorder_point"),
        flags["is_stockout"].alias("is_stockout"),
        days_between("snapshot_date", "last_sold_date").alias("days_since_last_sale"),
        *LINEAGE,
    )


def latest_stock_day(raw: DataFrame) -> DataFrame:
    """The deliveries of the latest snapshot date that has a store and a product.

    The date is part of a snapshot's key, so it can be found and filtered on before
    deduplication; only one day is then deduplicated.
    """
    latest = require_keys(raw, ["store_id", "product_id"]).agg(F.max("snapshot_date")).scalar()
    return raw.where(F.col("snapshot_date") == latest)
