"""Declared schemas of the five raw retail feeds and the point-of-sale log.

Feeds are always read with these schemas, never inferred: silver selects named
columns, so these are the contract that shields gold from raw changes.
Money is ``decimal(18,2)``; timestamps are instants read in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LINEAGE = [
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source_system", T.StringType()),
]


def _struct(fields: list[tuple[str, T.DataType]], lineage: bool = True) -> T.StructType:
    out = [T.StructField(name, dtype) for name, dtype in fields]
    return T.StructType(out + (LINEAGE if lineage else []))


SALE_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("transaction_date", T.DateType()),
    ("transaction_timestamp", T.TimestampType()),
    ("store_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.LongType()),
    ("unit_price", MONEY),
    ("discount_amount", MONEY),
    ("tax_amount", MONEY),
    ("total_amount", MONEY),
    ("payment_method", T.StringType()),
    ("channel", T.StringType()),
    ("currency_code", T.StringType()),
]

RAW_TRANSACTIONS = _struct(SALE_LINE_FIELDS)

RAW_CUSTOMERS = _struct(
    [
        ("customer_id", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("date_of_birth", T.DateType()),
        ("gender", T.StringType()),
        ("address_line1", T.StringType()),
        ("city", T.StringType()),
        ("state_province", T.StringType()),
        ("postal_code", T.StringType()),
        ("country_code", T.StringType()),
        ("loyalty_tier", T.StringType()),
        ("signup_date", T.DateType()),
        ("last_activity_date", T.DateType()),
        ("is_active", T.BooleanType()),
        ("marketing_opt_in", T.BooleanType()),
    ]
)

RAW_PRODUCTS = _struct(
    [
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("category_l1", T.StringType()),
        ("category_l2", T.StringType()),
        ("category_l3", T.StringType()),
        ("brand", T.StringType()),
        ("supplier_id", T.StringType()),
        ("unit_cost", MONEY),
        ("list_price", MONEY),
        ("weight_kg", T.DoubleType()),
        ("is_active", T.BooleanType()),
        ("launch_date", T.DateType()),
    ]
)

RAW_STORES = _struct(
    [
        ("store_id", T.StringType()),
        ("store_name", T.StringType()),
        ("store_type", T.StringType()),
        ("address", T.StringType()),
        ("city", T.StringType()),
        ("state_province", T.StringType()),
        ("country_code", T.StringType()),
        ("region", T.StringType()),
        ("timezone", T.StringType()),
        ("square_footage", T.LongType()),
        ("open_date", T.DateType()),
        ("close_date", T.DateType()),
        ("is_active", T.BooleanType()),
        ("manager_name", T.StringType()),
    ]
)

RAW_INVENTORY = _struct(
    [
        ("snapshot_date", T.DateType()),
        ("store_id", T.StringType()),
        ("product_id", T.StringType()),
        ("stock_on_hand", T.LongType()),
        ("stock_on_order", T.LongType()),
        ("reorder_point", T.LongType()),
        ("last_received_date", T.DateType()),
        ("last_sold_date", T.DateType()),
    ]
)

POS_EVENTS = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

CUSTOMER_CHANGES = _struct(
    [
        ("change_offset", T.LongType()),
        ("commit_seq", T.LongType()),
        ("committed_at", T.TimestampType()),
        ("op", T.StringType()),
        ("customer_id", T.StringType()),
        (
            "after",
            _struct(
                [
                    ("email", T.StringType()),
                    ("city", T.StringType()),
                    ("country_code", T.StringType()),
                    ("loyalty_tier", T.StringType()),
                    ("marketing_opt_in", T.BooleanType()),
                ],
                lineage=False,
            ),
        ),
    ],
    lineage=False,
)

FX_RATES = _struct(
    [("rate_date", T.DateType()), ("currency_code", T.StringType()), ("usd_rate", T.DecimalType(18, 8))]
)

# Feed name -> (table name, schema, version key). Stores have no version key:
# every delivered store row is real input.
FEEDS: dict[str, tuple[str, T.StructType, tuple[str, ...] | None]] = {
    "transactions": ("raw_transactions", RAW_TRANSACTIONS, ("transaction_id", "product_id")),
    "customers": ("raw_customers", RAW_CUSTOMERS, ("customer_id",)),
    "products": ("raw_products", RAW_PRODUCTS, ("product_id",)),
    "stores": ("raw_stores", RAW_STORES, None),
    "inventory": ("raw_inventory", RAW_INVENTORY, ("snapshot_date", "store_id", "product_id")),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {table: schema for table, schema, _ in FEEDS.values()}
TABLE_SCHEMAS["pos_events"] = POS_EVENTS
TABLE_SCHEMAS["fx_rates"] = FX_RATES
TABLE_SCHEMAS["raw_inventory_history"] = RAW_INVENTORY
# Opening spans in minutes since midnight, UTC; Sunday is day 1.
TABLE_SCHEMAS["store_opening_hours"] = _struct(
    [("store_id", T.StringType()), *[(name, T.LongType()) for name in ("day_of_week", "opens_minute", "closes_minute")]]
)
