"""The silver models as query text, for views that are stored in a catalog.

A view that outlives its session can only be kept as text. These queries state the same models as the
functions in :mod:`larder.plans.silver`, over the tables of the bronze database; a test compares the two.
"""

from __future__ import annotations

import datetime as dt

from larder.functions.text import UNICODE_WHITESPACE
from larder.schemas import TABLE_SCHEMAS

_SPACES = "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE)


def _latest(table: str, *keys: str) -> str:
    """The latest row of each key: the greatest load time, ties broken by the other columns in schema order.

    A hash leads the sort, as its comparison is quick. That of a sale leaves the sale's lines side by side.
    """
    others = [c for c in TABLE_SCHEMAS[table].fieldNames() if c not in (*keys, "_ingested_at")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_ingested_at", *others])
    group = ", ".join(keys)
    lead = "transaction_id" if "transaction_id" in keys else group
    rank = f"row_number() OVER (PARTITION BY xxhash64({lead}), {group} ORDER BY {order})"
    return f"(SELECT * FROM (SELECT *, {rank} AS version_rank FROM retail_bronze.{table}) WHERE version_rank = 1)"


def _each(pattern: str, *columns: str) -> str:
    """The same cleaning of several columns; {} stands for the trimmed value."""
    return ", ".join(f"{pattern.format(f"btrim({c}, '{_SPACES}')")} AS {c}" for c in columns)


def _trimmed(*columns: str) -> str:
    return _each("{}", *columns)


def _lower(*columns: str) -> str:
    return _each("lower({})", *columns)


def _upper(*columns: str) -> str:
    return _each("upper({})", *columns)


def _title(*columns: str) -> str:
    """Capitals for the first letter and for letters after anything but letters, digits and apostrophes."""
    ahead = r"if(i = 0, length(regexp_extract(w, r'^[^\p{{L}}]*', 0)), 0)"
    word = f"(w, i) -> concat(upper(left(w, 1 + {ahead})), lower(substr(w, 2 + {ahead})))"
    return _each(r"""array_join(transform(split({}, r"(?<=[^\p{{L}}\p{{Nd}}'])"), """ + word + "), '')", *columns)


def _defaulted(default: str, *columns: str) -> str:
    """Lower case after NULL or exactly '' became the default; other blanks become ''."""
    return ", ".join(f"lower(btrim(coalesce(nullif({c}, ''), '{default}'), '{_SPACES}')) AS {c}" for c in columns)


# Price less cost in hundredths of a per cent of the price, in whole numbers, rounded half away from zero.
_MARGIN = """
  SELECT *, try_cast(sign * (twice - twice % (2 * base)) / (2 * base) * 0.01BD AS DECIMAL(10,2)) AS margin_pct FROM (
    SELECT *, CASE WHEN (list_price > 0) = (list_price > unit_cost) THEN 1 ELSE -1 END AS sign,
      nullif(abs(CAST(list_price * 100 AS DECIMAL(20,0))), 0) AS base,
      CAST(2 * 10000 * abs(CAST((list_price - unit_cost) * 100 AS DECIMAL(20,0))) + abs(list_price * 100) AS DECIMAL(30,0)) AS twice
    FROM {source})"""


def queries(as_of: dt.date) -> dict[str, str]:
    """Query text of each silver view, by its name."""
    today = f"DATE'{as_of.isoformat()}'"
    idle = f"CAST(datediff({today}, last_activity_date) AS BIGINT)"
    lines = _latest("raw_transactions", "transaction_id", "product_id")
    products = _MARGIN.format(source=_latest("raw_products", "product_id"))
    found = {
        "stg_transactions": f"""
SELECT transaction_id, transaction_date, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price,
  coalesce(discount_amount, CAST(0 AS DECIMAL(18,2))) AS discount_amount,
  coalesce(tax_amount, CAST(0 AS DECIMAL(18,2))) AS tax_amount, total_amount,
  lower(btrim(coalesce(payment_method, 'unknown'), '{_SPACES}')) AS payment_method,
  {_lower("channel")}, {_upper("currency_code")},
  CASE WHEN total_amount > 500 THEN 'high' WHEN total_amount > 100 THEN 'medium' ELSE 'low' END AS transaction_tier,
  _ingested_at, _source_system
FROM {lines} WHERE transaction_id IS NOT NULL AND total_amount >= 0 AND quantity > 0""",
        "stg_customers": f"""
SELECT customer_id, {_title("first_name", "last_name")}, {_lower("email")}, phone, date_of_birth, {_lower("gender")},
  {_trimmed("address_line1")}, {_title("city")}, {_upper("state_province", "postal_code", "country_code")},
  {_defaulted("none", "loyalty_tier")}, signup_date, last_activity_date, is_active, marketing_opt_in,
  CAST(datediff({today}, signup_date) AS BIGINT) AS days_since_signup, {idle} AS days_since_last_activity,
  CASE WHEN {idle} <= 30 THEN 'active' WHEN {idle} <= 90 THEN 'at_risk' WHEN {idle} <= 365 THEN 'lapsed' ELSE 'dormant' END AS activity_status,
  _ingested_at, _source_system
FROM {_latest("raw_customers", "customer_id")} WHERE customer_id IS NOT NULL""",
        "stg_products": f"""
SELECT product_id, {_trimmed("product_name")}, {_lower("category_l1")}, {_defaulted("uncategorized", "category_l2", "category_l3")},
  {_defaulted("unbranded", "brand")}, supplier_id, unit_cost, list_price, weight_kg, is_active, launch_date, margin_pct,
  CASE WHEN list_price >= 500 THEN 'premium' WHEN list_price >= 100 THEN 'mid_range' ELSE 'value' END AS price_tier,
  _ingested_at, _source_system
FROM ({products}) WHERE product_id IS NOT NULL""",
        "stg_stores": f"""
SELECT store_id, {_trimmed("store_name")}, {_lower("store_type")}, {_trimmed("address")}, {_title("city")},
  {_upper("state_province", "country_code", "region")}, timezone, square_footage, open_date, close_date, is_active,
  {_trimmed("manager_name")}, CAST(year({today}) - year(open_date) AS BIGINT) AS years_open, _ingested_at, _source_system
FROM retail_bronze.raw_stores WHERE store_id IS NOT NULL""",
        "stg_inventory": f"""
SELECT snapshot_date, store_id, product_id, stock_on_hand, coalesce(stock_on_order, 0L) AS stock_on_order,
  coalesce(reorder_point, 0L) AS reorder_point, last_received_date, last_sold_date,
  stock_on_hand <= coalesce(reorder_point, 0L) AS is_below_reorder_point, stock_on_hand = 0 AS is_stockout,
  CAST(datediff(snapshot_date, last_sold_date) AS BIGINT) AS days_since_last_sale, _ingested_at, _source_system
FROM {_latest("raw_inventory", "snapshot_date", "store_id", "product_id")} WHERE store_id IS NOT NULL AND product_id IS NOT NULL""",
    }
    return {f"retail_silver.{name}": text for name, text in found.items()}
