"""Business rules: tiers, statuses and segments.

Each rule is an ordered ``CASE WHEN`` chain: the first true condition wins and a
NULL condition falls through to the next one. Thresholds are parameters whose
defaults are the warehouse's published values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.money import exact_ratio


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(rules: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """First true rule wins; NULL conditions fall through."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise))


def transaction_tier(total: Column | str, high: int = 500, medium: int = 100) -> Column:
    """Per line: above ``high`` is 'high', above ``medium`` 'medium', else 'low'."""
    t = _col(total)
    return classify([(t > high, "high"), (t > medium, "medium")], "low")


def price_tier(list_price: Column | str, premium: int = 500, mid: int = 100) -> Column:
    """At least ``premium`` is 'premium', at least ``mid`` 'mid_range', else (NULL too) 'value'."""
    p = _col(list_price)
    return classify([(p >= premium, "premium"), (p >= mid, "mid_range")], "value")


def activity_status(days_since_activity: Column | str) -> Column:
    """Up to 30 days 'active' (future dates too), 90 'at_risk', 365 'lapsed', else 'dormant'."""
    d = _col(days_since_activity)
    return classify([(d <= 30, "active"), (d <= 90, "at_risk"), (d <= 365, "lapsed")], "dormant")


def customer_segment(
    revenue: Column | str,
    orders: Column | str,
    recency_days: Column | str,
    vip_revenue: int = 5000,
    loyal_revenue: int = 1000,
    regular_orders: int = 3,
) -> Column:
    """Fixed-threshold recency, frequency and value segment."""
    rev, n, days = _col(revenue), _col(orders), _col(recency_days)
    return classify(
        [
            ((rev >= vip_revenue) & (days <= 30), "vip_active"),
            (rev >= vip_revenue, "vip_at_risk"),
            ((rev >= loyal_revenue) & (days <= 60), "loyal"),
            ((n >= regular_orders) & (days <= 90), "regular"),
            (n >= 1, "occasional"),
        ],
        "prospect",
    )


def stock_flags(on_hand: Column | str, reorder_point: Column | str) -> dict[str, Column]:
    """Below-reorder and stockout flags; both NULL when stock is unknown."""
    s, r = _col(on_hand), _col(reorder_point)
    return {"is_below_reorder_point": s <= r, "is_stockout": s == 0}


def inventory_status(
    is_stockout: Column | str,
    is_below_reorder: Column | str,
    on_hand: Column | str,
    reorder_point: Column | str,
    overstock_factor: int = 5,
) -> Column:
    """'stockout', 'low_stock', 'overstock' above ``factor`` times the reorder point, else 'healthy'."""
    return classify(
        [
            (_col(is_stockout), "stockout"),
            (_col(is_below_reorder), "low_stock"),
            (_col(on_hand) > F.lit(overstock_factor) * _col(reorder_point), "overstock"),
        ],
        "healthy",
    )


def product_margin(list_price: Column | str, unit_cost: Column | str) -> Column:
    """Price less cost as a percentage of price, 2 decimals; NULL for a zero or unknown price."""
    return exact_ratio(_col(list_price) - _col(unit_cost), list_price, times=100, digits=2)


def line_profit(total: Column | str, unit_cost: Column | str, quantity: Column | str) -> Column:
    """Total less cost times quantity, exact; NULL when the cost is unknown."""
    cost = _col(unit_cost) * _col(quantity).cast("decimal(20,0)")
    return (_col(total) - cost).cast("decimal(38,2)")
