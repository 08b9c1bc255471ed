"""Column expressions used by the models: text, money, dates, keys and rules."""

from larder.functions.dates import (
    date_labels,
    day_of_week,
    days_between,
    hours_between,
    is_weekend,
    month_start,
    sunday_week,
    utc_hour,
    week_start,
    years_between,
)
from larder.functions.keys import surrogate_key
from larder.functions.money import exact_ratio, round_money, safe_double_ratio
from larder.functions.rules import (
    activity_status,
    classify,
    customer_segment,
    inventory_status,
    line_profit,
    price_tier,
    product_margin,
    stock_flags,
    transaction_tier,
)
from larder.functions.text import (
    blank_to_default,
    hierarchy_path,
    is_blank,
    normalize_lower,
    normalize_title,
    normalize_upper,
    title_case,
    trim_text,
)

__all__ = [
    "activity_status",
    "blank_to_default",
    "classify",
    "customer_segment",
    "date_labels",
    "day_of_week",
    "days_between",
    "exact_ratio",
    "hierarchy_path",
    "hours_between",
    "inventory_status",
    "is_blank",
    "is_weekend",
    "line_profit",
    "month_start",
    "normalize_lower",
    "normalize_title",
    "normalize_upper",
    "price_tier",
    "product_margin",
    "round_money",
    "safe_double_ratio",
    "stock_flags",
    "sunday_week",
    "surrogate_key",
    "title_case",
    "transaction_tier",
    "trim_text",
    "utc_hour",
    "week_start",
    "years_between",
]
