"""Generic DataFrame -> DataFrame operators; they know column names, not retail."""

from larder.operators.aggregates import (
    distinct_counts,
    first_last,
    group_totals,
    mean_money,
    ratio_of_sums,
    share_of_rows,
)
from larder.operators.cleanse import (
    attach_metrics,
    cast_columns,
    fill_defaults,
    project_contract,
    require_keys,
    stamp_run,
)
from larder.operators.dedupe import latest_per_key
from larder.operators.joins import enrich
from larder.operators.sequences import consecutive_runs, date_spine, fill_calendar, trailing_sum

__all__ = [
    "attach_metrics",
    "cast_columns",
    "distinct_counts",
    "fill_defaults",
    "first_last",
    "group_totals",
    "mean_money",
    "project_contract",
    "ratio_of_sums",
    "require_keys",
    "share_of_rows",
    "stamp_run",
    "consecutive_runs",
    "date_spine",
    "enrich",
    "fill_calendar",
    "latest_per_key",
    "trailing_sum",
]
