"""Column expressions shared by the operators."""

from strata.functions.columns import (
    arrival_order, as_money, is_missing, is_present, month_of, money_to_double,
    normalized, pct_half_up, repaired, utc_date,
)

__all__ = [
    "arrival_order", "as_money", "is_missing", "is_present", "month_of",
    "money_to_double", "normalized", "pct_half_up", "repaired", "utc_date",
]
