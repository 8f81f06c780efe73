"""Column expressions shared by the warehouse models."""

from storeledger.functions.numeric import (
    MONEY,
    count_as_decimal,
    double_ratio,
    guarded_ratio,
    money,
    money_sum,
    nullable_ratio,
    rounded_ratio,
    zero_money,
)
from storeledger.functions.text import title_case, trim_spaces

__all__ = [
    "MONEY",
    "count_as_decimal",
    "double_ratio",
    "guarded_ratio",
    "money",
    "money_sum",
    "nullable_ratio",
    "rounded_ratio",
    "title_case",
    "trim_spaces",
    "zero_money",
]
