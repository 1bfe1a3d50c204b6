"""Column expressions shared by every layer."""

from marketlens.functions.columns import (
    MONEY,
    blank_to_null,
    flag_to_int,
    mean_of_decimal,
    month_start,
    ratio,
    strict_cast,
    surrogate_key,
    total,
    typed,
    whole_days,
)

__all__ = [
    "MONEY",
    "blank_to_null",
    "flag_to_int",
    "mean_of_decimal",
    "month_start",
    "ratio",
    "strict_cast",
    "surrogate_key",
    "total",
    "typed",
    "whole_days",
]
