"""Column expressions shared by the operators: trimming, number parsing, rounding, dates."""

from panelkpi.functions.dates import financial_year, month_label, parse_period, short_month_label
from panelkpi.functions.numbers import (
    half_away_ratio,
    parse_whole_number,
    rate_tenths_even,
    tenths,
)
from panelkpi.functions.text import normalise_label, null_if_token, trim_white_space

__all__ = [
    "financial_year",
    "half_away_ratio",
    "month_label",
    "normalise_label",
    "null_if_token",
    "parse_period",
    "parse_whole_number",
    "rate_tenths_even",
    "short_month_label",
    "tenths",
    "trim_white_space",
]
