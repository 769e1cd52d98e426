"""Numeric expressions: lenient parsing and exact rounding.

Rates are stored in tenths of a percent.  Means of rates and money-like sums are
rounded from exact integer sums, so a tie is decided the same way on every engine
and at every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkpi.functions.text import trim_white_space

# A whole number, optionally signed, optionally with a zero fraction such as `12.0`.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"


def parse_whole_number(c: Column) -> Column:
    """Bigint from text such as `12`, ` 12 `, `+12` or `12.0`; null for anything else.

    `1,234`, `-`, `12.5`, `NaN` and out-of-range values give null.  Most cells are plain digits;
    those are cast at once, only the others are trimmed and matched.
    """
    plain = c.try_cast("bigint")
    t = trim_white_space(c)
    lenient = F.when(t.rlike(WHOLE_NUMBER), F.substring_index(t, ".", 1).try_cast("bigint"))
    return F.when(plain.cast("string") == c, plain).otherwise(lenient)


def rate_tenths_even(attendances: Column, breaches: Column) -> Column:
    """Share of attendances within four hours, in percent to one decimal, ties to even.

    Computed as ``(a - b) / a * 100``, scaled by 10, rounded half to even and unscaled.
    Null unless attendances are positive and breaches are known.
    """
    a = attendances.cast("double")
    pct = (a - breaches.cast("double")) / a * F.lit(100.0)
    return F.when((attendances > 0) & breaches.isNotNull(), F.rint(pct * F.lit(10.0)) / F.lit(10.0))


def tenths(rate: Column) -> Column:
    """A one-decimal rate as an exact integer number of tenths."""
    return F.rint(rate * F.lit(10.0)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Integral division of two non-negative integers."""
    return F.call_function("div", a, b)


def half_away_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to a whole number, half away from zero, exactly.

    Both are integers and ``den > 0``; null when ``den`` is 0 or either is null.
    """
    mag = int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def round_mean_tenths(sum_tenths: Column, n: Column) -> Column:
    """Mean of one-decimal rates, to one decimal, half away from zero, from their exact sum."""
    return half_away_ratio(sum_tenths, n) / F.lit(10.0)


def round_mean_hundredths(sum_tenths: Column, n: Column) -> Column:
    """Mean of one-decimal rates, to two decimals, half away from zero, from their exact sum."""
    return half_away_ratio(sum_tenths * 10, n) / F.lit(100.0)


def millions_2dp(total: Column) -> Column:
    """A count in millions to two decimals, half away from zero, exactly."""
    return half_away_ratio(total, F.lit(10_000)) / F.lit(100.0)
