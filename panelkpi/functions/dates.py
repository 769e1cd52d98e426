"""Date expressions: period parsing, month labels, financial years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkpi.config import FY_CUTOVER, MONTH_NAMES
from panelkpi.functions.text import trim_white_space


def parse_period(c: Column) -> Column:
    """First day of the month named by a period text such as `EDSUB-APRIL-2023-REVISED`.

    The text is trimmed and split on `-`; token 2 must be a full English month name
    in any case and the first four characters of token 3 a four-digit year.  Any
    other text, or null, gives null.  Prefixes and suffixes do not matter.
    """
    parts = F.split(trim_white_space(c), "-")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.upper(F.get(parts, 1)))
    year_text = F.substring(F.get(parts, 2), 1, 4)
    year = year_text.cast("int")
    ok = (month > 0) & year_text.rlike("^[0-9]{4}$") & (year >= 1)
    return F.when(ok, F.make_date(year, month.cast("int"), F.lit(1)))


def month_label(d: Column) -> Column:
    """`Apr 2023`: three-letter English month, space, four-digit year."""
    return F.date_format(d, "MMM yyyy")


def short_month_label(d: Column) -> Column:
    """`Apr-23`: three-letter English month, hyphen, two-digit year."""
    return F.date_format(d, "MMM-yy")


def fy_labels(cutover: dt.date = FY_CUTOVER) -> tuple[str, str]:
    """Labels of the financial years before and from the cutover, such as `2023-24`, `2024-25`."""
    y = cutover.year
    return f"{y - 1}-{y % 100:02d}", f"{y}-{(y + 1) % 100:02d}"


def financial_year(d: Column, cutover: dt.date = FY_CUTOVER) -> Column:
    """The financial year of a date: the year ending at the cutover before it, the next one from it."""
    before, after = fy_labels(cutover)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(d < F.lit(cutover), before).otherwise(after)
