"""The cleaning rules one at a time, as composable ``DataFrame -> DataFrame`` steps.

``clean.typed_rows`` applies all of them in two projections, which is what the reports
use; these steps apply the same expressions separately, for callers that want to stop
after one rule or insert their own between rules::

    panel = (raw.transform(drop_total_rows).transform(coerce_measures).transform(parse_periods)
             .transform(drop_undated).transform(normalise_labels).transform(row_totals)
             .transform(within_target_rate).transform(fill_missing_waits).transform(drop_impossible_rates))
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.config import ADMISSION_PARTS, ATTENDANCE_PARTS, BREACH_PARTS, LABEL_COLUMNS, MAX_RATE, MEASURE_COLUMNS
from panelkpi.functions.dates import parse_period
from panelkpi.functions.numbers import parse_whole_number, rate_tenths_even
from panelkpi.functions.text import normalise_label
from panelkpi.operators.clean import _sum_as_zero, is_total_row


def trim_headers(df: DataFrame) -> DataFrame:
    """Column names with surrounding white space removed (Python's ``str.strip`` rule)."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_total_rows(raw: DataFrame, code: str = "org_code") -> DataFrame:
    """Drop per-file total lines: the untrimmed, upper-cased code is `TOTAL`; null codes stay."""
    return raw.where(~is_total_row(F.col(code)))


def coerce_measures(df: DataFrame) -> DataFrame:
    """Every measure column to bigint; text that is not a whole number becomes null."""
    return df.withColumns({c: parse_whole_number(F.col(c)) for c in MEASURE_COLUMNS if c in df.columns})


def parse_periods(df: DataFrame) -> DataFrame:
    """Add ``date``, the month a period text names (null when it names none)."""
    return df.withColumn("date", parse_period(F.col("period")))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows whose period names no month."""
    return df.where(F.col("date").isNotNull())


def normalise_labels(df: DataFrame) -> DataFrame:
    """Code, region and name trimmed of all white space and upper-cased; the period is kept."""
    return df.withColumns({c: normalise_label(F.col(c)) for c in LABEL_COLUMNS[1:]})


def row_totals(df: DataFrame) -> DataFrame:
    """Add the three row totals; a null part counts as 0, so a total is never null."""
    return df.withColumns(
        {
            "total_attendances": _sum_as_zero(ATTENDANCE_PARTS),
            "total_over4hr": _sum_as_zero(BREACH_PARTS),
            "total_emerg_adm": _sum_as_zero(ADMISSION_PARTS),
        }
    )


def within_target_rate(df: DataFrame) -> DataFrame:
    """Add ``type1_4hr_pct``, the Type 1 four-hour rate to one decimal, ties to even."""
    return df.withColumn("type1_4hr_pct", rate_tenths_even(F.col("att_type1"), F.col("over4hr_type1")))


def fill_missing_waits(df: DataFrame) -> DataFrame:
    """A null 12-hour wait count becomes 0; nothing else is filled."""
    return df.withColumn("wait_12hr_plus_dta", F.coalesce(F.col("wait_12hr_plus_dta"), F.lit(0).cast("bigint")))


def drop_impossible_rates(df: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Drop rows whose rate exceeds ``max_rate``; null and negative rates stay."""
    return df.where(F.col("type1_4hr_pct").isNull() | (F.col("type1_4hr_pct") <= F.lit(max_rate)))


def gap_to_target(df: DataFrame, col: str, target: float, name: str = "gap_to_target") -> DataFrame:
    """Add the target minus ``col`` in points (negative above target)."""
    return df.withColumn(name, F.lit(float(target)) - F.col(col))
