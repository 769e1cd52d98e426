"""Chart datasets: the tables behind the published charts.

All inputs are national (one row per month), so whole-table windows here are bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import FY_CUTOVER, LONG_WAIT_THRESHOLD, TARGET_PCT
from panelkpi.functions.dates import financial_year


def attendance_series(national: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Attendances per month, in units and millions, with the financial year and its boundary."""
    return national.orderBy("date").select(
        "date",
        "total_attendances",
        (F.col("total_attendances") / F.lit(1e6)).alias("attendances_millions"),
        financial_year(F.col("date"), cutover).alias("financial_year"),
        (F.col("date") == F.lit(cutover)).alias("fy_boundary"),
    )


def target_gap_series(national: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Rate against target per month: the gap, the gap clipped at 0 above target, best and worst flags."""
    rate = F.col("national_4hr_pct")
    t = F.lit(float(target))
    whole = Window.partitionBy()
    ext = national.select(
        "date", "national_4hr_pct", F.max(rate).over(whole).alias("_best"), F.min(rate).over(whole).alias("_worst")
    )
    flagged = ext.select(
        "date",
        "national_4hr_pct",
        F.min(F.when(rate == F.col("_best"), F.col("date"))).over(whole).alias("_best_date"),
        F.min(F.when(rate == F.col("_worst"), F.col("date"))).over(whole).alias("_worst_date"),
    )
    known = rate.isNotNull()
    return flagged.orderBy("date").select(
        "date",
        "national_4hr_pct",
        t.alias("target"),
        F.when(known, t - rate).alias("gap"),
        F.when(known, t - F.least(rate, t)).alias("gap_clipped"),
        F.coalesce(known & (F.col("date") == F.col("_best_date")), F.lit(False)).alias("is_best"),
        F.coalesce(known & (F.col("date") == F.col("_worst_date")), F.lit(False)).alias("is_worst"),
    )


def long_wait_series(trend: DataFrame, threshold: float = LONG_WAIT_THRESHOLD) -> DataFrame:
    """12-hour waits per month, flagged strictly above ``threshold``, with the fitted trend."""
    return trend.orderBy("date").select(
        "date",
        "wait_12hr_plus_dta",
        (F.col("wait_12hr_plus_dta") > F.lit(threshold)).alias("over_threshold"),
        "trend",
    )
