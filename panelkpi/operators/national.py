"""National roll-ups of the panel and the reports built on them.

The national table has one row per month, so after the panel's partial aggregation
every later step works on at most a few thousand rows, whatever the data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import APPROX_DISTINCT_RSD, CHECK_MIN_ATTENDANCES, FY_CUTOVER, NATIONAL_COLUMNS, TARGET_PCT
from panelkpi.functions.dates import financial_year, month_label, short_month_label
from panelkpi.functions.numbers import half_away_ratio, millions_2dp, rate_tenths_even, round_mean_tenths, tenths


def _zero():
    return F.lit(0).cast("bigint")


def _sum0(c: str):
    return F.coalesce(F.sum(c), _zero())


def national_monthly(panel: DataFrame) -> DataFrame:
    """One row per month: summed activity and the pooled Type 1 rate (ties to even).

    Every panel row counts, repeats and unrated rows included; null measures are skipped
    and an all-null sum is 0.
    """
    sums = panel.groupBy("date").agg(
        _sum0("total_attendances").alias("total_attendances"),
        _sum0("total_over4hr").alias("total_over4hr"),
        _sum0("total_emerg_adm").alias("total_emerg_adm"),
        _sum0("wait_12hr_plus_dta").alias("wait_12hr_plus_dta"),
        _sum0("att_type1").alias("type1_att"),
        _sum0("over4hr_type1").alias("type1_over4hr"),
    )
    return sums.withColumn(
        "national_4hr_pct", rate_tenths_even(F.col("type1_att"), F.col("type1_over4hr"))
    ).select(*NATIONAL_COLUMNS)


def national_headlines(national: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Months, mean monthly attendances, unweighted mean of monthly rates, gap to target (unrounded)."""
    return national.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("total_attendances").alias("mean_attendances"),
        F.avg("national_4hr_pct").alias("mean_4hr_pct"),
    ).withColumn("gap_to_target", F.lit(float(target)) - F.col("mean_4hr_pct"))


def _fy(national: DataFrame, cutover: dt.date) -> DataFrame:
    return national.withColumn("financial_year", financial_year(F.col("date"), cutover))


def year_on_year(national: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Per financial year: average monthly attendances, average rate, 12-hour waits, admissions."""
    rate = F.col("national_4hr_pct")
    return (
        _fy(national, cutover)
        .groupBy("financial_year")
        .agg(
            half_away_ratio(F.sum("total_attendances"), F.count(F.lit(1))).alias("avg_monthly_att"),
            round_mean_tenths(F.sum(tenths(rate)), F.count(rate)).alias("avg_4hr_pct"),
            F.sum("wait_12hr_plus_dta").alias("total_12hr_waits"),
            F.sum("total_emerg_adm").alias("total_emerg_adm"),
        )
        .orderBy("financial_year")
    )


def year_on_year_totals(national: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Per financial year: mean monthly rate, total attendances, total 12-hour waits."""
    rate = F.col("national_4hr_pct")
    return (
        _fy(national, cutover)
        .groupBy("financial_year")
        .agg(
            round_mean_tenths(F.sum(tenths(rate)), F.count(rate)).alias("mean_4hr"),
            F.sum("total_attendances").alias("total_att"),
            F.sum("wait_12hr_plus_dta").alias("total_12hr"),
        )
        .orderBy("financial_year")
    )


def best_worst_month(national: DataFrame) -> DataFrame:
    """Highest and lowest national rate and the earliest month holding each."""
    rate = F.col("national_4hr_pct")
    rated = national.where(rate.isNotNull())
    ext = rated.agg(
        F.min(F.struct((-rate).alias("k"), F.col("date").alias("d"))).alias("best"),
        F.min(F.struct(rate.alias("k"), F.col("date").alias("d"))).alias("worst"),
    )
    return ext.select(
        F.col("best.d").alias("best_date"),
        (-F.col("best.k")).alias("best_pct"),
        F.col("worst.d").alias("worst_date"),
        F.col("worst.k").alias("worst_pct"),
    )


def first_and_peak(national: DataFrame, col: str = "wait_12hr_plus_dta") -> DataFrame:
    """First month and its value; the peak value and the earliest month holding it."""
    v = F.col(col)
    ext = national.agg(
        F.min(F.struct(F.col("date").alias("d"), v.alias("v"))).alias("first"),
        F.min(F.struct((-v).alias("k"), F.col("date").alias("d"))).alias("peak"),
    )
    return ext.select(
        F.col("first.d").alias("first_date"),
        F.col("first.v").alias("first_value"),
        F.col("peak.d").alias("peak_date"),
        (-F.col("peak.k")).alias("peak_value"),
    )


def month_positions(national: DataFrame, start: int = 0) -> DataFrame:
    """Adds ``position``: the month's rank in date order, from ``start``.

    The national table has one row per month, so a single ordered window is bounded.
    """
    return national.withColumn("position", (F.row_number().over(Window.orderBy("date")) - 1 + start).cast("int"))


def linear_trend(national: DataFrame, col: str = "wait_12hr_plus_dta") -> DataFrame:
    """Least-squares line of ``col`` on month position: ``date, position, col, slope, intercept, trend``.

    Null slope, intercept and trend with fewer than two months.
    """
    ordered = month_positions(national)
    whole = Window.partitionBy()
    y, x = F.col(col).cast("double"), F.col("position").cast("double")
    n = F.count(F.lit(1)).over(whole)
    fitted = ordered.select(
        "date",
        "position",
        col,
        F.when(n >= 2, F.regr_slope(y, x).over(whole)).alias("slope"),
        F.when(n >= 2, F.regr_intercept(y, x).over(whole)).alias("intercept"),
    )
    return fitted.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("position"))


def national_trend_report(national: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Month label, attendances in millions (2 dp), rate, gap from target (1 dp), 12-hour waits."""
    rate = F.col("national_4hr_pct")
    gap_tenths = F.lit(int(round(target * 10))) - tenths(rate)
    return national.orderBy("date").select(
        month_label(F.col("date")).alias("month"),
        millions_2dp(F.col("total_attendances")).alias("attendances_millions"),
        rate.alias("pct_within_4hr"),
        (gap_tenths / F.lit(10.0)).alias("gap_from_target"),
        F.col("wait_12hr_plus_dta").alias("twelve_hr_waits"),
    )


def labelled_months(national: DataFrame) -> DataFrame:
    """National columns with ``date`` shown as `Apr 2023`, then a 1-based ``sort_order``."""
    pos = month_positions(national, start=1)
    return pos.orderBy("position").select(
        month_label(F.col("date")).alias("date"), *NATIONAL_COLUMNS[1:], F.col("position").alias("sort_order")
    )


def bi_feed(national: DataFrame) -> DataFrame:
    """``sort_order, month_label`` (`Apr-23`) and four headline measures."""
    pos = month_positions(national, start=1)
    return pos.orderBy("position").select(
        F.col("position").alias("sort_order"),
        short_month_label(F.col("date")).alias("month_label"),
        "total_attendances",
        "national_4hr_pct",
        "wait_12hr_plus_dta",
        "total_emerg_adm",
    )


def monthly_coverage(panel: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES) -> DataFrame:
    """Per month: rows, providers, providers with a rate, and rows that look like non-submissions."""
    per_code = panel.groupBy("date", "org_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("type1_4hr_pct").isNotNull()).alias("rated"),
        F.count_if((F.col("att_type1") > F.lit(min_att)) & (F.col("over4hr_type1") == 0)).alias("zero_breach_rows"),
    )
    coded = F.col("org_code").isNotNull()
    return per_code.groupBy("date").agg(
        F.sum("rows").alias("rows"),
        F.count_if(coded).alias("providers"),
        F.count_if(coded & F.col("rated")).alias("rated_providers"),
        F.sum("zero_breach_rows").alias("zero_breach_rows"),
    )


def approx_providers_per_month(panel: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per month: exact row count and a HyperLogLog estimate of distinct non-null codes."""
    return panel.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("org_code", rsd).cast("bigint").alias("approx_providers"),
    )


def national_rolling_rate(national: DataFrame, months: int = 12) -> DataFrame:
    """Per month: the pooled Type 1 rate over the latest ``months`` calendar months up to it.

    The window is calendar months (a missing month leaves a gap, it does not stretch the
    window); ``months_in_window`` says how many months fed it.  One row per month, so the
    ordered window over the whole table is bounded.
    """
    month_index = F.year("date") * 12 + F.month("date")
    window = Window.orderBy(month_index).rangeBetween(-(months - 1), 0)
    a = F.sum("type1_att").over(window)
    b = F.sum("type1_over4hr").over(window)
    return national.select(
        "date",
        F.count(F.lit(1)).over(window).alias("months_in_window"),
        a.alias("window_type1_att"),
        b.alias("window_type1_over4hr"),
        rate_tenths_even(a, b).alias("rolling_4hr_pct"),
    ).orderBy("date")
