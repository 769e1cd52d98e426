"""Regional league tables over eligible provider-months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.config import APPROX_DISTINCT_RSD, FY_CUTOVER
from panelkpi.functions.dates import financial_year
from panelkpi.functions.numbers import millions_2dp, round_mean_tenths, tenths


def _rate():
    return F.col("type1_4hr_pct")


def regional_rows(eligible: DataFrame) -> DataFrame:
    """Eligible rows with a real region: null regions and any containing `TOTAL` (any case) drop out."""
    region = F.col("parent_org")
    return eligible.where(region.isNotNull() & ~F.upper(region).contains("TOTAL"))


def _region_aggs():
    return [
        round_mean_tenths(F.sum(tenths(_rate())), F.count(F.lit(1))).alias("avg_4hr_pct"),
        millions_2dp(F.sum("total_attendances")).alias("total_att_millions"),
        F.count_distinct("org_code").alias("num_trusts"),
    ]


def regional_performance(rows: DataFrame) -> DataFrame:
    """Per region: average rate (1 dp), attendances in millions (2 dp), distinct providers; best first."""
    return (
        rows.groupBy(F.col("parent_org").alias("region"))
        .agg(*_region_aggs())
        .orderBy(F.desc("avg_4hr_pct"), F.asc("region"))
    )


def regional_monthly(rows: DataFrame) -> DataFrame:
    """Per region and month: average rate, attendances in millions, providers reporting."""
    return rows.groupBy(F.col("parent_org").alias("region"), "date").agg(*_region_aggs())


def region_financial_year(rows: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Per region and financial year: average rate, attendances in millions, providers."""
    return rows.groupBy(
        F.col("parent_org").alias("region"), financial_year(F.col("date"), cutover).alias("financial_year")
    ).agg(*_region_aggs())


def approx_providers_per_region(rows: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per region: exact row count and a HyperLogLog estimate of distinct providers."""
    return rows.groupBy(F.col("parent_org").alias("region")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("org_code", rsd).cast("bigint").alias("approx_trusts"),
    )


def regional_long_waits(panel: DataFrame) -> DataFrame:
    """Per real region and month: 12-hour waits, the national total that month, and the region's share.

    All panel rows count (waits do not depend on a Type 1 rate); null regions and any
    containing `TOTAL` drop out of the regional rows but not of the national total.
    """
    national = panel.groupBy("date").agg(F.sum("wait_12hr_plus_dta").alias("national_waits"))
    real = panel.where(F.col("parent_org").isNotNull() & ~F.upper(F.col("parent_org")).contains("TOTAL"))
    regional = real.groupBy(F.col("parent_org").alias("region"), "date").agg(F.sum("wait_12hr_plus_dta").alias("waits"))
    # One row per month on the national side: bounded by the calendar.
    return regional.join(F.broadcast(national), "date", "inner").select(
        "region",
        "date",
        "waits",
        "national_waits",
        (F.try_divide(F.col("waits").cast("double"), F.col("national_waits").cast("double")) * F.lit(100.0)).alias(
            "share_pct"
        ),
    )
