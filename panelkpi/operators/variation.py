"""Telling real change from noise in the providers' monthly rates.

Rates have one decimal and are handled as whole numbers of tenths, so medians, limits and
comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.functions.numbers import rate_tenths_even, tenths

SHIFT_MONTHS = 7  # so many successive months on one side of the centre are a shift
LIMIT_HUNDREDTHS = 266  # limits lie 2.66 mean month-to-month changes from the centre


def _twice_median(counts: DataFrame, key: str, value: str, n: str, name: str) -> DataFrame:
    """Per key, twice the median of ``value`` weighted by ``n``: the sum of both middle values, or the middle one doubled."""
    upto = F.sum(n).over(Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select(key, value, upto.alias("_upto"), F.sum(n).over(Window.partitionBy(key)).alias("_all"))
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col(value)))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_all"), F.col(value)))
    return ranked.groupBy(key).agg((lower + upper).alias(name))


def unusual_rates(panel: DataFrame) -> DataFrame:
    """Every rated row beside its provider's typical rate (median) and spread (median absolute deviation).

    ``score`` is the row's distance from the typical rate in spreads; null where the spread is 0.
    Medians come from the number of rows at each rate, so that a code shared by very many rows
    brings a few thousand counts to its group, not its rows.
    """
    rated = panel.where(F.col("org_code").isNotNull() & F.col("type1_4hr_pct").isNotNull()).select(
        "org_code", "date", "att_type1", "over4hr_type1", "type1_4hr_pct"
    )
    counts = rated.groupBy("org_code", tenths(F.col("type1_4hr_pct")).alias("_rate")).agg(F.count(F.lit(1)).alias("_n"))
    typical = _twice_median(counts, "org_code", "_rate", "_n", "_typical")  # in twentieths
    apart = counts.join(typical, "org_code").select("org_code", "_typical", F.abs(2 * F.col("_rate") - F.col("_typical")).alias("_apart"), "_n")
    known = typical.join(_twice_median(apart, "org_code", "_apart", "_n", "_spread"), "org_code")  # spread in fortieths
    deviation = 2 * tenths(F.col("type1_4hr_pct")) - F.col("_typical")
    return rated.join(known, "org_code").select(
        *rated.columns,
        (F.col("_typical") / F.lit(20.0)).alias("typical_pct"),
        (deviation / F.lit(20.0)).alias("deviation"),
        (F.col("_spread") / F.lit(40.0)).alias("spread"),
        F.when(F.col("_spread") > 0, 2 * F.abs(deviation) / F.col("_spread")).alias("score"),
    )


def provider_control_charts(panel: DataFrame, shift_months: int = SHIFT_MONTHS) -> DataFrame:
    """Control limits of every provider's monthly rate from its own months, with outlying months and shifts.

    The rows of a month are pooled first, so a provider's group holds at most one row a month
    whatever its number of lines.  ``outside`` marks months beyond the limits, ``shift`` all months
    of a run of ``shift_months`` or more on one side of the centre.
    """
    rated = panel.where(F.col("org_code").isNotNull() & F.col("type1_4hr_pct").isNotNull())
    rate = rate_tenths_even(F.sum("att_type1"), F.sum("over4hr_type1"))
    monthly = rated.groupBy("org_code", "date").agg(rate.alias("rate")).withColumn("r", tenths(F.col("rate")))
    own = Window.partitionBy("org_code")
    by_date = own.orderBy("date")
    steps = monthly.withColumn("step", F.abs(F.col("r") - F.lag("r").over(by_date)))
    sums = steps.select("*", F.count(F.lit(1)).over(own).alias("n"), F.sum("r").over(own).alias("total"), F.sum("step").over(own).alias("moved"))
    r, n, total, moved = (F.col(c) for c in ("r", "n", "total", "moved"))
    # |r - total / n| > 2.66 * moved / (n - 1), in whole numbers.
    outside = 100 * F.abs(r * n - total) * (n - 1) > LIMIT_HUNDREDTHS * moved * n
    side = F.signum((r * n - total).cast("double")).cast("int")
    sided = sums.withColumn("side", side).withColumn("turned", F.coalesce(F.col("side") != F.lag("side").over(by_date), F.lit(True)).cast("int"))
    runs = sided.withColumn("run", F.sum("turned").over(by_date))
    length = F.count(F.lit(1)).over(Window.partitionBy("org_code", "run"))
    centre, reach = total / n / F.lit(10.0), moved / (n - 1) * F.lit(LIMIT_HUNDREDTHS / 1000)
    return runs.select(
        "org_code",
        "date",
        "rate",
        centre.alias("centre"),
        F.when(n > 1, centre - reach).alias("lower"),
        F.when(n > 1, centre + reach).alias("upper"),
        ((n > 1) & outside).alias("outside"),
        ((F.col("side") != 0) & (length >= shift_months)).alias("shift"),
    )
