"""Which providers the nation's shortfall and its change from year to year come from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkpi.config import FY_CUTOVER
from panelkpi.operators.joins import computed_once
from panelkpi.operators.providers import sums_under_latest_name
from panelkpi.operators.ranking import running_totals

ALLOWED_SHARE = 20  # the standard allows one breach in so many attendances


def shortfall_by_provider(panel: DataFrame) -> DataFrame:
    """Providers by their breaches beyond the allowed 5%, largest first, with each one's share and the running share.

    Shares are of all excess breaches; providers better than the standard have none.  Sums are
    whole numbers of twentieths, so the running share ends at exactly 100.
    """
    rated = F.col("type1_4hr_pct").isNotNull()
    sums = {"type1_att": F.when(rated, F.col("att_type1")), "type1_over4hr": F.when(rated, F.col("over4hr_type1"))}
    providers = sums_under_latest_name(panel, sums).where("type1_att IS NOT NULL")
    excess = ALLOWED_SHARE * F.col("type1_over4hr") - F.col("type1_att")
    scored = providers.withColumn("excess", excess).withColumn("counted", F.greatest("excess", F.lit(0)))
    ranked = running_totals(scored, [F.desc("excess"), F.asc_nulls_last("org_code")], ["counted"], "rank")
    all_excess = F.col("total_counted")
    return ranked.select(
        F.col("rank").cast("bigint").alias("rank"),
        "org_code",
        "org_name",
        "type1_att",
        "type1_over4hr",
        (F.col("excess") / F.lit(float(ALLOWED_SHARE))).alias("excess_breaches"),
        F.when(all_excess > 0, F.col("counted") / all_excess * 100).otherwise(F.lit(0.0)).alias("share"),
        F.when(all_excess > 0, F.col("running_counted") / all_excess * 100).otherwise(F.lit(0.0)).alias("cumulative_share"),
    )


def _rate(attendances: Column, breaches: Column) -> Column:
    return (attendances - breaches) / attendances * F.lit(100.0)


def rate_change_drivers(panel: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Per provider, how much of the national rate's change after ``cutover`` comes from it.

    ``own_effect`` is what its own rate's change adds, at its mean share of attendances;
    ``mix_effect`` is what its growing or shrinking share adds, by how far its rate lies from the
    nation's.  Together, summed over all providers, they are the change of the national rate.
    No rows if either year has none.
    """
    first = F.col("date") < F.lit(cutover)
    rated = panel.where(F.col("type1_4hr_pct").isNotNull())
    sums = computed_once(rated.groupBy("org_code").agg(
        *[F.sum(F.when(year, F.col(c))).alias(f"{name}_{i}") for i, year in ((1, first), (2, ~first)) for name, c in (("att", "att_type1"), ("over", "over4hr_type1"))]
    ))
    names = ("att_1", "over_1", "att_2", "over_2")
    nation = sums.agg(F.struct(*[F.sum(c).alias(c) for c in names])).scalar()
    att = {i: nation.getField(f"att_{i}") for i in (1, 2)}
    middle = (_rate(att[1], nation.getField("over_1")) + _rate(att[2], nation.getField("over_2"))) / 2
    rated_years = sums.where(att[1].isNotNull() & att[2].isNotNull()).select(
        "org_code",
        *[_rate(F.col(f"att_{i}"), F.col(f"over_{i}")).alias(f"rate_{i}") for i in (1, 2)],
        *[F.coalesce(F.col(f"att_{i}") / att[i], F.lit(0.0)).alias(f"share_{i}") for i in (1, 2)],
    )
    r1, r2, s1, s2 = (F.col(c) for c in ("rate_1", "rate_2", "share_1", "share_2"))
    own_rate = F.coalesce((r1 + r2) / 2, r1, r2)
    return rated_years.select(
        "*",
        F.coalesce((r2 - r1) * (s1 + s2) / 2, F.lit(0.0)).alias("own_effect"),
        ((s2 - s1) * (own_rate - middle)).alias("mix_effect"),
    )
