"""Provider-level scorecards, names, rankings and trends.

Renamed providers: grouping on ``(code, name, region)`` splits a renamed provider in
two (the league-table reports keep that behaviour), while the ranking and the by-code
scorecard group on the code alone and show the latest name.

Names are attached after aggregation, so joins run on one row per provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import CHECK_MIN_ATTENDANCES, FY_CUTOVER, MIN_ATTENDANCES, MIN_MONTHS, NAME_WIDTH, TOP_K
from panelkpi.functions.dates import financial_year, fy_labels
from panelkpi.functions.numbers import round_mean_tenths, tenths
from panelkpi.operators.quality import better_than, provider_and_month_sums
from panelkpi.operators.ranking import global_row_number


def _rate():
    return F.col("type1_4hr_pct")


ELIGIBLE_COLUMNS = ("org_code", "org_name", "parent_org", "date", "att_type1", "over4hr_type1", "type1_4hr_pct")


def eligible_months(panel: DataFrame, min_att: int = MIN_ATTENDANCES, keep_all_columns: bool = False) -> DataFrame:
    """Rows that count in league tables: at least ``min_att`` Type 1 attendances and a known rate."""
    rows = panel.where((F.col("att_type1") >= F.lit(min_att)) & _rate().isNotNull())
    return rows if keep_all_columns else rows.select(*ELIGIBLE_COLUMNS)


def _score_aggs():
    return [
        F.count(F.lit(1)).alias("months_reported"),
        round_mean_tenths(F.sum(tenths(_rate())), F.count(F.lit(1))).alias("avg_4hr_pct"),
        F.min(_rate()).alias("worst_month_pct"),
        F.sum("att_type1").alias("total_type1_att"),
    ]


def provider_scorecard(eligible: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Per ``(code, name, region)``: months, average rate (1 dp), worst rate, Type 1 volume; kept at ``min_months``+."""
    return (
        eligible.groupBy("org_code", "org_name", "parent_org")
        .agg(*_score_aggs())
        .where(F.col("months_reported") >= F.lit(min_months))
        .select("org_code", "org_name", F.col("parent_org").alias("region"), "months_reported", "avg_4hr_pct",
                "worst_month_pct", "total_type1_att")
    )


def bottom_providers(scorecard: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` lowest average rates, ties by code, name, region (nulls first)."""
    keys = [F.asc_nulls_first(c) for c in ("org_code", "org_name", "region")]
    return scorecard.orderBy(F.asc("avg_4hr_pct"), *keys).limit(k)


def top_providers(scorecard: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest average rates, ties by code, name, region (nulls first); no worst month."""
    keys = [F.asc_nulls_first(c) for c in ("org_code", "org_name", "region")]
    return scorecard.orderBy(F.desc("avg_4hr_pct"), *keys).limit(k).drop("worst_month_pct")


def provider_means(panel: DataFrame) -> DataFrame:
    """Per code (null is one group): unrounded mean rate, mean attendances, rated months."""
    return _means(panel).select("org_code", "mean_4hr", "mean_att", "months")


def _means(panel: DataFrame) -> DataFrame:
    """Per code: its latest name, rated rows, exact rate sum, mean rate and mean attendances; codes without a rate left out."""
    rated = _rate().isNotNull()
    sums = {"months": rated.cast("bigint"), "sum_tenths": F.when(rated, tenths(_rate())), "att": F.when(rated, F.col("total_attendances"))}
    means = sums_under_latest_name(panel, sums).where(F.col("months") > 0)
    return means.withColumns({"mean_4hr": F.col("sum_tenths") / F.col("months") / F.lit(10.0), "mean_att": F.col("att") / F.col("months")})


def latest_names(panel: DataFrame) -> DataFrame:
    """Per code, the name on its latest date (the least name if several share it); null names ignored.

    One aggregation with a struct minimum, so a code with very many rows is combined
    map-side instead of being sorted in one task.
    """
    named = panel.where(F.col("org_name").isNotNull())
    pick = named.groupBy("org_code").agg(
        F.min(F.struct((-F.unix_date(F.col("date"))).alias("d"), F.col("org_name").alias("n"))).alias("m")
    )
    return pick.select("org_code", F.col("m.n").alias("org_name"))


def sums_under_latest_name(panel: DataFrame, sums: dict[str, Column], least: dict[str, Column] | None = None) -> DataFrame:
    """Per code (null is one group): its latest name, the sums of ``sums`` and the least values of ``least``, in one pass.

    Rows are first combined by code and name, so a code with very many rows moves little.
    """
    least = least or {}
    by_name = panel.groupBy("org_code", "org_name").agg(F.max("date").alias("_last"), *[F.sum(v).alias(n) for n, v in sums.items()], *[F.min(v).alias(n) for n, v in least.items()])
    latest = F.struct((-F.unix_date("_last")).alias("d"), F.col("org_name").alias("n"))
    merged = by_name.groupBy("org_code").agg(F.min(F.when(F.col("org_name").isNotNull(), latest)).alias("_m"), *[F.sum(n).alias(n) for n in sums], *[F.min(n).alias(n) for n in least])
    return merged.select("org_code", F.col("_m.n").alias("org_name"), *sums, *least)


def _rank_order():
    """Ranking order: exact mean rate descending, then code, the null code last."""
    return [F.desc(F.col("sum_tenths") / F.col("months")), F.asc_nulls_last("org_code")]


def provider_ranking(panel: DataFrame) -> DataFrame:
    """Every provider with a rate, ranked 1..n by exact mean rate (desc), ties by code, null code last."""
    ranked = global_row_number(_means(panel), _rank_order(), "rank")
    return ranked.select("rank", "org_code", "org_name", "mean_4hr", "mean_att", "months")


def ranking_top(panel: DataFrame, k: int = TOP_K, width: int = NAME_WIDTH) -> DataFrame:
    """The first ``k`` of the ranking, names cut to ``width`` characters, mean rate to one decimal.

    Taken as a top-k of the means, so only ``k`` rows are ever ranked.
    """
    top = _means(panel).orderBy(*_rank_order()).limit(k)
    # At most k rows, so one ordered window is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("rank"),
        "org_code",
        F.substring(F.col("org_name"), 1, width).alias("org_name"),
        round_mean_tenths(F.col("sum_tenths"), F.col("months")).alias("mean_4hr"),
    ).orderBy("rank")


def provider_standing(panel: DataFrame, national: DataFrame | None, code: str) -> DataFrame:
    """One provider's rank among all ranked providers, its means and its lead over the national mean.

    Without a stored ``national`` table the monthly rates come from the panel.
    """
    code = code.strip().upper()
    sums, months = provider_and_month_sums(panel)
    sums = sums.where(F.col("months") > 0)
    focus = sums.where(F.col("org_code") == F.lit(code))
    f = focus.select(F.struct("sum_tenths", "months")).scalar()
    counts = sums.agg(
        F.struct(
            (F.count_if(better_than(f.getField("sum_tenths"), f.getField("months"), code)) + 1)
            .cast("int")
            .alias("rank"),
            F.count(F.lit(1)).alias("n_ranked"),
        )
    ).scalar()
    nat_mean = (months if national is None else national).agg(F.avg("national_4hr_pct")).scalar()
    return focus.select(
        "org_code",
        counts.getField("rank").alias("rank"),
        counts.getField("n_ranked").alias("n_ranked"),
        "mean_att",
        (F.col("sum_tenths") / F.col("months") / F.lit(10.0)).alias("mean_4hr"),
        nat_mean.alias("national_mean"),
    ).withColumn("lead", F.col("mean_4hr") - F.col("national_mean"))


def provider_scorecard_by_code(panel: DataFrame, min_att: int = MIN_ATTENDANCES, min_months: int = MIN_MONTHS) -> DataFrame:
    """Scorecard of eligible rows grouped on the code alone, under the latest name, so renamed providers stay whole."""
    counts = (F.col("att_type1") >= F.lit(min_att)) & _rate().isNotNull()
    sums = {"months_reported": F.when(counts, F.lit(1).cast("bigint")), "sum_tenths": F.when(counts, tenths(_rate())), "total_type1_att": F.when(counts, F.col("att_type1"))}
    scored = sums_under_latest_name(panel, sums, {"worst_month_pct": F.when(counts, _rate())})
    average = round_mean_tenths(F.col("sum_tenths"), F.col("months_reported")).alias("avg_4hr_pct")
    kept = scored.where(F.col("months_reported") >= F.lit(min_months))
    return kept.select("org_code", "org_name", "months_reported", average, "worst_month_pct", "total_type1_att")


def provider_financial_year(eligible: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Per code and financial year: eligible months, average rate (1 dp), Type 1 volume."""
    return (
        eligible.withColumn("financial_year", financial_year(F.col("date"), cutover))
        .groupBy("org_code", "financial_year")
        .agg(
            F.count(F.lit(1)).alias("months_reported"),
            round_mean_tenths(F.sum(tenths(_rate())), F.count(F.lit(1))).alias("avg_4hr_pct"),
            F.sum("att_type1").alias("total_type1_att"),
        )
    )


def provider_wait_trends(panel: DataFrame) -> DataFrame:
    """Per code: least-squares slope and intercept of monthly 12-hour waits on month position.

    Rows are first summed per code and month, so each code's window holds at most one
    row per month however many sites share the code.
    """
    monthly = (
        panel.where(F.col("org_code").isNotNull())
        .groupBy("org_code", "date")
        .agg(F.sum("wait_12hr_plus_dta").alias("waits"))
    )
    pos = monthly.withColumn("position", F.row_number().over(Window.partitionBy("org_code").orderBy("date")) - 1)
    y, x = F.col("waits").cast("double"), F.col("position").cast("double")
    fit = pos.groupBy("org_code").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    short = F.col("n_months") < 2
    return fit.select(
        "org_code",
        "n_months",
        F.when(~short, F.col("slope")).alias("slope"),
        F.when(~short, F.col("intercept")).alias("intercept"),
        "first_date",
        "last_date",
    )


def provider_rename_history(panel: DataFrame) -> DataFrame:
    """For codes with several names: each name's first and last month and its row count."""
    coded = panel.where(F.col("org_code").isNotNull())
    per_name = coded.groupBy("org_code", "org_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )
    several = per_name.groupBy("org_code").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("org_code")
    return per_name.join(several, "org_code", "left_semi")


def non_submission_providers(panel: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES) -> DataFrame:
    """Codes with months of no Type 1 breaches against more than ``min_att`` attendances."""
    hit = panel.where(
        F.col("org_code").isNotNull() & (F.col("att_type1") > F.lit(min_att)) & (F.col("over4hr_type1") == 0)
    )
    return hit.groupBy("org_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("att_type1").alias("attendances"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def provider_month_gaps(panel: DataFrame) -> DataFrame:
    """Per code: reporting span, months present and calendar months missing inside the span."""
    months = panel.where(F.col("org_code").isNotNull()).select("org_code", "date").distinct()
    span = months.groupBy("org_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("months_present")
    )
    calendar = (F.months_between("last_date", "first_date").cast("bigint") + 1)
    return span.withColumn("months_missing", (calendar - F.col("months_present")).cast("bigint"))


def provider_year_change(eligible: DataFrame, cutover: dt.date = FY_CUTOVER) -> DataFrame:
    """Per code with eligible months in both years around the cutover: each year's rate and the change.

    Rates are one-decimal means exact on the tenths; the change is taken on the rounded rates.
    """
    before, after = fy_labels(cutover)
    fy = financial_year(F.col("date"), cutover)
    per_code = eligible.groupBy("org_code").agg(
        F.count_if(fy == before).alias("months_before"),
        F.sum(F.when(fy == before, tenths(_rate()))).alias("_s0"),
        F.count_if(fy == after).alias("months_after"),
        F.sum(F.when(fy == after, tenths(_rate()))).alias("_s1"),
    )
    both = per_code.where((F.col("months_before") > 0) & (F.col("months_after") > 0))
    r0 = round_mean_tenths(F.col("_s0"), F.col("months_before"))
    r1 = round_mean_tenths(F.col("_s1"), F.col("months_after"))
    return both.select(
        "org_code",
        F.lit(before).alias("first_year"),
        "months_before",
        r0.alias("first_avg_4hr_pct"),
        F.lit(after).alias("second_year"),
        "months_after",
        r1.alias("second_avg_4hr_pct"),
        ((tenths(r1) - tenths(r0)) / F.lit(10.0)).alias("change"),
    )
