"""Data-quality checks, gates, headline figures and reconciliation.

Checks only count; the one removal (rates over 100) belongs to the panel.  Each family of
checks is evaluated in a single aggregation pass and then unfolded to one row per check.
A null comparison never counts.  Gates collect only their small verdict rows and raise in
Python, so a failing count can never be optimised away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import (
    CHECK_MIN_ATTENDANCES,
    LOW_RATE,
    MAX_RATE,
    MEASURE_COLUMNS,
    PUBLISHED_HEADERS,
    RECONCILE_TOLERANCE,
    TOTAL_MARKER,
)
from panelkpi.functions.dates import month_label, parse_period
from panelkpi.functions.numbers import parse_whole_number, rate_tenths_even, round_mean_hundredths, tenths
from panelkpi.functions.text import normalise_label
from panelkpi.operators.clean import RATE_OVER_100, TOTAL_ROW, UNDATED, is_total_row
from panelkpi.operators.combine import combine_one_row, explode_structs, share_pct
from panelkpi.operators.joins import bounded_broadcast, computed_once
from panelkpi.sources.submissions import header_layout, trimmed_header


class QualityGateError(RuntimeError):
    """Raised when a published table breaks an invariant."""


class ReconciliationError(AssertionError):
    """Raised when a recomputed headline figure differs from the expected one."""


def _rate():
    return F.col("type1_4hr_pct")


MISSING_COLUMNS = ("total_attendances", "total_over4hr", "type1_4hr_pct", "total_emerg_adm")
NEGATIVE_COLUMNS = ("total_attendances", "total_over4hr", "total_emerg_adm")


def _zero_breach(min_att: int) -> Column:
    return (F.col("att_type1") > F.lit(min_att)) & (F.col("over4hr_type1") == F.lit(0))


def _ingest_check_specs(min_att: int, low: float, high: float) -> list[tuple[str, str, Column]]:
    specs = [("missing", c, F.col(c).isNull()) for c in MISSING_COLUMNS]
    specs += [("negative", c, F.col(c) < F.lit(0)) for c in NEGATIVE_COLUMNS]
    specs += [
        ("breaches_exceed", "over4hr_type1", F.col("over4hr_type1") > F.col("att_type1")),
        ("low_rate", "type1_4hr_pct", (_rate() < F.lit(low)) & (F.col("att_type1") > F.lit(min_att))),
        ("high_rate", "type1_4hr_pct", _rate() > F.lit(high)),
        ("zero_activity", "total_attendances", F.col("total_attendances") == F.lit(0)),
        ("zero_breach", "over4hr_type1", _zero_breach(min_att)),
    ]
    return specs


def check_aggregates(
    min_att: int = CHECK_MIN_ATTENDANCES,
    low: float = LOW_RATE,
    high: float = MAX_RATE,
    where: Column | None = None,
) -> list[Column]:
    """Aggregates ``rows`` and ``c0``.. of the ingest checks, counting only rows where ``where`` holds."""
    specs = _ingest_check_specs(min_att, low, high)
    scope = F.lit(True) if where is None else where
    return [
        F.count_if(scope).alias("rows"),
        *[F.count_if(scope & pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(specs)],
    ]


def unfold_checks(
    counts: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES, low: float = LOW_RATE, high: float = MAX_RATE
) -> DataFrame:
    """One row per check from the one-row counts: ``ordinal, check, column, n, pct``."""
    specs = _ingest_check_specs(min_att, low, high)
    items = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(check).alias("check"),
            F.lit(column).alias("column"),
            F.col(f"c{i}").alias("n"),
            (share_pct(F.col(f"c{i}"), F.col("rows")) if check == "missing" else F.lit(None).cast("double")).alias(
                "pct"
            ),
        )
        for i, (check, column, _) in enumerate(specs)
    ]
    return explode_structs(counts, items)


def check_counts(
    dated: DataFrame,
    min_att: int = CHECK_MIN_ATTENDANCES,
    low: float = LOW_RATE,
    high: float = MAX_RATE,
) -> DataFrame:
    """The ingest checks with their print order: ``ordinal, check, column, n, pct``."""
    return unfold_checks(dated.agg(*check_aggregates(min_att, low, high)), min_att, low, high)


def quality_checks(dated: DataFrame, **thresholds) -> DataFrame:
    """Ingest checks on the derived panel before the over-100 removal: ``check, column, n, pct``."""
    return check_counts(dated, **thresholds).drop("ordinal")


def quality_summary(checks_with_order: DataFrame) -> DataFrame:
    """Numbered findings with a non-zero count, in print order; zero activity is never listed."""
    found = checks_with_order.where((F.col("n") > 0) & (F.col("check") != F.lit("zero_activity")))
    # At most thirteen rows, so one ordered window is cheap.
    return found.select(
        F.row_number().over(Window.orderBy("ordinal")).alias("issue_no"), "check", "column", "n"
    )


def zero_breach_aggregates(min_att: int = CHECK_MIN_ATTENDANCES, where: Column | None = None) -> list[Column]:
    """Aggregates ``n, attendances, months`` of suspected non-submissions among rows where ``where`` holds."""
    hit = _zero_breach(min_att) if where is None else (where & _zero_breach(min_att))
    return [
        F.count_if(hit).alias("n"),
        F.coalesce(F.sum(F.when(hit, F.col("att_type1"))), F.lit(0).cast("bigint")).alias("attendances"),
        F.transform(F.array_sort(F.collect_set(F.when(hit, F.col("date")))), month_label).alias("months"),
    ]


def zero_breach_months(dated: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES) -> DataFrame:
    """Suspected non-submissions: count, their Type 1 volume and their month labels in date order."""
    return dated.agg(*zero_breach_aggregates(min_att))


def renamed_code_groups(panel: DataFrame) -> DataFrame:
    """Codes (a null code is one group) seen under two or more names, a null name counting as one."""
    pairs = panel.select("org_code", "org_name").distinct()
    return pairs.groupBy("org_code").agg(F.count(F.lit(1)).alias("n_names")).where(F.col("n_names") >= 2)


def renamed_providers(panel: DataFrame) -> DataFrame:
    """``org_code, n_names`` for codes with more than one name: the cause of split rankings."""
    return renamed_code_groups(panel)


def distinct_names(panel: DataFrame) -> DataFrame:
    """Distinct ``(org_code, org_name)`` pairs, nulls included as values."""
    return panel.select("org_code", "org_name").distinct()


AUDIT_CHECKS = (
    "missing_type1_pct",
    "negative_values",
    "breaches_exceed_att",
    "pct_above_100",
    "pct_below_50",
    "zero_breach",
    "renamed_orgs",
)
GATED_CHECKS = ("negative_values", "breaches_exceed_att", "pct_above_100")


def audit_checks(panel: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES) -> DataFrame:
    """The audit's seven counts on the stored panel: ``check, n, pct`` (pct only for the first)."""
    preds = [
        _rate().isNull(),
        (F.col("total_attendances") < 0) | (F.col("total_over4hr") < 0),
        F.col("total_over4hr") > F.col("total_attendances"),
        _rate() > F.lit(MAX_RATE),
        _rate() < F.lit(LOW_RATE),
        _zero_breach(min_att),
    ]
    # Counted by code and name first, so that renamed codes come from the same pass.
    named = computed_once(panel.groupBy("org_code", "org_name").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(p).alias(f"c{i}") for i, p in enumerate(preds)]))
    none = F.lit(0).cast("bigint")
    counts = named.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("rows", *(f"c{i}" for i in range(len(preds))))])
    items = [
        F.struct(
            F.lit(name).alias("check"),
            F.col(f"c{i}").alias("n"),
            (share_pct(F.col(f"c{i}"), F.col("rows")) if i == 0 else F.lit(None).cast("double")).alias("pct"),
        )
        for i, name in enumerate(AUDIT_CHECKS[:-1])
    ]
    renamed = renamed_code_groups(named).agg(
        F.lit("renamed_orgs").alias("check"), F.count(F.lit(1)).alias("n"), F.lit(None).cast("double").alias("pct")
    )
    return explode_structs(counts, items).unionByName(renamed)


def quality_gate(audit: DataFrame) -> DataFrame:
    """``check, n, passed`` for the three invariants the published tables must hold."""
    return audit.where(F.col("check").isin(*GATED_CHECKS)).select("check", "n", (F.col("n") == 0).alias("passed"))


def enforce_quality_gate(gate: DataFrame) -> list:
    """Collect the gate rows and raise naming every failed check; return the rows when all pass."""
    rows = gate.collect()
    failed = [r.check for r in rows if not r.passed]
    missing = set(GATED_CHECKS) - {r.check for r in rows}
    if failed or missing:
        detail = ", ".join(f"{r.check}={r.n}" for r in rows if not r.passed)
        if missing:
            detail += f"{'; ' if detail else ''}not evaluated: {', '.join(sorted(missing))}"
        raise QualityGateError(f"quality gate failed: {detail}")
    return rows


def provider_and_month_sums(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rate sums per code (a null code is one group) and the national rate per month, from one pass over the panel.

    Per code: ``rows``, ``months`` (rated rows), the exact sum of rates in tenths and the mean
    attendances of rated rows.  Per month: ``date`` and ``national_4hr_pct``.
    """
    rated = _rate().isNotNull()
    both = computed_once(
        panel.groupingSets([["org_code"], ["date"]], "org_code", "date").agg(
            F.grouping("org_code").alias("_month"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(rated).alias("months"),
            F.sum(F.when(rated, tenths(_rate()))).alias("sum_tenths"),
            F.avg(F.when(rated, F.col("total_attendances"))).alias("mean_att"),
            rate_tenths_even(F.sum("att_type1"), F.coalesce(F.sum("over4hr_type1"), F.lit(0).cast("bigint"))).alias("national_4hr_pct"),
        )
    )
    providers = both.where("_month = 0").select("org_code", "rows", "months", "sum_tenths", "mean_att")
    return providers, both.where("_month = 1").select("date", "national_4hr_pct")


def better_than(focus_sum: Column, focus_n: Column, code: str) -> Column:
    """Providers ranked ahead of one: higher exact mean, or the same mean and a smaller code."""
    mean = F.col("sum_tenths") / F.col("months")
    focus_mean = focus_sum / focus_n
    return (mean > focus_mean) | ((mean == focus_mean) & (F.col("org_code") < F.lit(code)))


def headline_figures(panel: DataFrame, national: DataFrame | None, code: str) -> DataFrame:
    """The six quoted figures as ``metric, value``: rows, providers, nat_4hr, focus_4hr, focus_rank, ranked_orgs.

    Without a stored ``national`` table the monthly rates come from the panel.
    """
    code = code.strip().upper()
    sums, months = provider_and_month_sums(panel)
    national = months if national is None else national
    ranked = sums.where(F.col("months") > 0)
    focus = ranked.where(F.col("org_code") == F.lit(code))
    f = focus.select(F.struct("sum_tenths", "months")).scalar()
    f_sum, f_n = f.getField("sum_tenths"), f.getField("months")
    by_code = sums.agg(
        F.sum("rows").cast("double").alias("rows"),
        F.count("org_code").cast("double").alias("providers"),
        F.count_if(F.col("months") > 0).cast("double").alias("ranked_orgs"),
        F.when(f_n.isNotNull(), F.count_if((F.col("months") > 0) & better_than(f_sum, f_n, code)) + 1)
        .cast("double")
        .alias("focus_rank"),
        F.max(F.when(F.col("org_code") == F.lit(code), round_mean_hundredths(F.col("sum_tenths"), F.col("months"))))
        .alias("focus_4hr"),
    )
    nat = national.agg(
        round_mean_hundredths(F.sum(tenths(F.col("national_4hr_pct"))), F.count("national_4hr_pct")).alias("nat_4hr")
    )
    wide = combine_one_row([by_code, nat])
    order = ("rows", "providers", "nat_4hr", "focus_4hr", "focus_rank", "ranked_orgs")
    return explode_structs(
        wide, [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in order]
    )


def reconcile_figures(expected: DataFrame, actual: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Each expected figure beside the recomputed one, with ``ok`` by relative tolerance.

    A figure is ok when the actual exists and ``|e - a| <= tol * |e|`` (``<= tol`` when e is 0).
    The actual side has one row per headline metric, so it is broadcast.
    """
    e, a = F.col("expected"), F.col("actual")
    bound = F.when(e == 0, F.lit(tol)).otherwise(F.lit(tol) * F.abs(e))
    return (
        expected.select("metric", F.col("expected").cast("double").alias("expected"))
        .join(bounded_broadcast(actual.select("metric", F.col("value").alias("actual"))), "metric", "left")
        .select("metric", "expected", "actual", F.coalesce(a.isNotNull() & (F.abs(e - a) <= bound), F.lit(False)).alias("ok"))
    )


def enforce_reconciliation(reconciled: DataFrame) -> list:
    """Collect the reconciliation rows and raise naming every mismatched metric."""
    rows = reconciled.collect()
    bad = sorted(r.metric for r in rows if not r.ok)
    if bad:
        raise ReconciliationError(f"headline figures do not reconcile: {', '.join(bad)}")
    return rows


def zero_breach_sensitivity(panel: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES) -> DataFrame:
    """National mean monthly rate as published and without suspected non-submissions."""
    keep = ~F.coalesce(_zero_breach(min_att), F.lit(False))
    monthly = panel.groupBy("date").agg(
        F.coalesce(F.sum("att_type1"), F.lit(0).cast("bigint")).alias("a"),
        F.coalesce(F.sum("over4hr_type1"), F.lit(0).cast("bigint")).alias("b"),
        F.coalesce(F.sum(F.when(keep, F.col("att_type1"))), F.lit(0).cast("bigint")).alias("a_kept"),
        F.coalesce(F.sum(F.when(keep, F.col("over4hr_type1"))), F.lit(0).cast("bigint")).alias("b_kept"),
    )
    means = monthly.agg(
        F.avg(rate_tenths_even(F.col("a"), F.col("b"))).alias("as_published"),
        F.avg(rate_tenths_even(F.col("a_kept"), F.col("b_kept"))).alias("excluding"),
    )
    return means.select("as_published", "excluding", (F.col("as_published") - F.col("excluding")).alias("delta"))


def _stage_counts() -> list[Column]:
    """Lines and how many went each way, and the month range of the dated ones."""
    reason = F.col("reason")
    dated = reason.isNull() | (reason == F.lit(RATE_OVER_100))
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason == F.lit(TOTAL_ROW)).alias("total_rows"),
        F.count_if(reason == F.lit(UNDATED)).alias("undated_rows"),
        F.count_if(reason == F.lit(RATE_OVER_100)).alias("over_100_rows"),
        F.count_if(reason.isNull()).alias("panel_rows"),
        F.min(F.when(dated, F.col("date"))).alias("first_month"),
        F.max(F.when(dated, F.col("date"))).alias("last_month"),
    ]


def per_file_stages(rows: DataFrame) -> DataFrame:
    """Per source file: lines and how many went each way, plus the month range of its dated rows."""
    return rows.groupBy("source_file").agg(*_stage_counts())


def load_profile(rows: DataFrame) -> DataFrame:
    """One row: files, rows at each cleaning stage, month range and distinct providers.

    Rows are counted by file and by code in one pass.
    """
    grouped = rows.groupingSets([["source_file"], ["org_code"]], "source_file", "org_code").agg(F.grouping("source_file").alias("by_code"), *_stage_counts())
    of_file = F.col("by_code") == 0
    zero = F.lit(0).cast("bigint")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.when(of_file, F.col(c))), zero)

    dated = (F.col("panel_rows") + F.col("over_100_rows")) > 0
    return grouped.agg(
        F.count_if(of_file).alias("files"),
        total("lines").alias("rows_loaded"),
        (total("lines") - total("total_rows")).alias("rows_after_totals"),
        total("undated_rows").alias("rows_undated"),
        (total("lines") - total("total_rows") - total("undated_rows")).alias("rows_clean"),
        total("over_100_rows").alias("rows_removed"),
        total("panel_rows").alias("rows_final"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.count_if(~of_file & F.col("org_code").isNotNull() & dated).alias("providers"),
    )


def file_load_profile(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivered file (files with no lines included): lines loaded, removed at each stage, kept."""
    stages = per_file_stages(rows)
    zero = F.lit(0).cast("bigint")
    cols = ("lines", "total_rows", "undated_rows", "over_100_rows", "panel_rows")
    return files.select("source_file", "received_at").join(stages, "source_file", "left").select(
        "source_file", "received_at", *[F.coalesce(F.col(c), zero).alias(c) for c in cols]
    )


def after_total_drop(raw: DataFrame) -> DataFrame:
    return raw.where(~is_total_row(F.col("org_code")))


def period_dates(raw: DataFrame) -> DataFrame:
    """Each distinct period text (after the total-row drop), the month it resolves to, and its line count."""
    counts = after_total_drop(raw).groupBy("period").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select("period", parse_period(F.col("period")).alias("date"), "n_lines")


def unparseable_measures(raw: DataFrame) -> DataFrame:
    """Per measure column: non-blank cells that are not whole numbers, and blank (null) cells."""
    kept = after_total_drop(raw)
    aggs = []
    for c in MEASURE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_whole_number(F.col(c)).isNull()).alias(f"bad_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
    counts = kept.agg(*aggs)
    return explode_structs(
        counts,
        [
            F.struct(F.lit(c).alias("column"), F.col(f"bad_{c}").alias("n_bad"), F.col(f"null_{c}").alias("n_null"))
            for c in MEASURE_COLUMNS
        ],
    )


def duplicate_provider_months(panel_with_source: DataFrame) -> DataFrame:
    """Provider-months held more than once: rows, distinct source files and distinct names (null is a name)."""
    coded = panel_with_source.where(F.col("org_code").isNotNull())
    pre = coded.groupBy("org_code", "date", "source_file", "org_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        pre.groupBy("org_code", "date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            (F.count_distinct("org_name") + F.max(F.col("org_name").isNull().cast("int"))).cast("bigint").alias("n_names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Per file: header count, missing and unknown headers, padding and reordering against the published layout."""
    published = F.array(*[F.lit(h) for h in PUBLISHED_HEADERS])
    th = trimmed_header(F.col("header"))
    present_in_file_order = F.filter(th, lambda h: F.array_contains(published, h))
    present_in_published_order = F.filter(published, lambda h: F.array_contains(th, h))
    return files.select(
        "source_file",
        "received_at",
        F.size("header").cast("int").alias("n_headers"),
        F.filter(published, lambda h: ~F.array_contains(th, h)).alias("missing"),
        F.filter(th, lambda h: ~F.array_contains(published, h)).alias("unknown"),
        F.exists(F.zip_with(F.col("header"), th, lambda h, t: h != t), lambda d: d).alias("padded"),
        (present_in_file_order != present_in_published_order).alias("reordered"),
    )


def file_total_check(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's own total line against the sum of its other lines, per measure that its header names.

    ``source_file, measure, published, summed, difference, agrees``.  A total line's code is
    ``TOTAL`` whatever its case and padding.  Of several total lines the greatest figure counts;
    without one, ``published`` and ``difference`` are null and ``agrees`` is false.
    """
    total = F.coalesce(normalise_label(F.col("org_code")) == F.lit(TOTAL_MARKER), F.lit(False))
    numbers = raw.select("source_file", total.alias("_total"), *[parse_whole_number(F.col(m)).alias(m) for m in MEASURE_COLUMNS])
    per_file = numbers.groupBy("source_file").agg(
        *[F.max(F.when(F.col("_total"), F.col(m))).alias(f"published_{m}") for m in MEASURE_COLUMNS],
        *[F.coalesce(F.sum(F.when(~F.col("_total"), F.col(m))), F.lit(0).cast("bigint")).alias(f"summed_{m}") for m in MEASURE_COLUMNS],
    )
    measures = F.array(*[
        F.when(F.col(f"pos_{m}") > 0, F.struct(F.lit(m).alias("measure"), F.col(f"published_{m}").alias("published"), F.col(f"summed_{m}").alias("summed")))
        for m in MEASURE_COLUMNS
    ])
    named = per_file.join(header_layout(files), "source_file").select("source_file", F.explode(F.array_compact(measures)).alias("m")).select("source_file", "m.*")
    difference = F.col("summed") - F.col("published")
    return named.select("*", difference.alias("difference"), F.coalesce(difference == 0, F.lit(False)).alias("agrees"))
