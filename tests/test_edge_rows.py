"""Thirteen made-up rows aimed at every cleaning rule and check, with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkpi.config import PANEL_COLUMNS
from panelkpi.operators import national as na
from panelkpi.operators import providers as pr
from panelkpi.operators import quality as qa
from panelkpi.operators.clean import dated_rows, panel_rows, rejected_rows, typed_rows
from tests.rows import raw_frame

APR, MAY = dt.date(2023, 4, 1), dt.date(2023, 5, 1)


def row(period, code, name, att1=None, att2=None, other=None, over1=None):
    return {
        "source_file": "edge.csv", "period": period, "org_code": code, "parent_org": "north", "org_name": name,
        "att_type1": att1, "att_type2": att2, "att_other": other, "over4hr_type1": over1,
    }


EDGE_ROWS = [
    row("X-APRIL-2023", " aaa ", "Old name", "1000", "100", "50", "250"),
    row("X-May-2023-REVISED", "AAA", "New name", "800", "1,234", "-", "350"),
    row("X-APRIL-2023", "BBB", "Walk-in", "0", None, "300", "0"),
    row("X-APRIL-2023", "CCC", "Silent", "501", None, None, "0"),
    row("X-MAY-2023", "CCC", "Silent", "500", None, None, "0"),
    row("X-APRIL-2023", "DDD", "Broken", "600", None, None, "-6"),
    row("X-MAY-2023", "DDD", "Broken", "600", None, None, "660"),
    row("X-APRIL-2023", "EEE", "Empty"),
    row("X-MAY-2023", "EEE", "Empty", "700"),
    row("TOTAL", "Total", "Total", "9999", None, None, "9"),
    row("TOTAL", "TOTAL ", "Total", "9999", None, None, "9"),
    row("X-APR-2023", "FFF", "Short month", "900", None, None, "90"),
    row("X-MAY-2023", None, "No code", "100", None, None, "60"),
]


@pytest.fixture(scope="module")
def edge(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    rows = typed_rows(raw).cache()
    return raw, rows


def test_row_fates(edge):
    raw, rows = edge
    reasons = sorted((r.reason or "kept") for r in rows.collect())
    assert reasons.count("total_row") == 1 and reasons.count("undated") == 2
    assert reasons.count("rate_over_100") == 1 and reasons.count("kept") == 9
    assert rejected_rows(raw).count() == 4


def test_derived_values(edge):
    _, rows = edge
    got = {(r.org_code, r.date): r for r in panel_rows(rows).collect()}
    aaa = got[("AAA", APR)]
    assert (aaa.total_attendances, aaa.type1_4hr_pct) == (1150, 75.0)
    may = got[("AAA", MAY)]
    assert (may.att_type2, may.att_other, may.total_attendances, may.type1_4hr_pct) == (None, None, 800, 56.2)
    assert got[("BBB", APR)].type1_4hr_pct is None
    assert got[("CCC", APR)].type1_4hr_pct == 100.0
    assert got[("DDD", MAY)].type1_4hr_pct == -10.0
    assert (got[("EEE", APR)].total_attendances, got[("EEE", APR)].wait_12hr_plus_dta) == (0, 0)
    assert got[(None, MAY)].type1_4hr_pct == 40.0
    assert ("DDD", APR) not in got


def test_load_profile(edge):
    _, rows = edge
    p = qa.load_profile(rows).first()
    assert (p.files, p.rows_loaded, p.rows_after_totals, p.rows_undated, p.rows_clean) == (1, 13, 12, 2, 10)
    assert (p.rows_removed, p.rows_final, p.providers) == (1, 9, 5)
    assert (p.first_month, p.last_month) == (APR, MAY)


def test_ingest_checks_and_summary(edge):
    _, rows = edge
    dated = dated_rows(rows).select(*PANEL_COLUMNS)
    checks = {(r.check, r.column): r.n for r in qa.quality_checks(dated).collect()}
    assert checks[("missing", "type1_4hr_pct")] == 3
    assert checks[("negative", "total_over4hr")] == 1
    for key in [("breaches_exceed", "over4hr_type1"), ("low_rate", "type1_4hr_pct"), ("high_rate", "type1_4hr_pct"),
                ("zero_activity", "total_attendances"), ("zero_breach", "over4hr_type1")]:
        assert checks[key] == 1, key
    summary = qa.quality_summary(qa.check_counts(dated)).collect()
    assert [r.issue_no for r in summary] == [1, 2, 3, 4, 5, 6]
    assert [r.check for r in summary] == ["missing", "negative", "breaches_exceed", "low_rate", "high_rate", "zero_breach"]
    zb = qa.zero_breach_months(dated).first()
    assert (zb.n, zb.attendances, zb.months) == (1, 501, ["Apr 2023"])


def test_audit_checks_and_gate(edge):
    _, rows = edge
    panel = panel_rows(rows).select(*PANEL_COLUMNS)
    audit = {r.check: r.n for r in qa.audit_checks(panel).collect()}
    assert [audit[c] for c in qa.AUDIT_CHECKS] == [3, 0, 1, 0, 2, 1, 1]
    gate = qa.quality_gate(qa.audit_checks(panel))
    with pytest.raises(qa.QualityGateError, match="breaches_exceed_att"):
        qa.enforce_quality_gate(gate)


def test_national(edge):
    _, rows = edge
    nat = {r.date: r for r in na.national_monthly(panel_rows(rows).select(*PANEL_COLUMNS)).collect()}
    assert (nat[APR].total_attendances, nat[APR].type1_att, nat[APR].type1_over4hr, nat[APR].national_4hr_pct) == (
        1951, 1501, 250, 83.3)
    assert (nat[MAY].total_attendances, nat[MAY].type1_att, nat[MAY].type1_over4hr, nat[MAY].national_4hr_pct) == (
        2700, 2700, 1070, 60.4)


def test_ranking(edge):
    _, rows = edge
    panel = panel_rows(rows).select(*PANEL_COLUMNS)
    ranked = pr.provider_ranking(panel).orderBy("rank").collect()
    assert [(r.rank, r.org_code) for r in ranked] == [(1, "CCC"), (2, "AAA"), (3, None), (4, "DDD")]
    assert ranked[1].org_name == "NEW NAME"
    assert [round(r.mean_4hr, 6) for r in ranked] == [100.0, 65.6, 40.0, -10.0]
    top = pr.ranking_top(panel, k=2).collect()
    assert [(r.rank, r.org_code, r.mean_4hr) for r in top] == [(1, "CCC", 100.0), (2, "AAA", 65.6)]


def test_eligibility_floor_is_inclusive(edge):
    _, rows = edge
    panel = panel_rows(rows).select(*PANEL_COLUMNS)
    eligible = {(r.org_code, r.date) for r in pr.eligible_months(panel).collect()}
    assert ("CCC", MAY) in eligible and ("AAA", MAY) in eligible and (None, MAY) not in eligible
    assert pr.eligible_months(panel).where(F.col("org_code") == "BBB").count() == 0


def test_steps_one_at_a_time_equal_the_fused_panel(spark, edge):
    from panelkpi.operators import steps

    raw, rows = edge
    stepped = (
        raw.transform(steps.drop_total_rows)
        .transform(steps.coerce_measures)
        .transform(steps.parse_periods)
        .transform(steps.drop_undated)
        .transform(steps.normalise_labels)
        .transform(steps.row_totals)
        .transform(steps.within_target_rate)
        .transform(steps.fill_missing_waits)
        .transform(steps.drop_impossible_rates)
        .select(*PANEL_COLUMNS)
    )
    fused = panel_rows(rows).select(*PANEL_COLUMNS)
    assert sorted(map(tuple, stepped.collect()), key=str) == sorted(map(tuple, fused.collect()), key=str)
    padded = spark.createDataFrame([(1,)], "` a ` int")
    assert steps.trim_headers(padded).columns == ["a"]
