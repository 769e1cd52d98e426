"""Hand-worked cases of unusual rates, control charts, shortfall shares, change drivers, file totals and vintages.

All providers and figures are made up for the tests.
"""

import datetime as dt

import pytest

from panelkpi.config import MEASURE_COLUMNS
from panelkpi.operators.contributions import rate_change_drivers, shortfall_by_provider
from panelkpi.operators.quality import file_total_check
from panelkpi.operators.revisions import latest_file_rows, national_vintages, with_received_at
from panelkpi.operators.variation import provider_control_charts, unusual_rates
from panelkpi.plans.load import load
from panelkpi.sources.submissions import Submissions, raw_submissions
from tests.rows import published_header, submission_frames

PANEL = "org_code string, org_name string, date date, att_type1 long, over4hr_type1 long, type1_4hr_pct double"


def month(i):
    return dt.date(2023 + (i + 3) // 12, (i + 3) % 12 + 1, 1)


def panel(spark, rows):
    """Rows (code, month number, attendances, breaches), the rate to one decimal."""
    made = [(c, f"{c} NAME", month(m), a, b, round((a - b) / a * 100, 1) if a and b is not None else None) for c, m, a, b in rows]
    return spark.createDataFrame(made, PANEL)


def test_medians_of_odd_and_even_counts(spark):
    rows = [("ODD", 0, 1000, 100), ("ODD", 1, 1000, 200), ("ODD", 2, 1000, 0)]
    rows += [("EVEN", 0, 1000, 101), ("EVEN", 0, 1000, 101), ("EVEN", 1, 1000, 200), ("EVEN", 2, 1000, 0)]
    rows += [("SAME", 0, 1000, 5), ("SAME", 1, 1000, 5), (None, 0, 1000, 5), ("NONE", 0, 0, None)]
    got = {(r.org_code, r.type1_4hr_pct): r for r in unusual_rates(panel(spark, rows)).collect()}
    assert {k[0] for k in got} == {"ODD", "EVEN", "SAME"}
    assert tuple(got["ODD", 100.0])[5:] == (90.0, 10.0, 10.0, 1.0)
    assert tuple(got["ODD", 90.0])[5:] == (90.0, 0.0, 10.0, 0.0)
    # Rates 80, 89.9, 89.9, 100: median 89.9, distances 9.9, 0, 0, 10.1, their median 4.95.
    assert tuple(got["EVEN", 80.0])[5:] == pytest.approx((89.9, -9.9, 4.95, 2.0), abs=1e-12)
    assert tuple(got["SAME", 99.5])[5:] == (99.5, 0.0, 0.0, None)


def test_control_limits_and_shifts(spark):
    # Seven months at 90 after seven at 80, and one more month exactly at the centre.
    rows = [("A", i, 100, 20 if i < 7 else 10) for i in range(14)] + [("A", 14, 100, 15), ("ONE", 3, 100, 1), ("B", 0, 50, 5), ("B", 0, 50, 15), ("B", 1, 100, 30)]
    got = {(r.org_code, r.date): r for r in provider_control_charts(panel(spark, rows)).collect()}
    a = [got["A", month(i)] for i in range(15)]
    assert {r.centre for r in a} == {85.0}
    reach = 2.66 * (10 + 5) / 14
    assert a[0].lower == pytest.approx(85 - reach) and a[0].upper == pytest.approx(85 + reach)
    assert [r.outside for r in a] == [True] * 14 + [False]
    assert [r.shift for r in a] == [True] * 14 + [False]
    one = got["ONE", month(3)]
    assert (one.centre, one.lower, one.upper, one.outside, one.shift) == (99.0, None, None, False, False)
    assert got["B", month(0)].rate == 80.0 and not got["B", month(0)].shift


def test_six_months_are_no_shift(spark):
    rows = [("A", i, 100, 20 if i < 6 else 10) for i in range(12)]
    assert not any(r.shift for r in provider_control_charts(panel(spark, rows)).collect())


def test_shortfall_shares_end_at_100(spark):
    rows = [("A", 0, 100, 35), ("B", 0, 100, 15), ("C", 0, 100, 0), (None, 0, 100, 15), ("D", 0, None, 3)]
    got = shortfall_by_provider(panel(spark, rows)).orderBy("rank").collect()
    assert [(r["rank"], r.org_code, r.excess_breaches, r.share, r.cumulative_share) for r in got] == [
        (1, "A", 30.0, 60.0, 60.0), (2, "B", 10.0, 20.0, 80.0), (3, None, 10.0, 20.0, 100.0), (4, "C", -5.0, 0.0, 100.0)
    ]
    good = shortfall_by_provider(panel(spark, [("A", 0, 100, 1)])).first()
    assert (good.excess_breaches, good.share, good.cumulative_share) == (-4.0, 0.0, 0.0)
    assert shortfall_by_provider(panel(spark, [])).count() == 0


def test_renaming_changes_only_the_name(spark):
    rows = panel(spark, [("A", 0, 100, 35), ("A", 1, 100, 15)])
    renamed = rows.selectExpr("org_code", "IF(date = DATE '2023-05-01', 'NEW', 'OLD') AS org_name", "date", "att_type1", "over4hr_type1", "type1_4hr_pct")
    assert [tuple(r) for r in shortfall_by_provider(renamed).collect()] == [(1, "A", "NEW", 200, 50, 40.0, 100.0, 100.0)]


def test_change_drivers_add_up(spark):
    rows = [("A", 0, 100, 20), ("A", 12, 300, 30), ("B", 1, 300, 30), ("B", 13, 100, 40), ("GONE", 2, 50, 10), ("NEW", 14, 70, 0)]
    got = {r.org_code: r for r in rate_change_drivers(panel(spark, rows)).collect()}
    before, after = 100 * (1 - 60 / 450), 100 * (1 - 70 / 470)
    assert sum(r.own_effect + r.mix_effect for r in got.values()) == pytest.approx(after - before)
    assert got["A"].own_effect == pytest.approx(10 * (100 / 450 + 300 / 470) / 2)
    assert (got["GONE"].rate_2, got["GONE"].share_2, got["GONE"].own_effect) == (None, 0.0, 0.0)
    assert got["NEW"].mix_effect == pytest.approx(70 / 470 * (100 - (before + after) / 2))
    assert rate_change_drivers(panel(spark, rows[:1])).count() == 0


def _submissions(spark, files):
    """Submission tables of files given as name: (arrival, lines of code, attendances, breaches, month name)."""
    wide = lambda code, a, b, m: [f"X-{m}-2023", code, "r", "n", str(a), "", "", "", "", "", str(b)]
    heads = [(name, at, published_header()) for name, (at, _) in files.items()]
    lines = [(name, wide(*line)) for name, (_, rows) in files.items() for line in rows]
    return Submissions(*submission_frames(spark, heads, lines))


def test_totals_that_are_lost_doubled_or_missing(spark):
    at = dt.datetime(2023, 5, 2)
    subs = _submissions(spark, {
        "good": (at, [("A", 5, 1, "APRIL"), ("", 2, "x", "unknown"), (" total ", 7, 1, "APRIL")]),
        "doubled": (at, [("A", 5, 1, "APRIL"), ("A", 5, 1, "APRIL"), ("TOTAL", 5, 1, "APRIL")]),
        "missing": (at, [("A", "", 1, "APRIL")]),
        "two": (at, [("A", 5, 1, "APRIL"), ("TOTAL", 4, 1, "APRIL"), ("Total", 5, "-", "APRIL")]),
    })
    got = {(r.source_file, r.measure): tuple(r)[2:] for r in file_total_check(raw_submissions(subs), subs.files).collect()}
    assert len(got) == 4 * len(MEASURE_COLUMNS)
    assert got["good", "att_type1"] == (7, 7, 0, True) and got["good", "over4hr_type1"] == (1, 1, 0, True)
    assert got["doubled", "att_type1"] == (5, 10, 5, False)
    assert got["missing", "att_type1"] == (None, 0, None, False)
    assert got["two", "att_type1"] == (5, 5, 0, True) and got["two", "over4hr_type1"] == (1, 1, 0, True)


def _vintages(spark, files):
    from panelkpi.operators.clean import panel_rows, typed_rows

    subs = _submissions(spark, files)
    rows = panel_rows(typed_rows(raw_submissions(subs)))
    return {(str(r.as_of), str(r.date)): (r.type1_att, r.national_4hr_pct, r.revision) for r in national_vintages(rows, subs.files).collect()}


def test_a_later_file_replaces_figures_from_the_next_month_start_on(spark):
    files = {
        "a": (dt.datetime(2023, 5, 31, 23), [("A", 100, 20, "APRIL"), ("B", 100, 20, "APRIL"), ("", 100, 20, "APRIL")]),
        "b": (dt.datetime(2023, 6, 1), [("A", 100, 0, "APRIL"), ("A", 100, 0, "APRIL")]),
        "c": (dt.datetime(2023, 8, 3), [("A", 200, 20, "MAY")]),
    }
    got = _vintages(spark, files)
    first = {k: v for k, v in got.items() if k[0] < "2023-07-01"}
    assert first == {("2023-06-01", "2023-04-01"): (300, 80.0, 0.0)}  # midnight on 1 June is not before 1 June
    assert got["2023-07-01", "2023-04-01"] == got["2023-09-01", "2023-04-01"] == (400, 90.0, 10.0)
    assert got["2023-09-01", "2023-05-01"] == (200, 90.0, 0.0) and ("2023-08-01", "2023-05-01") not in got
    assert len(got) == 5


def test_the_last_vintage_is_the_merged_panel(spark, sf0001):
    ld = load(spark, sf0001)
    last = national_vintages(ld.panel_with_source, ld.subs.files).orderBy("as_of", ascending=False)
    newest = last.first().as_of
    merged = latest_file_rows(with_received_at(ld.panel_with_source, ld.subs.files)).groupBy("date").sum("att_type1", "over4hr_type1")
    want = {r[0]: (r[1], r[2]) for r in merged.collect()}
    assert {r.date: (r.type1_att, r.type1_over4hr) for r in last.where(last.as_of == newest).collect()} == want
