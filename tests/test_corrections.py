"""Corrected rows and changes between two panels, on made-up providers."""

import datetime as dt

from pyspark.sql import functions as F

from panelkpi.config import PANEL_COLUMNS
from panelkpi.operators.clean import panel_rows, typed_rows
from panelkpi.operators.corrections import corrected_national, corrected_panel, judged_rows, panel_changes
from tests.rows import raw_frame


def panel(spark, rows):
    """Panel rows of (file, code, name, attendances, breaches, revised)."""
    made = [
        {"source_file": f, "period": "X-APRIL-2023" + ("-REVISED" if revised else ""), "org_code": code, "org_name": name, "att_type1": a, "over4hr_type1": b}
        for f, code, name, a, b, revised in rows
    ]
    typed = panel_rows(typed_rows(raw_frame(spark, made)))
    return typed.select("source_file", *PANEL_COLUMNS).withColumn("received_at", F.lit(dt.datetime(2023, 5, 1)) + F.expr("make_dt_interval(ascii(source_file))"))


def test_revisions_copies_and_non_submissions(spark):
    rows = panel(spark, [
        ("a", "A", "ONE", "100", "10", False), ("b", "A", "ONE", "100", "30", True), ("c", "A", "ONE", "100", "20", True), ("d", "A", "ONE", "100", "99", False),
        ("a", "W", "SITE 1", "10", "1", False), ("c", "W", "SITE 2", "10", "2", True),
        ("a", "R", "R", "50", "5", False), ("a", "R", "R", "50", "5", False), ("b", "R", "R", "50", "5", False),
        ("a", "N", "N", "600", "0", False), ("a", None, "X", "7", None, False), ("c", None, "X", "8", "1", True),
    ])
    judged = judged_rows(rows)
    fates = sorted((r.org_code or "", r.source_file, r.copies, r.reason or "") for r in judged.collect())
    assert fates == [
        ("", "a", 1, ""), ("", "c", 1, ""), ("A", "a", 1, "superseded"), ("A", "b", 1, "superseded"), ("A", "c", 1, ""), ("A", "d", 1, "superseded"),
        ("N", "a", 1, "non_submission"), ("R", "a", 1, ""), ("R", "a", 1, "repeated"), ("R", "b", 1, "repeated"), ("W", "a", 1, ""), ("W", "c", 1, ""),
    ]
    kept = {(r.org_code, r.org_name): (r.att_type1, r.over4hr_type1, r.type1_4hr_pct) for r in corrected_panel(judged).where("org_code IS NOT NULL").collect()}
    assert kept == {("A", "ONE"): (100, 20, 80.0), ("N", "N"): (600, None, None), ("R", "R"): (50, 5, 90.0), ("W", "SITE 1"): (10, 1, 90.0), ("W", "SITE 2"): (10, 2, 80.0)}
    (month,) = corrected_national(judged).collect()
    assert tuple(month)[1:7] == (3, 2, 1, 100 + 10 + 10 + 50 + 600 + 7 + 8, 100 + 10 + 10 + 50 + 8, 20 + 1 + 2 + 5 + 1)
    published = 400 + 20 + 150 + 600 + 15, 10 + 30 + 20 + 99 + 3 + 15 + 0 + 1
    assert (month.corrected_4hr_pct, month.published_4hr_pct) == (round(100 * (1 - 29 / 178), 1), round(100 * (1 - published[1] / published[0]), 1))


def test_changes_between_panels(spark):
    old = panel(spark, [("a", "SAME", "n", "5", "1", False), ("a", "GONE", "n", "5", None, False), ("a", "MORE", "n", "5", "1", False), (*("a", None, "n"), "1", "0", False)])
    new = panel(spark, [("b", "SAME", "renamed", "2", "1", True), ("b", "SAME", "n", "3", "0", False), ("b", "NEW", "n", None, None, False), ("b", "MORE", "n", "5", "2", False), ("b", None, "n", "1", "0", False)])
    got = {r.org_code: tuple(r)[2:] for r in panel_changes(old, new).collect()}
    assert got == {"GONE": ("removed", 5, None, 5, None, 0, None), "NEW": ("added", None, 0, None, 0, None, 0), "MORE": ("changed", 5, 5, 5, 5, 1, 2)}
    assert panel_changes(old, old).count() == 0
