"""Report rules on small made-up inputs: header drift, latest names, arrival lags."""

import datetime as dt

from pyspark.sql import functions as F

from panelkpi.config import PANEL_COLUMNS, PUBLISHED_HEADERS
from panelkpi.operators import providers as pr
from panelkpi.operators import quality as qa
from panelkpi.operators import revisions as rv
from panelkpi.operators.clean import panel_rows, typed_rows
from panelkpi.sources.submissions import Submissions, raw_submissions
from tests.rows import published_header, raw_frame, submission_frames


def test_header_drift_flags(spark):
    h = published_header()
    swapped = h[:4] + [h[5], h[4]] + h[6:]
    padded = [" " + h[0]] + h[1:]
    missing_extra = h[:-1] + ["Attendances over 12hrs from arrival"]
    when = dt.datetime(2024, 1, 1)
    files, _ = submission_frames(
        spark, [("same", when, h), ("swapped", when, swapped), ("padded", when, padded), ("drift", when, missing_extra)], []
    )
    got = {r.source_file: r for r in qa.header_drift(files).collect()}
    assert (got["same"].missing, got["same"].unknown, got["same"].padded, got["same"].reordered) == ([], [], False, False)
    assert got["swapped"].reordered and not got["swapped"].padded
    assert got["padded"].padded and not got["padded"].reordered and got["padded"].missing == []
    assert got["drift"].missing == [PUBLISHED_HEADERS[-1]]
    assert got["drift"].unknown == ["Attendances over 12hrs from arrival"]
    assert got["drift"].n_headers == 22 and not got["drift"].reordered


def _panel(spark, rows):
    return panel_rows(typed_rows(raw_frame(spark, rows))).select(*PANEL_COLUMNS)


def test_latest_name_prefers_latest_month_then_least_name(spark):
    def r(period, code, name):
        return {"source_file": "f", "period": period, "org_code": code, "parent_org": "north", "org_name": name,
                "att_type1": "10", "over4hr_type1": "1"}

    panel = _panel(spark, [
        r("X-APRIL-2023", "A1", "Old"), r("X-MAY-2023", "A1", "Zeta"), r("X-MAY-2023", "A1", "Alpha"),
        r("X-JUNE-2023", "B2", None), r("X-MAY-2023", "B2", "Bee"), r("X-MAY-2023", "C3", None),
    ])
    names = {x.org_code: x.org_name for x in pr.latest_names(panel).collect()}
    assert names == {"A1": "ALPHA", "B2": "BEE"}


def test_arrival_lag_flags(spark):
    header = published_header()

    def line(period, code):
        return [period, code, "north", "Name"] + ["10", "", "", "", "", "", "1"] + [""] * 11

    files, lines = submission_frames(
        spark,
        [
            ("apr.csv", dt.datetime(2023, 5, 8, 9, 0), header),
            ("may.csv", dt.datetime(2023, 6, 3, 9, 0), header),
            ("mar_late.csv", dt.datetime(2023, 6, 10, 23, 0), header),
            ("apr_rev.csv", dt.datetime(2023, 6, 20), header),
        ],
        [
            ("apr.csv", line("X-APRIL-2023", "A")),
            ("may.csv", line("X-MAY-2023", "A")),
            ("mar_late.csv", line("X-MARCH-2023", "A")),
            ("apr_rev.csv", line("X-APRIL-2023-REVISED", "A")),
        ],
    )
    rows = typed_rows(raw_submissions(Submissions(files, lines)))
    got = {r.source_file: r for r in rv.file_arrival_lag(panel_rows(rows), files).collect()}
    assert (got["apr.csv"].lag_days, got["apr.csv"].revised, got["apr.csv"].arrived_after_later_month) == (7, False, False)
    assert got["may.csv"].lag_days == 2 and not got["may.csv"].arrived_after_later_month
    assert got["mar_late.csv"].lag_days == 70 and got["mar_late.csv"].arrived_after_later_month
    assert got["apr_rev.csv"].revised and got["apr_rev.csv"].arrived_after_later_month
    assert got["apr_rev.csv"].month == dt.date(2023, 4, 1)


def test_rolling_rate_uses_calendar_months(spark):
    from panelkpi.operators import national as na

    nat = spark.createDataFrame(
        [(dt.date(2023, 4, 1), 1000, 100), (dt.date(2023, 5, 1), 1000, 300), (dt.date(2023, 7, 1), 2000, 0),
         (dt.date(2024, 1, 1), 500, 500)],
        "date date, type1_att bigint, type1_over4hr bigint",
    )
    got = {r.date: r for r in na.national_rolling_rate(nat, months=3).collect()}
    assert (got[dt.date(2023, 4, 1)].months_in_window, got[dt.date(2023, 4, 1)].rolling_4hr_pct) == (1, 90.0)
    assert (got[dt.date(2023, 5, 1)].months_in_window, got[dt.date(2023, 5, 1)].rolling_4hr_pct) == (2, 80.0)
    july = got[dt.date(2023, 7, 1)]
    assert (july.months_in_window, july.window_type1_att, july.rolling_4hr_pct) == (2, 3000, 90.0)
    assert (got[dt.date(2024, 1, 1)].months_in_window, got[dt.date(2024, 1, 1)].rolling_4hr_pct) == (1, 0.0)
