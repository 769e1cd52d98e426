"""Stored tables that grow as files arrive: nothing is lost, doubled or half applied, whatever stops a run.

Providers and figures are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkpi.config import NATIONAL_COLUMNS
from panelkpi.plans import arrivals
from panelkpi.plans.load import load
from panelkpi.sources import runs
from panelkpi.sources.submissions import Submissions
from panelkpi.streaming.ingest import INGEST_COLUMNS
from tests.rows import published_header, submission_frames


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def until(subs, moment):
    """The submission tables as they were before a moment."""
    return Submissions(files=subs.files.where(F.col("received_at") < F.lit(moment)), lines=subs.lines)


@pytest.fixture
def failing_commit(monkeypatch):
    def fail(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(arrivals.runs, "commit", fail)
    return monkeypatch


def test_ingest_resumes_with_the_next_file(spark, sf0001, tmp_path, monkeypatch):
    ld, root = load(spark, sf0001), str(tmp_path / "store")
    want = rows_of(ld.panel_with_source.select(*INGEST_COLUMNS))
    arrivals.ingest_arrivals(until(ld.subs, dt.datetime(2024, 6, 1)), root, 40)
    monkeypatch.setattr(arrivals.runs, "commit", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        arrivals.ingest_arrivals(ld.subs, root)
    monkeypatch.undo()
    seen = runs.scan_runs(spark, root, "panel").select("source_file").distinct().count()
    assert 0 < seen < ld.subs.files.count()  # the rows of the stopped run are there, but are not read
    assert rows_of(arrivals.ingest_arrivals(ld.subs, root)) == want
    assert rows_of(arrivals.ingest_arrivals(ld.subs, root)) == want


def test_refreshed_months_equal_a_full_rebuild(spark, sf0001, tmp_path):
    ld, root = load(spark, sf0001), str(tmp_path / "store")
    first = arrivals.refresh_changed_months(until(ld.subs, dt.datetime(2024, 3, 1)), root)
    assert 0 < first.count() < 24
    got = arrivals.refresh_changed_months(ld.subs, root)
    assert rows_of(got.select(*NATIONAL_COLUMNS)) == rows_of(ld.national)
    days = ld.panel_with_source.join(ld.subs.files, "source_file").groupBy("date").agg(F.count_distinct(F.to_date("received_at")), F.max(F.to_date("received_at")))
    assert rows_of(got.select("date", "refreshes", "last_refresh")) == rows_of(days)
    assert rows_of(arrivals.refresh_changed_months(ld.subs, root)) == rows_of(got)


def _delivery(spark, files):
    """Submission tables of files given as name: (arrival, month name, attendances)."""
    heads = [(name, at, published_header()) for name, (at, _, _) in files.items()]
    lines = [(name, [f"X-{month}-2023", "A", "r", "n", str(n), "", "", "", "", "", "0"]) for name, (_, month, n) in files.items()]
    return Submissions(*submission_frames(spark, heads, lines))


def test_a_day_renews_only_its_months(spark, tmp_path):
    root = str(tmp_path / "store")
    files = {"a": (dt.datetime(2023, 5, 1), "APRIL", 10), "b": (dt.datetime(2023, 6, 1), "MAY", 20)}
    arrivals.refresh_changed_months(_delivery(spark, files), root)
    files["c"] = (dt.datetime(2023, 7, 1), "APRIL", 5)
    got = {str(r.date): (r.total_attendances, r.refreshes, str(r.last_refresh)) for r in arrivals.refresh_changed_months(_delivery(spark, files), root).collect()}
    assert got == {"2023-04-01": (15, 2, "2023-07-01"), "2023-05-01": (20, 1, "2023-06-01")}
    written = sorted(p.name for run in (tmp_path / "store" / "national").iterdir() for p in run.iterdir() if p.name.startswith("date="))
    assert written == ["date=2023-04-01", "date=2023-04-01", "date=2023-05-01"]

    files["late"] = (dt.datetime(2023, 7, 1, 9), "MAY", 5)
    with pytest.raises(ValueError, match="applied before: late"):
        arrivals.refresh_changed_months(_delivery(spark, files), root)


def test_a_stopped_refresh_changes_nothing(spark, tmp_path, failing_commit):
    root = str(tmp_path / "store")
    subs = _delivery(spark, {"a": (dt.datetime(2023, 5, 1), "APRIL", 10)})
    with pytest.raises(RuntimeError, match="stopped"):
        arrivals.refresh_changed_months(subs, root)
    failing_commit.undo()
    assert [r.total_attendances for r in arrivals.refresh_changed_months(subs, root).collect()] == [10]


def test_a_backlog_takes_a_bounded_number_of_runs():
    assert [arrivals.run_size(n) for n in (0, 76, 4_000)] == [1000, 1000, 1000]
    assert all(-(-n // arrivals.run_size(n)) <= 4 for n in (4_001, 7_600, 45_601))
