"""The batch jobs publish, replace on rerun, and export readable CSV."""

import pytest

from panelkpi.operators import national as na
from panelkpi.plans import jobs
from panelkpi.plans.load import load
from panelkpi.sources import store


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("store"))
    jobs.ingest_and_publish(spark, sf0001, out)
    return out


def test_publish_writes_all_tables(spark, sf0001, published):
    ld = load(spark, sf0001)
    assert _sorted(store.scan_panel(spark, published)) == _sorted(ld.panel)
    assert _sorted(store.scan_table(spark, published, "national")) == _sorted(ld.national)
    assert store.scan_table(spark, published, "quality_checks").count() == 12
    assert store.scan_table(spark, published, "load_profile").count() == 1
    csv_rows = spark.read.option("header", True).csv(store.table_path(published, "panel_csv")).count()
    assert csv_rows == ld.panel.count()


def test_published_findings_equal_the_queries(spark, sf0001, published):
    from panelkpi.plans import queries

    for name in ("quality_checks", "quality_summary", "zero_breach_months", "load_profile", "rejected_rows"):
        table = "rejected" if name == "rejected_rows" else name
        got = store.scan_table(spark, published, table)
        want = getattr(queries, name)(spark, sf0001)
        assert got.columns == want.columns, name
        assert _sorted(got) == _sorted(want), name


def test_rerun_replaces(spark, sf0001, published):
    before = store.scan_panel(spark, published).count()
    jobs.ingest_and_publish(spark, sf0001, published)
    assert store.scan_panel(spark, published).count() == before


def test_reports_and_charts_read_the_store(spark, published):
    reports = {r.output: r.rows for r in jobs.sql_reports(spark, published).collect()}
    assert set(reports) == {"national_trend", "bottom_providers", "top_providers", "focus_monthly", "year_on_year",
                            "regional_performance"}
    charts = {r.output: r.rows for r in jobs.chart_data_refresh(spark, published).collect()}
    assert charts["attendance_series"] == reports["national_trend"]


def test_sql_over_published_tables(spark, published):
    df = jobs.sql_over_tables(spark, published, "SELECT count(*) AS n FROM national WHERE national_4hr_pct > :floor",
                              floor=0)
    assert df.first().n == store.scan_table(spark, published, "national").where("national_4hr_pct > 0").count()


def test_audit_stops_at_the_gate_when_an_invariant_fails(spark, sf0001, published):
    gate = {r.check: r.passed for r in jobs.qa.quality_gate(jobs.qa.audit_checks(store.scan_panel(spark, published))).collect()}
    expected = load(spark, sf0001).expected
    if all(gate.values()):
        with pytest.raises(jobs.qa.ReconciliationError):
            jobs.audit_and_reconcile(spark, published, expected)
    else:
        with pytest.raises(jobs.qa.QualityGateError):
            jobs.audit_and_reconcile(spark, published, expected)


def test_single_csv_export_round_trips(spark, sf0001, tmp_path):
    national = load(spark, sf0001).national
    back = store.export_single_csv(national, str(tmp_path / "national"), ["date"])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in national.orderBy("date").collect()]
    parts = [p for p in (tmp_path / "national").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines[0] == ",".join(national.columns) and len(lines) == national.count() + 1
    labelled = store.export_single_csv(na.labelled_months(national), str(tmp_path / "labelled"), ["sort_order"])
    assert [r.sort_order for r in labelled.collect()] == list(range(1, national.count() + 1))


def test_command_line_run(spark, sf0001, tmp_path, capsys):
    from panelkpi.__main__ import main

    code = main(["--input", sf0001, "--store", str(tmp_path / "run")])
    out = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in out] == [
        "ingest_and_publish", "sql_reports", "audit_and_reconcile", "chart_data_refresh"
    ]
    assert code == (0 if all(": ok" in line for line in out) else 1)
