"""Plan shape: no Python in the hot path, pruned scans, no single-task window over the panel."""

from panelkpi.operators import national as na
from panelkpi.operators import providers as pr
from panelkpi.plans.load import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf0001):
    ld = load(spark, sf0001)
    for df in (ld.panel, ld.national, pr.provider_ranking(ld.panel), pr.latest_names(ld.panel)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    ld = load(spark, sf0001)
    plan = ld.subs.files.select("source_file").where("source_file like 'ae%'")._jdf.queryExecution().executedPlan().toString()
    assert "header" not in plan.split("ReadSchema:")[-1].split("\n")[0]


def test_panel_windows_are_partitioned(spark, sf0001):
    ld = load(spark, sf0001)
    plan = _plan(pr.provider_wait_trends(ld.panel))
    assert "Window" in plan and "SinglePartition" not in plan
    plan = _plan(na.national_monthly(ld.panel))
    assert "HashAggregate" in plan and "Window" not in plan


def test_wide_rows_are_not_left_to_the_interpreter(spark, sf0001):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "65535")
        load(spark, sf0001).panel
        assert spark.conf.get(limit) == "8000"
        spark.conf.set(limit, "6000")
        load(spark, sf0001).panel
        assert spark.conf.get(limit) == "6000"  # a session's own choice is kept
    finally:
        spark.conf.set(limit, before)
