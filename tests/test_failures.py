"""Failure paths: gates and reconciliation raise, missing inputs raise clearly."""

import datetime as dt

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelkpi.operators import quality as qa
from panelkpi.sources import store
from panelkpi.sources.submissions import MissingLabelHeaderError, Submissions, raw_submissions
from tests.rows import published_header, submission_frames

FIG = StructType([StructField("metric", StringType()), StructField("value", DoubleType())])
EXP = StructType([StructField("metric", StringType()), StructField("expected", DoubleType())])


def test_reconciliation_reports_all_and_names_every_mismatch(spark):
    # Made-up figures.
    actual = spark.createDataFrame([("rows", 100.0), ("providers", 10.0), ("nat_4hr", 58.82)], FIG)
    expected = spark.createDataFrame(
        [("rows", 100.0), ("providers", 11.0), ("nat_4hr", 58.8200000001), ("focus_att", 9120.0), ("zero", 0.0)], EXP
    )
    rows = {r.metric: r for r in qa.reconcile_figures(expected, actual).collect()}
    assert len(rows) == 5
    assert rows["rows"].ok and rows["nat_4hr"].ok
    assert not rows["providers"].ok and not rows["focus_att"].ok and rows["focus_att"].actual is None
    with pytest.raises(qa.ReconciliationError) as err:
        qa.enforce_reconciliation(qa.reconcile_figures(expected, actual))
    for name in ("providers", "focus_att", "zero"):
        assert name in str(err.value)
    assert "nat_4hr" not in str(err.value)


def test_reconciliation_passes_when_all_match(spark):
    actual = spark.createDataFrame([("rows", 100.0), ("zero", 0.0)], FIG)
    expected = spark.createDataFrame([("rows", 100.0), ("zero", 0.0)], EXP)
    assert len(qa.enforce_reconciliation(qa.reconcile_figures(expected, actual))) == 2


def test_gate_fires_on_any_nonzero_count(spark):
    audit = spark.createDataFrame(
        [("negative_values", 0, None), ("breaches_exceed_att", 0, None), ("pct_above_100", 2, None)],
        "check string, n bigint, pct double",
    )
    with pytest.raises(qa.QualityGateError, match="pct_above_100=2"):
        qa.enforce_quality_gate(qa.quality_gate(audit))
    clean = audit.where("check != 'pct_above_100'").unionByName(
        spark.createDataFrame([("pct_above_100", 0, None)], "check string, n bigint, pct double")
    )
    assert len(qa.enforce_quality_gate(qa.quality_gate(clean))) == 3


def test_gate_fails_when_a_check_is_missing(spark):
    audit = spark.createDataFrame([("negative_values", 0, None)], "check string, n bigint, pct double")
    with pytest.raises(qa.QualityGateError, match="not evaluated"):
        qa.enforce_quality_gate(qa.quality_gate(audit))


def test_missing_store_raises(spark, tmp_path):
    with pytest.raises(store.StoreMissingError, match="national"):
        store.scan_table(spark, str(tmp_path / "nowhere"), "national")


def test_file_without_a_label_header_raises(spark):
    header = [h for h in published_header() if h != "Org name"]
    files, lines = submission_frames(
        spark, [("bad.csv", dt.datetime(2024, 1, 8), header)], [("bad.csv", ["EDSUB-JANUARY-2024", "T1"])]
    )
    with pytest.raises(MissingLabelHeaderError, match=r"bad\.csv: Org name"):
        raw_submissions(Submissions(files, lines))


def test_lines_without_a_header_row_raise(spark):
    # Made-up deliveries, of which one has no header row.
    line = ["EDSUB-JANUARY-2024", "T1", "north", "A"] + ["1"] * 18
    files, lines = submission_frames(
        spark, [("known.csv", dt.datetime(2024, 1, 8), published_header())], [("known.csv", line), ("lost.csv", line)]
    )
    with pytest.raises(Exception, match="no header row for the lines of lost.csv"):
        raw_submissions(Submissions(files, lines)).select("org_code").collect()
    assert raw_submissions(Submissions(files, lines.where("source_file = 'known.csv'"))).count() == 1
