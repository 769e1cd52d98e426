"""The latest-file merge: file by file in arrival order equals all at once, and reruns change nothing."""

import pytest
from pyspark.sql import functions as F

from panelkpi.operators import revisions as rv
from panelkpi.plans.load import load


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    ld = load(spark, sf0001)
    return rv.with_received_at(ld.panel_with_source, ld.subs.files).cache()


def test_file_by_file_equals_all_at_once(spark, rows, tmp_path):
    path = str(tmp_path / "panel")
    files = [r.source_file for r in rows.select("source_file", "received_at").distinct().orderBy("received_at", "source_file").collect()]
    for f in files:
        rv.upsert_into_store(rows.where(F.col("source_file") == f), path)
    once = rv.latest_file_rows(rows)
    assert _sorted(spark.read.parquet(path).select(*rv.REVISION_COLUMNS)) == _sorted(once)


def test_rerun_changes_nothing(spark, rows, tmp_path):
    path = str(tmp_path / "panel")
    first = _sorted(rv.upsert_into_store(rows, path))
    again = _sorted(rv.upsert_into_store(rows, path))
    assert first == again


def test_later_file_replaces_a_provider_month(spark, rows):
    kept = rv.latest_file_rows(rows)
    winners = kept.where(F.col("org_code").isNotNull()).groupBy("org_code", "date").agg(
        F.countDistinct("source_file").alias("files")
    )
    assert winners.where("files > 1").count() == 0
    assert kept.where(F.col("org_code").isNull()).count() == rows.where(F.col("org_code").isNull()).count()


def test_hot_provider_months_take_the_same_path_result(spark, rows):
    # A large share forces every key through the shuffle join, a tiny one puts the biggest
    # provider-months (the shared walk-in code) on the broadcast path.
    via_shuffle = rv.latest_file_rows(rows, hot_share=1.0)
    via_broadcast = rv.latest_file_rows(rows, hot_share=0.001)
    assert _sorted(via_broadcast) == _sorted(via_shuffle) == _sorted(rv.latest_file_rows(rows))
