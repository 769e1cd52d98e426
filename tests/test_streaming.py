"""Streams over made-up landing files: after every file, and across a restart, they equal the batch answers."""

import datetime as dt
import os

import pytest

from panelkpi.config import PANEL_COLUMNS
from panelkpi.operators import national as na
from panelkpi.operators import quality as qa
from panelkpi.operators.clean import dated_rows, panel_rows, typed_rows
from panelkpi.sources.submissions import Submissions, raw_submissions
from panelkpi.streaming.common import files_per_batch, read_landing
from panelkpi.streaming.ingest import start_incremental_ingest, stored_panel
from panelkpi.streaming.national import start_national_monthly
from panelkpi.streaming.quality import start_quality_counts
from tests.rows import published_header, submission_frames


def _line(period, code, att1, over1):
    return [period, code, "north", f"Site {code}", str(att1), "", "5"] + ["1"] * 3 + [str(over1)] + ["0"] * 11


# Made-up deliveries: April, May, a late revision of April, and April re-sent under a new name.
DELIVERIES = [
    ("ae_2023_04.csv", dt.datetime(2023, 5, 8), [_line("X-APRIL-2023", "T1", 1000, 200), _line("X-APRIL-2023", "T2", 600, 0), _line("TOTAL", "TOTAL", 1600, 200)]),
    ("ae_2023_05.csv", dt.datetime(2023, 6, 8), [_line("X-MAY-2023", "T1", 900, 100), _line("unknown", "T2", 10, 1)]),
    ("ae_2023_04_revised.csv", dt.datetime(2023, 7, 20), [_line("X-APRIL-2023-REVISED", "T1", 1000, 250), _line("X-APRIL-2023-REVISED", "T3", 50, -5)]),
    ("ae_2023_04_resent.csv", dt.datetime(2023, 8, 1), [_line("X-APRIL-2023", "T1", 1000, 200)]),
]


def _land(spark, landing, deliveries):
    for n, (name, _, lines) in enumerate(deliveries):
        _, frame = submission_frames(spark, [], [(name, cells) for cells in lines])
        path = os.path.join(landing, f"arrival={name}")
        frame.coalesce(1).write.mode("overwrite").parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.utime(os.path.join(path, f), (1_000_000 + n, 1_000_000 + n))


@pytest.fixture(scope="module")
def tables(spark):
    files, lines = submission_frames(
        spark,
        [(name, when, published_header()) for name, when, _ in DELIVERIES],
        [(name, cells) for name, _, ls in DELIVERIES for cells in ls],
    )
    return files, lines


def _batch_rows(tables):
    files, lines = tables
    return typed_rows(raw_submissions(Submissions(files, lines)))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _run_in_two_waves(spark, tables, tmp_path, start):
    files, _ = tables
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    for wave in (DELIVERIES[:2], DELIVERIES[2:]):
        _land(spark, landing, wave)
        q = start(read_landing(spark, landing, 1), files, out, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    return out


def test_national_stream_resumes_and_equals_batch(spark, tables, tmp_path):
    out = _run_in_two_waves(spark, tables, tmp_path, start_national_monthly)
    batch = na.national_monthly(panel_rows(_batch_rows(tables)).select(*PANEL_COLUMNS))
    assert _sorted(spark.read.parquet(out)) == _sorted(batch)


def test_quality_stream_resumes_and_equals_batch(spark, tables, tmp_path):
    out = _run_in_two_waves(spark, tables, tmp_path, start_quality_counts)
    batch = qa.quality_checks(dated_rows(_batch_rows(tables)).select(*PANEL_COLUMNS))
    assert _sorted(spark.read.parquet(out)) == _sorted(batch)


def test_incremental_ingest_appends_each_file_once(spark, tables, tmp_path):
    out = _run_in_two_waves(spark, tables, tmp_path, start_incremental_ingest)
    stored = stored_panel(spark, out)
    batch = panel_rows(_batch_rows(tables)).select(*stored.columns)
    assert _sorted(stored) == _sorted(batch)
    assert {r.source_file for r in stored.select("source_file").distinct().collect()} == {d[0] for d in DELIVERIES}


def test_a_backlog_takes_a_bounded_number_of_batches():
    assert [files_per_batch(n) for n in (0, 1, 40)] == [4, 4, 4]
    assert all(-(-n // files_per_batch(n)) <= 10 for n in (41, 704, 7_600, 45_601))


def test_running_totals_are_kept_in_few_partitions(spark, tables, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _run_in_two_waves(spark, tables, tmp_path, start_national_monthly)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [d for d in os.listdir(tmp_path / "ckpt" / "state" / "0") if d.isdigit()]
    assert len(kept) == 8
