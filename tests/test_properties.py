"""Properties that must hold whatever the layout of the input."""

import datetime as dt
import random

from pyspark.sql import functions as F

from panelkpi.config import PANEL_COLUMNS
from panelkpi.operators import national as na
from panelkpi.operators import providers as pr
from panelkpi.operators.clean import panel_rows, typed_rows
from panelkpi.plans.load import load
from panelkpi.sources.submissions import Submissions, raw_submissions
from tests.rows import published_header, submission_frames


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_header_order_does_not_matter(spark):
    header = published_header()
    # A made-up provider line.
    cells = ["EDSUB-APRIL-2023", "T00001", "north", "Alpha"] + [str(i * 10) for i in range(18)]
    order = list(range(4)) + random.Random(7).sample(range(4, 22), 18)
    shuffled_header = [("  " + header[i]) if i % 5 == 0 else header[i] for i in order]
    shuffled_cells = [cells[i] for i in order]
    when = dt.datetime(2023, 5, 8)
    files, lines = submission_frames(
        spark,
        [("a.csv", when, header), ("b.csv", when, shuffled_header)],
        [("a.csv", cells), ("b.csv", shuffled_cells)],
    )
    raw = raw_submissions(Submissions(files, lines))
    rows = {r.source_file: tuple(r)[1:] for r in raw.collect()}
    assert rows["a.csv"] == rows["b.csv"]


def test_missing_column_and_ragged_line_are_null(spark):
    header = published_header()[:-1] + ["Attendances over 12hrs from arrival"]
    # A made-up ragged line.
    files, lines = submission_frames(
        spark,
        [("c.csv", dt.datetime(2024, 11, 8), header)],
        [("c.csv", ["EDSUB-OCTOBER-2024", "T00002", "north", "Beta", "5"])],
    )
    r = raw_submissions(Submissions(files, lines)).first()
    assert (r.att_type1, r.att_type2, r.emerg_adm_other2) == ("5", None, None)


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    ld = load(spark, sf0001)
    base = _sorted(na.national_monthly(ld.panel))
    subs = ld.subs
    for n in (1, 3, 16):
        shuffled = Submissions(subs.files.repartition(n), subs.lines.repartition(n, "cells"))
        panel = panel_rows(typed_rows(raw_submissions(shuffled))).select(*PANEL_COLUMNS)
        assert _sorted(na.national_monthly(panel)) == base


def test_national_totals_equal_panel_totals(spark, sf0001):
    ld = load(spark, sf0001)
    cols = ["total_attendances", "total_over4hr", "total_emerg_adm", "wait_12hr_plus_dta"]
    nat = ld.national.agg(*[F.sum(c) for c in cols]).first()
    pan = ld.panel.agg(*[F.sum(c) for c in cols]).first()
    assert tuple(nat) == tuple(pan)
    nat1 = ld.national.agg(F.sum("type1_att"), F.sum("type1_over4hr")).first()
    pan1 = ld.panel.agg(F.sum("att_type1"), F.sum("over4hr_type1")).first()
    assert tuple(nat1) == tuple(pan1)


def test_ranks_are_one_to_n_and_match_a_window(spark, sf0001):
    from pyspark.sql.window import Window

    panel = load(spark, sf0001).panel
    ranked = pr.provider_ranking(panel)
    n = ranked.count()
    assert sorted(r.rank for r in ranked.select("rank").collect()) == list(range(1, n + 1))
    means = pr._means(panel)
    brute = means.select(
        "org_code",
        F.row_number()
        .over(Window.orderBy(F.desc(F.col("sum_tenths") / F.col("months")), F.asc_nulls_last("org_code")))
        .alias("rank"),
    )
    assert _sorted(ranked.select("org_code", "rank")) == _sorted(brute)


def test_renaming_keeps_rank(spark, sf0001):
    panel = load(spark, sf0001).panel
    before = {r.org_code: r.rank for r in pr.provider_ranking(panel).collect()}
    code = sorted(c for c in before if c)[0]
    renamed = panel.withColumn(
        "org_name", F.when(F.col("org_code") == code, F.concat(F.lit("NEW "), F.col("org_name"))).otherwise(F.col("org_name"))
    )
    after = {r.org_code: r.rank for r in pr.provider_ranking(renamed).collect()}
    assert before == after


def test_standing_agrees_with_ranking(spark, sf0001):
    ld = load(spark, sf0001)
    ranking = {r.org_code: r for r in pr.provider_ranking(ld.panel).collect()}
    code = sorted(c for c in ranking if c)[len(ranking) // 2]
    st = pr.provider_standing(ld.panel, ld.national, code).first()
    assert (st.rank, st.n_ranked) == (ranking[code].rank, len(ranking))
    assert pr.provider_standing(ld.panel, ld.national, "NO SUCH CODE").count() == 0
