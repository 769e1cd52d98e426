"""A folder of CSV files reads into the same tables as the stored submissions, and publishes as a whole."""

import csv

import pytest

from panelkpi.config import PANEL_COLUMNS, PUBLISHED_HEADERS
from panelkpi.operators.clean import panel_rows, typed_rows
from panelkpi.operators.quality import QualityGateError, headline_figures
from panelkpi.plans import jobs
from panelkpi.plans.jobs import ingest_and_publish
from panelkpi.sources import editions, store
from panelkpi.sources.csv_folder import ingest_csv_folder, read_csv_folder
from panelkpi.sources.submissions import MissingLabelHeaderError, raw_submissions

HEADER = list(PUBLISHED_HEADERS)


def _write(path, header, rows, **how):
    with open(path, "w", newline="", encoding=how.pop("encoding", "utf-8")) as fh:
        w = csv.writer(fh, **how)
        w.writerow(header)
        w.writerows(rows)


def _row(month, code="AAA", name="A", measures=("10",) * 18):
    """A made-up line of one provider."""
    return [f"X-{month}-2023", code, "north", name, *measures]


def test_reads_each_file_with_its_own_header(spark, tmp_path):
    # Made-up providers and figures.
    _write(tmp_path / "ae_2023_04.csv", HEADER, [
        ["X-APRIL-2023", " aaa ", "north", "Old, name"] + ["10"] * 18,
        ["X-APRIL-2023", "BBB", "", "Walk-in", "", "7"],
        ["TOTAL", "TOTAL", "TOTAL", "Total"] + ["99"] * 18,
    ])
    reordered = HEADER[:4] + list(reversed(HEADER[4:21])) + ["  Attendances over 12hrs from arrival "]
    _write(tmp_path / "ae_2023_05.csv", reordered, [["X-MAY-2023", "AAA", "north", "New"] + [str(i) for i in range(17)] + ["x"]])
    (tmp_path / "readme.txt").write_text("not a submission")
    subs = read_csv_folder(spark, str(tmp_path))
    assert subs.files.count() == 2 and subs.lines.count() == 4
    raw = {(r.source_file, r.org_code): r for r in raw_submissions(subs).collect()}
    assert raw[("ae_2023_04.csv", " aaa ")].org_name == "Old, name"
    walk_in = raw[("ae_2023_04.csv", "BBB")]
    assert (walk_in.parent_org, walk_in.att_type1, walk_in.att_type2, walk_in.att_other) == (None, None, "7", None)
    may = raw[("ae_2023_05.csv", "AAA")]
    assert (may.att_type1, may.emerg_adm_other, may.emerg_adm_other2) == ("16", "0", None)
    panel = panel_rows(typed_rows(raw_submissions(subs)))
    assert sorted(r.org_code for r in panel.collect()) == ["AAA", "AAA", "BBB"]


def test_csv_folder_and_stored_tables_stack(spark, tmp_path, sf0001):
    from panelkpi.sources.submissions import read_submissions, stack_submissions

    # A made-up extra delivery.
    _write(tmp_path / "ae_extra.csv", HEADER, [["X-APRIL-2023", "ZZZ", "north", "Extra"] + ["5"] * 18])
    stored = read_submissions(spark, sf0001)
    both = stack_submissions(stored, read_csv_folder(spark, str(tmp_path)))
    assert raw_submissions(both).count() == raw_submissions(stored).count() + 1


def test_loads_that_share_a_file_name_do_not_stack(spark, sf0001):
    from panelkpi.sources.submissions import read_submissions, stack_submissions

    stored = read_submissions(spark, sf0001)
    with pytest.raises(ValueError, match="several loads: ae_2023"):
        stack_submissions(stored, stored)


def test_byte_order_mark_before_the_header(spark, tmp_path):
    _write(tmp_path / "ae_bom.csv", HEADER, [_row("JUNE")], encoding="utf-8-sig")
    _write(tmp_path / "ae_quoted.csv", HEADER, [_row("JUNE")], encoding="utf-8-sig", quoting=csv.QUOTE_ALL)
    subs = read_csv_folder(spark, str(tmp_path))
    assert [r.header[0] for r in subs.files.collect()] == ["Period"] * 2
    assert [r.period for r in raw_submissions(subs).collect()] == ["X-JUNE-2023"] * 2


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_line_after_the_first_is_a_row(spark, tmp_path, line_end):
    wide = HEADER[:4] + [f"note {i}" for i in range(60)] + HEADER[4:]
    # Made-up providers.
    name = 'St "Mary", North\nWing\r\nRoom'
    row = ["X-APRIL-2023", "AAA", "north", name] + ["-"] * 60 + ["12"] * 18
    _write(tmp_path / "wide.csv", wide, [row, wide, [""] * 82, [], row], lineterminator=line_end)
    with open(tmp_path / "wide.csv", "a", newline="") as file:
        file.write(line_end)
    raw = raw_submissions(read_csv_folder(spark, str(tmp_path))).collect()
    repeated = ("Org name", "A&E attendances Type 1", "Other emergency admissions")
    got = sorted(((r.org_name, r.att_type1, r.emerg_adm_other2) for r in raw), key=str)
    assert got == [repeated, (name, "12", "12"), (name, "12", "12"), (None, None, None)]


def test_file_names_are_kept_as_they_are(spark, tmp_path):
    names = ["ae 2023 04.csv", "ae+5%20é.csv"]
    for name in names:
        _write(tmp_path / name, HEADER, [_row("APRIL")])
    subs = read_csv_folder(spark, str(tmp_path))
    assert sorted(r.source_file for r in subs.files.collect()) == names
    assert sorted(r.source_file for r in raw_submissions(subs).collect()) == names


def test_files_without_the_label_headers_are_named(spark, tmp_path):
    _write(tmp_path / "good.csv", HEADER, [_row("APRIL")])
    _write(tmp_path / "bare.csv", _row("APRIL"), [])
    _write(tmp_path / "late.csv", ["a note"], [HEADER, _row("APRIL")])
    with pytest.raises(MissingLabelHeaderError, match="bare.csv.*late.csv"):
        raw_submissions(read_csv_folder(spark, str(tmp_path)))


def test_empty_files_are_named(spark, tmp_path):
    _write(tmp_path / "good.csv", HEADER, [_row("APRIL")])
    (tmp_path / "nothing.csv").write_text("")
    (tmp_path / "blank.csv").write_text("\n\n")
    with pytest.raises(MissingLabelHeaderError, match="2 file.*blank.csv, nothing.csv"):
        read_csv_folder(spark, str(tmp_path))


def test_stored_submissions_equal_the_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in" / "ae.csv", HEADER, [_row("APRIL"), _row("MAY", name="")])
    read = read_csv_folder(spark, str(tmp_path / "in"))
    kept = ingest_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert raw_submissions(kept).collect() == raw_submissions(read).collect()
    assert kept.files.columns == ["source_file", "received_at", "header"] and kept.lines.columns == ["source_file", "cells"]


def test_publishing_a_csv_folder_replaces_the_panel(spark, tmp_path):
    rows = [_row(month, name='St "Mary"') for month in ("APRIL", "MAY")]
    for name, part in (("two", rows), ("one", rows[:1])):
        (tmp_path / name).mkdir()
        _write(tmp_path / name / "ae.csv", HEADER, part)
    out = str(tmp_path / "store")
    for name, months in (("two", 2), ("one", 1)):
        panel = ingest_and_publish(spark, "", out, csv_folder=str(tmp_path / name)).panel
        assert panel.select("date").distinct().count() == months
    assert spark.read.parquet(f"{out}/national").count() == 1


@pytest.fixture
def clean_delivery(tmp_path):
    """Two made-up months whose breaches never exceed attendances."""
    folder = tmp_path / "clean"
    folder.mkdir()
    measures = ("600", "", "20", "", "", "", "150", "", "", "", "", "", "3", "", "40", "", "", "")
    _write(folder / "a.csv", HEADER, [_row("APRIL", "T00000", "Big, \"old\"\nsite", measures), _row("APRIL", "BBB", " ", measures)])
    _write(folder / "b.csv", HEADER, [_row("MAY", "T00000", "Big", measures)])
    return folder


def test_a_publication_is_complete_or_absent(spark, tmp_path, clean_delivery):
    root = str(tmp_path / "store")
    with pytest.raises(store.StoreMissingError):
        editions.scan_current(spark, root, "national")
    first = jobs.publish_csv_folder(spark, str(clean_delivery), root)
    assert editions.scan_current(spark, root, "national").count() == 2

    # A later delivery with more breaches than attendances fails the audit and leaves the old edition.
    bad = tmp_path / "bad"
    bad.mkdir()
    _write(bad / "a.csv", HEADER, [_row("APRIL", measures=("10",) * 6 + ("11",) * 12)])
    with pytest.raises(QualityGateError, match="breaches"):
        jobs.publish_csv_folder(spark, str(bad), root)
    assert editions.current_edition(spark, root) == first

    # Fewer files leave only their months, in every table and export.
    (clean_delivery / "a.csv").unlink()
    second = jobs.publish_csv_folder(spark, str(clean_delivery), root)
    assert editions.current_edition(spark, root) == second != first
    for name in ("panel", "national", "focus"):
        assert [str(r.date) for r in editions.scan_current(spark, root, name).select("date").collect()] == ["2023-05-01"], name
    for name in ("panel_csv", "national_csv"):
        assert spark.read.option("header", True).csv(f"{second}/{name}").count() == 1, name
    assert editions.editions(spark, root).count() == 2


def test_the_published_csv_reads_back_unchanged(spark, tmp_path, clean_delivery):
    edition = jobs.publish_csv_folder(spark, str(clean_delivery), str(tmp_path / "store"))
    panel = store.scan_panel(spark, edition)
    back = store.read_csv(spark, f"{edition}/panel_csv", panel.schema).select(*PANEL_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, panel.collect()), key=str)


def test_the_audit_passes_on_a_clean_delivery_with_matching_figures(spark, tmp_path, clean_delivery):
    edition = jobs.publish_csv_folder(spark, str(clean_delivery), str(tmp_path / "store"))
    figures = headline_figures(store.scan_panel(spark, edition), store.scan_table(spark, edition, "national"), "T00000")
    expected = figures.selectExpr("metric", "value AS expected").collect()
    result = jobs.audit_and_reconcile(spark, edition, spark.createDataFrame(expected))
    assert result.count() == 6
