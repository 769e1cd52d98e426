"""The monthly batch jobs: ingest and publish, reports, audit and reconciliation, chart data.

Each job reads its inputs, writes its outputs into a store folder (replacing earlier
outputs, never appending) and returns a DataFrame of what it produced.  Only small
verdict and summary rows ever come back to the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from panelkpi.config import FOCUS_CODE, PANEL_COLUMNS
from panelkpi.operators import corrections as cr
from panelkpi.operators import focus as fo
from panelkpi.operators import national as na
from panelkpi.operators import providers as pr
from panelkpi.operators import quality as qa
from panelkpi.operators import regions as rg
from panelkpi.operators import revisions as rv
from panelkpi.operators import series as se
from panelkpi.operators.clean import QUARANTINE_TEXT, RATE_OVER_100, panel_rows, quarantine_from_typed, typed_rows
from panelkpi.plans.load import load
from panelkpi.session import output_dir
from panelkpi.sources import editions, store
from panelkpi.sources.csv_folder import ingest_csv_folder

CHECK_KEYS = ("rows",) + tuple(f"c{i}" for i in range(len(qa.MISSING_COLUMNS) + len(qa.NEGATIVE_COLUMNS) + 5))
CHECK_COUNT_SCHEMA = StructType([StructField(k, LongType()) for k in CHECK_KEYS])
ZERO_BREACH_SCHEMA = StructType(
    [
        StructField("n", LongType()),
        StructField("attendances", LongType()),
        StructField("months", ArrayType(StringType())),
    ]
)

SUMMARY_SCHEMA = StructType(
    [StructField("output", StringType()), StructField("rows", LongType()), StructField("path", StringType())]
)


@dataclass(frozen=True)
class Published:
    """Where one ingest run put its tables."""

    store: str
    panel: DataFrame


def _summary(spark: SparkSession, items: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(items, SUMMARY_SCHEMA)


def _write_small(df: DataFrame, out: str, name: str) -> tuple[str, int, str]:
    """Write a small report table and count it back."""
    path = store.write_table(df, out, name)
    return name, store.scan_table(df.sparkSession, out, name).count(), path


def ingest_and_publish(
    spark: SparkSession, folder: str, out: str, focus_code: str = FOCUS_CODE, csv_folder: str | None = None
) -> Published:
    """Read every submission, clean, derive and check it, and publish the store tables.

    The submissions are the tables in ``folder``, or the CSV files in ``csv_folder`` if given.

    Writes ``panel`` (partitioned by month), ``national``, ``focus``, ``rejected``, the clean
    panel as CSV, and the load profile and quality findings as small tables.  The lines are
    read and typed once: the check counts are observed while the panel is written, and the
    quarantine and load profile come from the same persisted rows.
    """
    ld = load(spark, folder, csv_folder)
    rows = typed_rows(ld.raw, keep_raw=QUARANTINE_TEXT).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dated = F.col("reason").isNull() | (F.col("reason") == F.lit(RATE_OVER_100))
        observation = Observation("ingest_checks")
        # Observed after the rebalance exchange, so the counts are taken in the final stage,
        # where each task's contribution is applied exactly once even if tasks are retried.
        observed = store.rebalance_by(rows, "date").observe(
            observation, *qa.check_aggregates(where=dated), *qa.zero_breach_aggregates(where=dated)
        )
        store.write_panel(panel_rows(observed).select(*PANEL_COLUMNS), out, rebalance=False)
        metrics = observation.get
        store.write_table(quarantine_from_typed(rows), out, "rejected")
        store.write_table(qa.load_profile(rows), out, "load_profile")
    finally:
        rows.unpersist()
    counts = spark.createDataFrame([tuple(metrics[k] for k in CHECK_KEYS)], CHECK_COUNT_SCHEMA)
    checks = qa.unfold_checks(counts)
    store.write_table(checks.drop("ordinal"), out, "quality_checks")
    store.write_table(qa.quality_summary(checks), out, "quality_summary")
    store.write_table(
        spark.createDataFrame([(metrics["n"], metrics["attendances"], metrics["months"])], ZERO_BREACH_SCHEMA),
        out,
        "zero_breach_months",
    )
    panel = store.scan_panel(spark, out)
    store.write_table(na.national_monthly(panel), out, store.NATIONAL_TABLE)
    store.write_table(fo.focus_rows(panel, focus_code), out, store.FOCUS_TABLE)
    store.write_csv(panel, store.table_path(out, "panel_csv"))
    return Published(out, panel)


def audit_tables(panel: DataFrame, target: str) -> None:
    """Write the audit's counts and gate verdicts, and raise ``QualityGateError`` if an invariant fails."""
    spark = panel.sparkSession
    _write_small(qa.audit_checks(panel), target, "audit_checks")
    _write_small(qa.quality_gate(store.scan_table(spark, target, "audit_checks")), target, "quality_gate")
    qa.enforce_quality_gate(store.scan_table(spark, target, "quality_gate"))


def publish_csv_folder(spark: SparkSession, csv_folder: str, root: str, focus_code: str = FOCUS_CODE) -> str:
    """Publish a folder of monthly CSV files as the current edition of the store ``root``.

    The edition holds all tables of ``ingest_and_publish``, the submissions they came from, the
    clean panel and the national series as CSV (``panel_csv``, ``national_csv``) and the audit.
    It is written whole and audited first: if a file is unreadable, a check fails or the job
    stops, the edition before it stays the current one.  Read a table of the current edition by
    its name with ``editions.scan_current(spark, root, name)``.  Returns the edition's folder.
    """
    edition = editions.new_edition(root)
    submissions = store.table_path(edition, "submissions")
    ingest_csv_folder(spark, csv_folder, submissions)
    published = ingest_and_publish(spark, submissions, edition, focus_code)
    national = store.scan_table(spark, edition, store.NATIONAL_TABLE)
    store.write_single_csv(national, store.table_path(edition, "national_csv"), ["date"])
    audit_tables(published.panel, store.table_path(edition, "audit"))
    editions.release(spark, root, edition)
    return edition


CORRECTED = "corrected"


def publish_corrected_edition(spark: SparkSession, folder: str, root: str) -> str:
    """Publish a corrected panel and national table beside the published ones, which stay as they are.

    They form an edition of their own under ``corrected``: ``panel``, ``national``, and ``judged``
    with every row that was removed or changed and why.  Returns the edition's folder.
    """
    ld = load(spark, folder)
    edition = editions.new_edition(store.table_path(root, CORRECTED))
    rows = rv.with_received_at(ld.panel_with_source, ld.subs.files)
    store.write_table(cr.judged_rows(rows), edition, "all_rows")
    judged = store.scan_table(spark, edition, "all_rows")
    store.write_panel(cr.corrected_panel(judged), edition)
    store.write_table(judged.where("reason IS NOT NULL"), edition, "judged")
    store.write_table(cr.corrected_national(judged), edition, store.NATIONAL_TABLE)
    editions.release(spark, store.table_path(root, CORRECTED), edition)
    return edition


def sql_over_tables(spark: SparkSession, out: str, text: str, **args) -> DataFrame:
    """Run Spark SQL over the published ``panel``, ``national`` and ``focus`` tables."""
    for name in (store.PANEL_TABLE, store.NATIONAL_TABLE, store.FOCUS_TABLE):
        store.scan_table(spark, out, name).createOrReplaceTempView(name)
    return spark.sql(text, args=args or None)


def sql_reports(spark: SparkSession, out: str) -> DataFrame:
    """The six fixed reports over the published tables, each written to ``reports/<name>``."""
    panel = store.scan_panel(spark, out)
    national = store.scan_table(spark, out, store.NATIONAL_TABLE)
    focus = store.scan_table(spark, out, store.FOCUS_TABLE)
    scorecard = pr.provider_scorecard(pr.eligible_months(panel))
    reports = {
        "national_trend": na.national_trend_report(national),
        "bottom_providers": pr.bottom_providers(scorecard),
        "top_providers": pr.top_providers(scorecard),
        "focus_monthly": fo.focus_monthly_report(focus),
        "year_on_year": na.year_on_year(national),
        "regional_performance": rg.regional_performance(
            rg.regional_rows(pr.eligible_months(panel, keep_all_columns=True))
        ),
    }
    target = f"{out.rstrip('/')}/reports"
    return _summary(spark, [_write_small(df, target, name) for name, df in reports.items()])


def audit_and_reconcile(spark: SparkSession, out: str, expected: DataFrame, focus_code: str = FOCUS_CODE) -> DataFrame:
    """Re-check the published tables, gate, rank, and reconcile the headline figures.

    Writes ``audit/*`` tables as it goes.  Raises ``QualityGateError`` before ranking if an
    invariant fails, and ``ReconciliationError`` naming every mismatched metric after all
    comparison rows are written.  Returns the comparison rows when everything holds.
    """
    panel = store.scan_panel(spark, out)
    national = store.scan_table(spark, out, store.NATIONAL_TABLE)
    target = f"{out.rstrip('/')}/audit"
    audit_tables(panel, target)
    _write_small(pr.ranking_top(panel), target, "ranking_top")
    _write_small(na.year_on_year_totals(national), target, "year_on_year_totals")
    reconciled = qa.reconcile_figures(expected, qa.headline_figures(panel, national, focus_code))
    _write_small(reconciled, target, "reconcile_figures")
    result = store.scan_table(spark, target, "reconcile_figures")
    qa.enforce_reconciliation(result)
    return result


def chart_data_refresh(spark: SparkSession, out: str) -> DataFrame:
    """Reload the national and focus tables and write the data behind the four charts."""
    national = store.scan_table(spark, out, store.NATIONAL_TABLE)
    focus = store.scan_table(spark, out, store.FOCUS_TABLE)
    charts = {
        "attendance_series": se.attendance_series(national),
        "target_gap_series": se.target_gap_series(national),
        "outperformance_series": fo.outperformance_series(fo.align_with_national(focus, national)),
        "long_wait_series": se.long_wait_series(na.linear_trend(national)),
    }
    target = f"{out.rstrip('/')}/charts"
    return _summary(spark, [_write_small(df, target, name) for name, df in charts.items()])


RUN_SCHEMA = StructType(
    [StructField("step", StringType()), StructField("status", StringType()), StructField("detail", StringType())]
)


def monthly_reporting_run(
    spark: SparkSession, folder: str, out: str, focus_code: str = FOCUS_CODE, csv_folder: str | None = None
) -> DataFrame:
    """The monthly cycle end to end; returns one row per step with its status.

    ``folder`` holds the expected figures, and the submission tables unless ``csv_folder``
    names a folder of CSV files to read instead.

    A failed audit (gate or reconciliation) is recorded as ``failed`` with its message and
    the chart step still runs, as the published tables are already in place.
    """
    log: list[tuple[str, str, str]] = []
    published = ingest_and_publish(spark, folder, out, focus_code, csv_folder)
    log.append(("ingest_and_publish", "ok", published.store))
    reports = sql_reports(spark, out)
    log.append(("sql_reports", "ok", f"{reports.count()} reports"))
    try:
        audit_and_reconcile(spark, out, load(spark, folder).expected, focus_code)
        log.append(("audit_and_reconcile", "ok", "all checks and figures hold"))
    except (qa.QualityGateError, qa.ReconciliationError) as exc:
        log.append(("audit_and_reconcile", "failed", str(exc)))
    charts = chart_data_refresh(spark, out)
    log.append(("chart_data_refresh", "ok", f"{charts.count()} chart tables"))
    return spark.createDataFrame(log, RUN_SCHEMA)


def fresh_store(spark: SparkSession) -> str:
    """A new store folder for one run, under the session's shared output location."""
    return output_dir(spark, "store")


