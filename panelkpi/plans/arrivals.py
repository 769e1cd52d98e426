"""Jobs that keep stored tables current as submission files arrive, without rebuilding them.

Both jobs take the submission tables as they are now, apply the files that they have not applied
yet, and can be stopped and run again at any time: see ``sources.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.config import NATIONAL_COLUMNS, PANEL_COLUMNS
from panelkpi.functions.numbers import rate_tenths_even
from panelkpi.operators.clean import panel_rows, typed_rows
from panelkpi.operators.joins import broadcast_if_small, computed_once
from panelkpi.operators.national import national_monthly
from panelkpi.sources import runs
from panelkpi.sources.store import rebalance_by
from panelkpi.sources.submissions import Submissions, raw_submissions
from panelkpi.streaming.ingest import INGEST_COLUMNS

FILES_PER_RUN = 1000
MOST_RUNS = 4
SUMS = NATIONAL_COLUMNS[1:-1]
REFRESHED_COLUMNS = NATIONAL_COLUMNS + ("refreshes", "last_refresh")


def _panel_of(subs: Submissions, files: DataFrame) -> DataFrame:
    """Panel rows, with their ``source_file``, of some of the files."""
    lines = subs.lines.join(broadcast_if_small(files.select("source_file")), "source_file", "left_semi")
    return panel_rows(typed_rows(raw_submissions(Submissions(files=files, lines=lines))))


def _pending(subs: Submissions, root: str) -> DataFrame:
    applied = runs.applied_files(subs.files.sparkSession, root).select("source_file")
    return subs.files.join(applied, "source_file", "left_anti")


def run_size(waiting: int) -> int:
    """How many files to apply at a time: every run reads the lines once, so their number must not grow with the files."""
    return max(FILES_PER_RUN, -(-waiting // MOST_RUNS))


def ingest_arrivals(subs: Submissions, root: str, files_per_run: int | None = None) -> DataFrame:
    """Append the panel rows of all files not yet applied, in order of arrival, and return the stored rows.

    Up to ``files_per_run`` files (by default what ``run_size`` gives) are applied at a time, each of
    them wholly or not at all.
    """
    spark = subs.files.sparkSession
    files_per_run = files_per_run or run_size(_pending(subs, root).count())
    while True:
        files = computed_once(_pending(subs, root).orderBy("received_at", "source_file").limit(files_per_run))
        if files.isEmpty():
            break
        run = runs.new_run()
        runs.write_run(_panel_of(subs, files).select(*INGEST_COLUMNS), root, "panel", run)
        runs.commit(files, root, run)
    stored = runs.scan_runs(spark, root, "panel")
    return spark.createDataFrame([], "source_file string") if stored is None else stored.select(*INGEST_COLUMNS)


def refresh_changed_months(subs: Submissions, root: str) -> DataFrame:
    """Add the files of all days not yet applied to the stored panel, and renew the national figures of their months.

    The files that arrive on one day are a batch.  A month's stored sums are added to those of the
    new rows, so no panel row is read again, and neither are the figures of other months.  Returns
    the national series with ``refreshes``, the number of batches that reported the month, and
    ``last_refresh``, the day of the latest.  Raises ``ValueError`` if a file turns up for a day that
    was applied before: run the job when a day's files are complete.
    """
    spark = subs.files.sparkSession
    day = F.to_date("received_at").alias("day")
    files = computed_once(_pending(subs, root).withColumn("day", day))
    late = files.join(runs.applied_files(spark, root).select(day).distinct(), "day", "left_semi").select("source_file").limit(20).collect()
    if late:
        raise ValueError(f"files for days that were applied before: {', '.join(sorted(r.source_file for r in late))}")
    if not files.isEmpty():
        run = runs.new_run()
        rows = _panel_of(subs, files).join(broadcast_if_small(files.select("source_file", "day")), "source_file")
        runs.write_run(rebalance_by(rows.select("source_file", "day", *PANEL_COLUMNS), "date"), root, "panel", run, ("date",))
        _renew(spark, root, run)
        runs.commit(files, root, run)
    current = _latest(runs.scan_runs(spark, root, "national")) if not runs.applied_files(spark, root).isEmpty() else None
    if current is None:
        return spark.createDataFrame([], "date date")
    return current.withColumn("national_4hr_pct", rate_tenths_even(F.col("type1_att"), F.col("type1_over4hr"))).select(*REFRESHED_COLUMNS)


def _renew(spark: SparkSession, root: str, run: str) -> None:
    """Write the national sums of the months that a run's panel rows report, added to the stored ones."""
    schema = f"day date, date date, {', '.join(f'{c} long' for c in PANEL_COLUMNS if c in PANEL_SUMS)}"
    added = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/panel/run={run}")
    reported = added.groupBy("date").agg(F.count_distinct("day").alias("refreshes"), F.max("day").alias("last_refresh"))
    new = national_monthly(added).join(reported, "date").select("date", *SUMS, "refreshes", "last_refresh")
    months = [r.date for r in reported.select("date").collect()]  # bounded by the calendar
    stored = runs.scan_runs(spark, root, "national")
    if stored is not None:
        new = new.unionByName(_latest(stored.where(F.col("date").isin(months))))
    renewed = new.groupBy("date").agg(*[F.sum(c).alias(c) for c in (*SUMS, "refreshes")], F.max("last_refresh").alias("last_refresh"))
    runs.write_run(renewed.coalesce(1), root, "national", run, ("date",))


PANEL_SUMS = ("total_attendances", "total_over4hr", "total_emerg_adm", "wait_12hr_plus_dta", "att_type1", "over4hr_type1")


def _latest(stored: DataFrame) -> DataFrame:
    """Each month's row from the last run that renewed it."""
    row = F.struct(*SUMS, "refreshes", "last_refresh")
    return stored.groupBy("date").agg(F.max_by(row, "run").alias("r")).select("date", "r.*")
