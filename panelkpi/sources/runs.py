"""Tables that grow run by run, where every run counts wholly or not at all.

A run writes its rows into folders of its own.  When all are written, the files that it applied
are added to the log in one go; only rows of runs in the log are ever read.  A run that stopped
before that left nothing behind but unread folders, and its files are simply applied again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.sources.store import table_path

LOG = "applied"
LOG_SCHEMA = "source_file string, received_at timestamp_ntz, run string"


def new_run() -> str:
    """A name that sorts after those of earlier runs."""
    return f"r{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_run(rows: DataFrame, root: str, table: str, run: str, partition_by: Sequence[str] = ()) -> None:
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(f"{table_path(root, table)}/run={run}")


def commit(files: DataFrame, root: str, run: str) -> None:
    """Log the files (``source_file``, ``received_at``) that a completely written run applied, as a single file."""
    files.select("source_file", "received_at", F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(table_path(root, LOG))


def applied_files(spark: SparkSession, root: str) -> DataFrame:
    """Every applied file with the run that applied it."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(table_path(root, LOG))
    except AnalysisException:  # nothing was applied yet
        return spark.createDataFrame([], LOG_SCHEMA)


def scan_runs(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of all finished runs, with their ``run``; none before the first one."""
    runs = [r.run for r in applied_files(spark, root).select("run").distinct().collect()]  # one a run, not one a file
    return spark.read.parquet(table_path(root, table)).where(F.col("run").isin(runs)) if runs else None
