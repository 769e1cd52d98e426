"""Incremental ingest: append each arriving file's panel rows to a stored panel.

The Parquet file sink commits every micro-batch atomically through its metadata log and
the checkpoint records which landing files are done, so after a stop the next run starts
with the first file not yet committed; readers of the panel never see a partial batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkpi.config import PANEL_COLUMNS
from panelkpi.operators.clean import panel_rows
from panelkpi.streaming.common import classified_stream

INGEST_LEADING = (
    "source_file",
    "org_code",
    "org_name",
    "parent_org",
    "date",
    "att_type1",
    "over4hr_type1",
    "total_attendances",
    "total_over4hr",
    "type1_4hr_pct",
    "total_emerg_adm",
    "wait_12hr_plus_dta",
)
INGEST_COLUMNS = INGEST_LEADING + tuple(c for c in PANEL_COLUMNS if c not in INGEST_LEADING)


def start_incremental_ingest(
    lines: DataFrame, files: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending panel rows (with their ``source_file``) to the Parquet table at ``output``."""
    rows = panel_rows(classified_stream(lines, files)).select(*INGEST_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)


def committed_files(spark: SparkSession, output: str) -> DataFrame:
    """The source files whose rows the stored panel holds (committed batches only)."""
    return spark.read.parquet(output).select("source_file").distinct()


def stored_panel(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*INGEST_COLUMNS)
