"""Shared pieces of the streaming jobs: the landing source, binding, and running to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from panelkpi.operators.clean import typed_rows
from panelkpi.sources.submissions import bind_cells, check_label_headers, header_layout, layout_stats

LINE_SCHEMA = StructType(
    [StructField("source_file", StringType(), False), StructField("cells", ArrayType(StringType(), False), False)]
)


FILES_PER_BATCH = 4
MOST_BATCHES = 10
STATE_PARTITIONS = 8


def files_per_batch(waiting: int) -> int:
    """How many landing files a micro-batch should take when so many are waiting.

    Every micro-batch has a fixed cost, so a long backlog is worked off in about ``MOST_BATCHES``
    of them, however many files it holds; a few files are taken ``FILES_PER_BATCH`` at a time.
    """
    return max(FILES_PER_BATCH, -(-waiting // MOST_BATCHES))


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the line files of a landing folder, oldest first, a few files per micro-batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select("source_file", "cells")
    )


def classified_stream(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Streamed lines bound to their file's header, typed and classified as in the batch panel."""
    layout = header_layout(files)
    n_files, bad = layout_stats(layout)
    check_label_headers(layout, bad)
    return typed_rows(bind_cells(lines, layout, n_files))


def run(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``write_batch``; with ``available_now``
    it processes what has landed and stops.

    The running totals are few rows, so their state is kept in ``STATE_PARTITIONS`` partitions: each
    one costs a task and a state file in every micro-batch.  A stream that resumes keeps the number
    that it began with.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()  # the stream takes a copy of the settings
    finally:
        conf.set("spark.sql.shuffle.partitions", before)
