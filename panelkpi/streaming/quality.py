"""The ingest quality-check counts maintained as lines stream in.

The counts are one running aggregate over every dated line seen so far (before the
over-100 removal); each micro-batch rewrites the thirteen-or-so check rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelkpi.operators.clean import dated_rows
from panelkpi.operators.quality import check_aggregates, unfold_checks
from panelkpi.streaming.common import classified_stream, run


def check_totals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming one-row totals: rows seen and each check's count."""
    return dated_rows(classified_stream(lines, files)).agg(*check_aggregates())


def start_quality_counts(
    lines: DataFrame, files: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; the table at ``output`` always holds the counts so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        unfold_checks(batch).drop("ordinal").write.mode("overwrite").parquet(output)

    return run(check_totals(lines, files), checkpoint, write, "complete", available_now)
