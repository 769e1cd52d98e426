"""The national monthly series kept current while lines stream in.

A late or revised file updates the month it reports: the running sums are keyed by the
reporting month, held in the state store (one row per month), and after each micro-batch
the whole series, at most one row per month, replaces the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkpi.config import NATIONAL_COLUMNS
from panelkpi.functions.numbers import rate_tenths_even
from panelkpi.operators.clean import panel_rows
from panelkpi.streaming.common import classified_stream, run


def national_sums(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming per-month sums of the kept panel rows."""
    kept = panel_rows(classified_stream(lines, files))
    zero = F.lit(0).cast("bigint")
    return kept.groupBy("date").agg(
        F.coalesce(F.sum("total_attendances"), zero).alias("total_attendances"),
        F.coalesce(F.sum("total_over4hr"), zero).alias("total_over4hr"),
        F.coalesce(F.sum("total_emerg_adm"), zero).alias("total_emerg_adm"),
        F.coalesce(F.sum("wait_12hr_plus_dta"), zero).alias("wait_12hr_plus_dta"),
        F.coalesce(F.sum("att_type1"), zero).alias("type1_att"),
        F.coalesce(F.sum("over4hr_type1"), zero).alias("type1_over4hr"),
    )


def with_national_rate(sums: DataFrame) -> DataFrame:
    return sums.withColumn("national_4hr_pct", rate_tenths_even(F.col("type1_att"), F.col("type1_over4hr"))).select(
        *NATIONAL_COLUMNS
    )


def start_national_monthly(
    lines: DataFrame, files: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; the table at ``output`` always holds the series so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with_national_rate(batch).write.mode("overwrite").parquet(output)

    return run(national_sums(lines, files), checkpoint, write, "complete", available_now)
