"""The published store (Parquet tables) and CSV exports.

Every write replaces what was there, so a rerun never appends.  Single-file CSV exports
are only used for month-keyed tables, which are bounded in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.config import PANEL_COLUMNS

PANEL_TABLE = "panel"
NATIONAL_TABLE = "national"
FOCUS_TABLE = "focus"


class StoreMissingError(FileNotFoundError):
    """A stored table that a job needs is not there."""


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def write_table(df: DataFrame, store: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Replace a stored table with all its partitions; returns its path."""
    path = table_path(store, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def scan_table(spark: SparkSession, store: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table, whole or projected; raise ``StoreMissingError`` if it does not exist."""
    path = table_path(store, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise StoreMissingError(f"stored table {name!r} not found at {path}") from exc
    return df.select(*columns) if columns else df


def rebalance_by(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by ``cols`` for a partitioned write, in evenly sized tasks.

    Without it every scan task would write a small file for every month it holds.  The
    rebalance hint lets adaptive execution size the output files and split a month that
    holds a large share of the rows.
    """
    return df.hint("rebalance", *cols)


def write_panel(panel: DataFrame, store: str, rebalance: bool = True) -> str:
    """Store the panel partitioned by month, so month filters prune files.

    Pass ``rebalance=False`` when the rows were already rebalanced by month.
    """
    rows = rebalance_by(panel, "date") if rebalance else panel
    return write_table(rows, store, PANEL_TABLE, partition_by=("date",))


def scan_panel(spark: SparkSession, store: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the stored panel with its columns in published order."""
    df = scan_table(spark, store, PANEL_TABLE)
    return df.select(*(columns or PANEL_COLUMNS))


# A cell text that never occurs: a CSV reader given it as its null text turns no cell text into null.
NO_NULL_TOKEN = "\u0000\u0001"

# Quotes are doubled and padding is kept, so that text reads back as it was.
CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV part files with a header; nulls are empty cells and dates ISO."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Write a small, bounded table as one CSV file with a header, rows in ``order_by`` order."""
    one = df.coalesce(1).sortWithinPartitions(*order_by)
    return write_csv(one, path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given schema.

    Texts may hold line breaks, and an empty text (quoted) stays apart from a missing one.
    """
    exact = {"multiLine": True, "lineSep": "\n", "nullValue": NO_NULL_TOKEN, "emptyValue": ""}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **exact).csv(path)


def export_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Write ``df`` as one CSV file and return what reading it back gives, in order."""
    write_single_csv(df, path, order_by)
    spark = df.sparkSession
    return read_csv(spark, path, df.schema).orderBy(*[F.col(c) for c in order_by])
