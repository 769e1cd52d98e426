"""Build small raw inputs by hand: raw text rows, and submission tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from panelkpi.config import CLEAN_NAMES, PUBLISHED_HEADERS

RAW_SCHEMA = StructType([StructField("source_file", StringType())] + [StructField(c, StringType()) for c in CLEAN_NAMES])
FILES_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("header", ArrayType(StringType(), False), False),
    ]
)
LINES_SCHEMA = StructType(
    [StructField("source_file", StringType(), False), StructField("cells", ArrayType(StringType(), False), False)]
)


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw rows from dicts of clean name -> text; missing names are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA)


def submission_frames(spark: SparkSession, files: list[tuple[str, dt.datetime, list[str]]], lines: list[tuple[str, list[str]]]):
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def published_header() -> list[str]:
    return list(PUBLISHED_HEADERS)
