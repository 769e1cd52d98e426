"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.config import BROADCAST_MAX_ROWS
from panelkpi.session import checkpoint_dir


def broadcast_limit(spark, default: int = BROADCAST_MAX_ROWS) -> int:
    """Row limit for checked broadcasts: ``spark.panelkpi.broadcastMaxRows`` or the default."""
    return int(spark.conf.get("spark.panelkpi.broadcastMaxRows", None) or default)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark a dimension side for broadcast only after counting it.

    Above the limit the side is returned as is, so the planner uses a shuffle join
    (with adaptive skew splitting) instead of shipping a table that grows with the data.
    """
    limit = broadcast_limit(df.sparkSession) if max_rows is None else max_rows
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction, such as one row per month.

    A month is a four-digit year and one of 12 months, so a month-keyed table holds at
    most 120,000 rows whatever the size of the data.
    """
    return F.broadcast(df)


def computed_once(df: DataFrame) -> DataFrame:
    """Keep a small aggregate in the checkpoint folder, so that using it twice reads its input once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
