"""A dense 1..n row number over a whole DataFrame without a single-task window.

An unpartitioned window sorts everything in one task.  Instead the rows are range-sorted
across partitions, each partition's size is counted, and a row's number is its
partition's offset plus its place inside the partition.  The sorted rows are checkpointed
to the session's checkpoint folder first, so the counts and the numbers come from the
same materialised order, even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sorted_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-sorted and kept, with each row's partition and place in it."""
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    return tagged.checkpoint(eager=True)


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str], name: str = "row_number") -> DataFrame:
    """``df`` with its rows numbered 1..n in ``order`` (which must be total), and with running sums.

    For each whole-number column ``c`` of ``sums`` two columns are added: ``running_c``, the sum
    up to and with the row, and ``total_c``, the sum of all rows.
    """
    parts = _sorted_parts(df, order)
    # One row per partition: bounded by the partition count, not by the data.
    sizes = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), *[F.sum(c).alias(f"_sum_{c}") for c in sums])
    before, whole = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    none = F.lit(0).cast("bigint")
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(before), none).alias("_size"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), none).alias(f"_sum_{c}") for c in sums],
        *[F.sum(f"_sum_{c}").over(whole).alias(f"total_{c}") for c in sums],
    )
    inside = Window.partitionBy("_pid").orderBy("_mid")
    return (
        parts.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_size") + F.row_number().over(inside))
        .withColumns({f"running_{c}": F.col(f"_sum_{c}") + F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, 0)) for c in sums})
        .drop("_pid", "_mid", "_size", *[f"_sum_{c}" for c in sums])
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """``df`` with an int column ``name`` numbering its rows 1..n in ``order`` (which must be total)."""
    tagged = _sorted_parts(df, order)
    # One row per partition: bounded by the partition count, not by the data.
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_pid",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("bigint"),
            ).alias("_off"),
        )
    )
    local = F.col("_mid") - F.col("_pid").cast("bigint") * F.lit(1 << _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_off")
    )
