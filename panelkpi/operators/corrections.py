"""A corrected panel: revisions replace what they revise, copies count once, non-submissions count as missing.

Also the comparison of two panels, to see what a new delivery would change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import CHECK_MIN_ATTENDANCES, PANEL_COLUMNS
from panelkpi.functions.numbers import rate_tenths_even

SUPERSEDED, REPEATED, NON_SUBMISSION = "superseded", "repeated", "non_submission"
COMPARED = {"attendances": "total_attendances", "type1_att": "att_type1", "type1_over4hr": "over4hr_type1"}


def judged_rows(rows: DataFrame, min_att: int = CHECK_MIN_ATTENDANCES) -> DataFrame:
    """Every panel row with what the correction does to it.

    ``rows`` has the panel columns, ``source_file`` and ``received_at``.  Equal rows of a file become
    one with their number in ``copies``.  ``reason`` is null for rows that stay as they are, and

    * ``superseded`` where a revision reports the same provider, name and month: only the rows of
      the latest revising file stay;
    * ``repeated`` for all but one of the rows left that are equal in every panel column;
    * ``non_submission`` for rows that stay without their breaches and rate, since they report no
      breach at more than ``min_att`` attendances.
    """
    key = ("org_code", "org_name", "date")
    revised = F.coalesce(F.upper("period").contains("REVISED"), F.lit(False))
    latest = rows.where(revised).groupBy(*key).agg(F.max(F.struct("received_at", "source_file")).alias("_latest"))
    # A null code or name is equal to none, so these rows are never superseded.
    tagged = rows.join(latest, list(key), "left")
    superseded = F.col("_latest").isNotNull() & ~(revised & (F.col("source_file") == F.col("_latest.source_file")))
    # Copies are counted where they are read; what is left of them is at most one row a file.
    counted = tagged.withColumn("_superseded", superseded).groupBy("_superseded", *PANEL_COLUMNS, "received_at", "source_file").agg(F.count(F.lit(1)).alias("n"))
    first = F.row_number().over(Window.partitionBy("_superseded", *PANEL_COLUMNS).orderBy("received_at", "source_file")) == 1
    missing = (F.col("att_type1") > F.lit(min_att)) & (F.col("over4hr_type1") == 0)
    one = F.lit(1).cast("bigint")
    stays = F.struct(one.alias("copies"), F.when(missing, F.lit(NON_SUBMISSION)).alias("reason"))
    goes = lambda copies, reason: F.struct(copies.alias("copies"), F.lit(reason).alias("reason"))
    fates = (
        F.when(F.col("_superseded"), F.array(goes(F.col("n"), SUPERSEDED)))
        .when(F.col("_first"), F.array(stays, goes(F.col("n") - 1, REPEATED)))
        .otherwise(F.array(goes(F.col("n"), REPEATED)))
    )
    judged = counted.withColumn("_first", first).select("source_file", *PANEL_COLUMNS, F.explode(fates).alias("_fate"))
    return judged.select("source_file", *PANEL_COLUMNS, "_fate.*").where("copies > 0")


def _stays() -> Column:
    return F.col("reason").isNull() | (F.col("reason") == F.lit(NON_SUBMISSION))


def corrected_panel(judged: DataFrame) -> DataFrame:
    """The rows that stay, with breaches and rate unknown for non-submissions."""
    unknown = F.col("reason") == F.lit(NON_SUBMISSION)
    blank = {c: F.when(unknown.isNull() | ~unknown, F.col(c)) for c in ("over4hr_type1", "type1_4hr_pct")}
    return judged.where(_stays()).withColumns(blank).select(*PANEL_COLUMNS)


def corrected_national(judged: DataFrame) -> DataFrame:
    """Per month: rows removed and changed, and the national rate after and before the correction."""
    zero = F.lit(0).cast("bigint")
    copies, reason = F.col("copies"), F.col("reason")
    known = reason.isNull() & F.col("att_type1").isNotNull() & F.col("over4hr_type1").isNotNull()

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), zero)

    every = F.lit(True)
    sums = judged.groupBy("date").agg(
        *[total(copies, reason == F.lit(r)).alias(name) for r, name in ((SUPERSEDED, "superseded"), (REPEATED, "repeated"), (NON_SUBMISSION, "non_submissions"))],
        total(F.col("total_attendances"), _stays()).alias("total_attendances"),
        total(F.col("att_type1"), known).alias("type1_att"),
        total(F.col("over4hr_type1"), known).alias("type1_over4hr"),
        total(copies * F.col("att_type1"), every).alias("_att"),
        total(copies * F.col("over4hr_type1"), every).alias("_over"),
    )
    corrected = rate_tenths_even(F.col("type1_att"), F.col("type1_over4hr")).alias("corrected_4hr_pct")
    return sums.select(*[c for c in sums.columns if c[0] != "_"], corrected, rate_tenths_even(F.col("_att"), F.col("_over")).alias("published_4hr_pct"))


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Provider-months that only one of two panels has, or whose sums differ.

    ``change`` is ``added``, ``removed`` or ``changed``; the ``old_`` and ``new_`` columns are null for
    a panel without the provider-month.  Rows without a code are one group a month.  Both panels
    are stacked and summed at once, so no rows are joined.
    """
    columns = ("org_code", "date", *COMPARED.values())
    both = old.select(F.lit("old").alias("side"), *columns).unionByName(new.select(F.lit("new").alias("side"), *columns))

    def total(side: str, c: str) -> Column:
        here = F.col("side") == F.lit(side)
        return F.when(F.count_if(here) > 0, F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0).cast("bigint")))

    sums = both.groupBy("org_code", "date").agg(*[total(side, c).alias(f"{side}_{name}") for name, c in COMPARED.items() for side in ("old", "new")])
    same = F.lit(True)
    for name in COMPARED:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    change = F.when(F.col("old_attendances").isNull(), "added").when(F.col("new_attendances").isNull(), "removed").otherwise("changed")
    return sums.where(~same).select("org_code", "date", change.alias("change"), *[f"{side}_{name}" for name in COMPARED for side in ("old", "new")])
