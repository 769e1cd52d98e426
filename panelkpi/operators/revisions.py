"""Later deliveries: arrival lags, revision deltas and the latest-file merge.

A provider-month can be reported by several files (a revision, a re-sent copy).  The
latest-arriving file wins: ``(received_at, source_file)`` is the order, so ties are
decided by name.  Winners are found with an aggregation (combined map-side), then the
rows are matched back with a join that adaptive execution can split when one
provider-month is very large.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import PANEL_COLUMNS
from panelkpi.functions.numbers import rate_tenths_even, tenths
from panelkpi.operators.joins import bounded_broadcast, broadcast_if_small, computed_once
from panelkpi.session import checkpoint_dir

REVISION_LEADING = (
    "source_file",
    "received_at",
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
REVISION_COLUMNS = REVISION_LEADING + tuple(c for c in PANEL_COLUMNS if c not in REVISION_LEADING)


def with_received_at(panel_with_source: DataFrame, files: DataFrame) -> DataFrame:
    """Panel rows with their file's ``received_at``."""
    arrivals = broadcast_if_small(files.select("source_file", "received_at"))
    return panel_with_source.join(arrivals, "source_file", "inner")


SCATTER = 4096
HOT_SHARE = 1e-5  # a provider-month holding more than this share of all rows is matched map-side


def latest_file_rows(rows: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keep, per ``(org_code, date)``, only the rows of the latest file; rows without a code all stay.

    Winners come from a map-side-combined aggregation; then all rows are read once more.
    Provider-months holding more than ``hot_share`` of all rows (at most ``1 / hot_share`` of
    them, so their winners are a bounded broadcast) are decided where their rows are.  Only the
    others need the join on the key: decided rows get scattered keys there, so no key is hot.
    """
    winners = computed_once(
        rows.where("org_code IS NOT NULL").groupBy("org_code", "date").agg(F.max(F.struct("received_at", "source_file")).alias("_w"), F.count(F.lit(1)).alias("_n"))
        .select("org_code", "date", F.col("_w.source_file").alias("_win"), "_n")
    )
    threshold = winners.agg(F.sum("_n").alias("t")).select((F.col("t") * F.lit(hot_share)).alias("t")).scalar()
    hot = winners.where(F.col("_n") > threshold).select("org_code", "date", F.col("_win").alias("_hot"))
    cold = winners.where(F.col("_n") <= threshold).select(F.col("org_code").alias("_key"), F.col("date").alias("_date"), "_win")
    decided = F.col("org_code").isNull() | F.col("_hot").isNotNull()
    scattered = F.concat(F.lit("\0"), F.pmod(F.xxhash64("org_name", "source_file", "att_type1", "total_attendances"), F.lit(SCATTER)).cast("string"))
    tagged = rows.join(F.broadcast(hot), ["org_code", "date"], "left").where("_hot IS NULL OR _hot = source_file")
    keyed = tagged.withColumn("_key", F.when(decided, scattered).otherwise(F.col("org_code")))
    matched = keyed.join(cold, (keyed["_key"] == cold["_key"]) & (keyed["date"] == cold["_date"]), "left")
    return matched.where(decided | (F.col("_win") == F.col("source_file"))).select(*REVISION_COLUMNS)


def revised_submission_changes(rows: DataFrame) -> DataFrame:
    """Provider-months reported by two or more files: first and last file and their Type 1 breaches."""
    per_file = (
        rows.where(F.col("org_code").isNotNull())
        .groupBy("org_code", "date", "source_file", "received_at")
        .agg(F.coalesce(F.sum("over4hr_type1"), F.lit(0).cast("bigint")).alias("breaches"))
    )
    key = F.struct("received_at", "source_file", "breaches")
    agg = per_file.groupBy("org_code", "date").agg(
        F.count(F.lit(1)).alias("n_files"), F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    return agg.where(F.col("n_files") >= 2).select(
        "org_code",
        "date",
        "n_files",
        F.col("_first.source_file").alias("first_file"),
        F.col("_last.source_file").alias("last_file"),
        F.col("_first.breaches").alias("first_breaches"),
        F.col("_last.breaches").alias("last_breaches"),
        (F.col("_last.breaches") - F.col("_first.breaches")).alias("delta"),
    )


def file_arrival_lag(panel_with_source: DataFrame, files: DataFrame) -> DataFrame:
    """Per file with panel rows: its month, arrival lag in days, revision flag, and late-arrival flag."""
    per_file = panel_with_source.groupBy("source_file").agg(
        F.min("date").alias("month"),
        F.max(F.upper(F.col("period")).contains("REVISED")).alias("revised"),
    )
    arrived = per_file.join(files.select("source_file", "received_at"), "source_file", "inner")
    # One row per month: the earliest arrival among files of any later month.
    by_month = arrived.groupBy("month").agg(F.min("received_at").alias("_first_arrival"))
    later = by_month.select(
        "month",
        F.min("_first_arrival")
        .over(Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing))
        .alias("_later_first"),
    )
    return arrived.join(bounded_broadcast(later), "month", "inner").select(
        "source_file",
        "month",
        "received_at",
        F.datediff(F.to_date("received_at"), F.add_months(F.col("month"), 1)).cast("int").alias("lag_days"),
        F.coalesce(F.col("revised"), F.lit(False)).alias("revised"),
        F.coalesce(F.col("_later_first") < F.col("received_at"), F.lit(False)).alias("arrived_after_later_month"),
    )


def merge_latest_files(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming panel rows into stored ones under the latest-file rule.

    Stored rows of a file that arrives again are replaced by its incoming rows, so merging
    the same file twice changes nothing; then each provider-month keeps its latest file.
    """
    if stored is None:
        return latest_file_rows(incoming)
    incoming_files = incoming.select("source_file").distinct()
    kept = stored.join(incoming_files, "source_file", "left_anti")
    return latest_file_rows(kept.unionByName(incoming.select(*stored.columns)))


def upsert_into_store(incoming: DataFrame, path: str) -> DataFrame:
    """Merge panel rows (with ``source_file`` and ``received_at``) into the table at ``path``.

    The table is partitioned by month and only the months that the incoming rows report are
    rewritten (dynamic partition overwrite).  Merged months are checkpointed to the session's
    checkpoint folder before they replace the partitions that they were read from.
    """
    spark = incoming.sparkSession
    rows = incoming.select(*REVISION_COLUMNS)
    try:
        stored = spark.read.parquet(path).select(*REVISION_COLUMNS)
    except AnalysisException:
        stored = None
    if stored is not None:
        # One row per reported month: bounded by the calendar, not by the data.
        months = bounded_broadcast(rows.select("date").distinct())
        stored = stored.join(months, "date", "left_semi")
    checkpoint_dir(spark)
    merged = merge_latest_files(stored, rows)
    if stored is not None:
        merged = merged.checkpoint(eager=True)
    (
        merged.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    return spark.read.parquet(path).select(*REVISION_COLUMNS)


def provider_revision_impact(changes: DataFrame) -> DataFrame:
    """Per code: months reported by several files, months whose Type 1 breaches changed, net change."""
    return changes.groupBy("org_code").agg(
        F.count(F.lit(1)).alias("revised_months"),
        F.count_if(F.col("delta") != 0).alias("changed_months"),
        F.sum("delta").alias("net_breach_change"),
    )


def national_vintages(panel_with_source: DataFrame, files: DataFrame) -> DataFrame:
    """Each month's national rate as it was known at the start of every later month.

    A file's figures for a provider-month count from the first month start after its arrival until
    a later file reports the same provider-month.  So every file adds its figures once and takes
    those it replaces away once, and running sums over these changes give every vintage; no month
    start is ever joined with all files.  Rows without a code are never replaced.
    """
    zero = F.lit(0).cast("bigint")
    known_from = F.add_months(F.trunc("received_at", "month"), 1)
    per_file = with_received_at(panel_with_source, files).groupBy("org_code", "date", "received_at", "source_file").agg(
        F.coalesce(F.sum("att_type1"), zero).alias("att"), F.coalesce(F.sum("over4hr_type1"), zero).alias("over"), F.count(F.lit(1)).alias("n")
    ).withColumn("as_of", known_from)
    # Of the files that arrive between two month starts only the last counts: at most one row a month is left of a provider-month.
    last = F.max(F.struct("received_at", "source_file", "att", "over", "n")).alias("f")
    coded = per_file.where("org_code IS NOT NULL").groupBy("org_code", "date", "as_of").agg(last)
    replaced = F.lead("as_of").over(Window.partitionBy("org_code", "date").orderBy("as_of"))
    valid = coded.select("date", "as_of", replaced.alias("until"), "f.att", "f.over", "f.n")
    changes = F.array(F.struct("as_of", "att", "over", "n"), F.struct(F.col("until").alias("as_of"), (-F.col("att")).alias("att"), (-F.col("over")).alias("over"), (-F.col("n")).alias("n")))
    moved = valid.select("date", F.explode(changes).alias("c")).select("date", "c.*").where("as_of IS NOT NULL")
    uncoded = per_file.where("org_code IS NULL").select("date", "as_of", "att", "over", "n")
    by_month = moved.unionByName(uncoded).groupBy("date", "as_of").agg(*[F.sum(c).alias(c) for c in ("att", "over", "n")])
    return _running_vintages(by_month, files.agg(F.max(known_from)).scalar())


def _running_vintages(changes: DataFrame, last: Column) -> DataFrame:
    """Running sums of monthly changes, with a row for every month start up to ``last``.

    All tables here have at most one row for each pair of months.
    """
    by_as_of = Window.partitionBy("date").orderBy("as_of")
    following = F.coalesce(F.add_months(F.lead("as_of").over(by_as_of), -1), last)
    upto = by_as_of.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("date", "as_of", following.alias("_to"), *[F.sum(c).over(upto).alias(c) for c in ("att", "over", "n")])
    every = totals.where("n > 0").select("date", F.explode(F.expr("sequence(as_of, _to, interval 1 month)")).alias("as_of"), F.col("att").alias("type1_att"), F.col("over").alias("type1_over4hr"))
    rated = every.withColumn("national_4hr_pct", rate_tenths_even(F.col("type1_att"), F.col("type1_over4hr")))
    first = F.first("national_4hr_pct").over(by_as_of)
    revision = (tenths(F.col("national_4hr_pct")) - tenths(first)) / F.lit(10.0)
    return rated.select("as_of", "date", "type1_att", "type1_over4hr", "national_4hr_pct", revision.alias("revision"))
