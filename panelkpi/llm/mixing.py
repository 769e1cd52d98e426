"""Mix the sources of a corpus to target weights, without sorting any documents.

Each source gets a target number of words.  A source whose target exceeds its size is
repeated: every document is taken a whole number of times, and a part of the documents once
more.  Which part is decided by a threshold on a hash of the document: histograms of words by
source and hash bucket show in which bucket the budget runs out, a second histogram divides
only that bucket, and a filter then takes all documents below the threshold.  Thresholds are
nested: a larger budget takes the same documents and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.text import read_table, word_count
from panelkpi.operators.joins import broadcast_if_small
from panelkpi.session import checkpoint_dir

MAX_REPEATS = 3
BUCKET_BITS = 12  # 4,096 buckets in each histogram; two of them resolve 1 / 16,777,216 of a source
CYCLE = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``source``, ``source_size`` and ``weight`` (one row per source).

    All sizes together are shared out by weight.  No source gets more than ``max_repeats``
    times its size: the excess goes to the others by weight until none is above.  That
    fixed point is min(limit, level * weight) with one level for all, which is found by
    going through the sources in the order in which a rising level fills them.  A source of
    weight 0 gets nothing, and the others share its size.
    """
    limit = F.col("source_size") * max_repeats
    # Sources of weight 0 come last, so that the weights from any other source on have a sum above 0.
    order = Window.orderBy(F.try_divide("_limit", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.try_divide(F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)), F.sum("weight").over(rest))
    full = F.col("_limit").cast("double")
    return (
        sizes.withColumn("_limit", limit)
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_limit") >= F.col("_level") * F.col("weight"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(F.col("weight") == 0, 0.0).otherwise(F.least(full, F.coalesce(F.col("_level") * F.col("weight"), full))))
        .drop("_limit", "_level")
    )


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Give the sources, by code point and null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def _cut(rows: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """Find each source's bucket where its ``budget`` runs out, and what is left for inside it.

    ``rows`` (source, size, _hash) must hold only the hashes from ``low`` on that are still
    undecided; the returned state has the bucket's first hash as ``low``.
    """
    bucket = F.shiftright("_hash", shift)
    sums = rows.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_sum"))
    running = Window.partitionBy("source").orderBy("_bucket")  # at most 4,096 rows a source
    cut = (
        sums.withColumn("_upto", F.sum("_sum").over(running))
        .join(state.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("_upto") > F.col("budget"))
        .groupBy("_source")
        .agg(F.min(F.struct("_bucket", (F.col("budget") - F.col("_upto") + F.col("_sum")).alias("left"), F.col("_sum"))).alias("_cut"))
        .select(F.col("_source").alias("_cut_source"), "_cut")
    )
    return state.join(cut, F.col("source").eqNullSafe(F.col("_cut_source")), "left").select(
        *[c for c in state.columns if c not in ("low", "budget", "span")],
        F.coalesce(F.shiftleft(F.col("_cut._bucket"), shift), F.lit(1 << 62)).alias("low"),
        F.coalesce(F.col("_cut.left"), F.lit(0.0)).alias("budget"),
        F.coalesce(F.col("_cut._sum"), F.lit(0)).alias("span"),
    )


def source_thresholds(docs: DataFrame, weights: Column | None = None, size: Column | None = None, key: str = "doc_id", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``whole`` and ``below``.

    Every document is taken ``whole`` times, and once more if its hash is less than ``below``.
    Sizes are words, or the given column; ``weights`` is a column over ``source``, and without
    it the sources get 5, 2 and 1 in turn.  A source of weight 0 or null is left out.
    """
    checkpoint_dir(docs.sparkSession)
    size = word_count(F.col("text")) if size is None else size
    rows = docs.select("source", size.cast("long").alias("size"), document_hash(key).alias("_hash")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = cycled_weights(sizes) if weights is None else sizes.withColumn("weight", F.coalesce(weights.cast("double"), F.lit(0.0)))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = source_targets(sizes, max_repeats).withColumn("_times", times).withColumn("whole", F.floor("_times").cast("int"))
    state = state.withColumn("budget", (F.col("_times") - F.col("whole")) * F.col("source_size")).drop("_times", "weight")
    state = _cut(rows, state, BUCKET_BITS).checkpoint()
    low = broadcast_if_small(state.select(F.col("source").alias("_s"), F.col("low").alias("_low")))
    inside = (F.col("_hash") >= F.col("_low")) & (F.col("_hash") < F.col("_low") + (1 << BUCKET_BITS))
    last = rows.join(low, F.col("source").eqNullSafe(F.col("_s"))).where(inside).select("source", "size", "_hash")
    # The last range is taken if that brings the source nearer to its target.
    below = F.col("low") + F.when(F.col("budget") * 2 > F.col("span"), F.lit(1)).otherwise(F.lit(0))
    below = F.when(F.col("whole") < max_repeats, below).otherwise(F.lit(0))
    return _cut(last, state, 0).select("source", "source_size", "target", "whole", below.alias("below")).checkpoint()


def document_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - 2 * BUCKET_BITS)


def with_copies(docs: DataFrame, thresholds: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each row, and its source's size and target."""
    limits = broadcast_if_small(thresholds.select(F.col("source").alias("_source"), "source_size", "target", "whole", "below"))
    copies = F.col("whole") + F.when(document_hash(key) < F.col("below"), 1).otherwise(0)
    return docs.join(limits, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", copies).drop("_source", "whole", "below")


def mix_sources(docs: DataFrame, weights: Column | None = None, size: Column | None = None, key: str = "doc_id", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs`` as often as a mix near all sources' targets takes them, columns unchanged.

    A null source is a source of its own; a null or blank text has size 0 and enters as its
    hash decides; rows with the same key are taken together; an empty table gives an empty
    one.  The choice depends on keys and sizes alone, so that reruns agree.  A source misses
    its target by at most the words that share one of 16,777,216 hash ranges, as a rule one
    document.
    """
    plain = docs.select(F.struct(*docs.columns).alias("row"), "source", F.col(key))
    taken = with_copies(plain, source_thresholds(docs, weights, size, key, max_repeats), key).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mix = with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), source_thresholds(docs))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
