"""Files that repeat an earlier file under another name.

Two files are compared as bags of lines.  Files with the same lines form one content, so a file
sent many times is compared once.  Contents are compared only if they share a line among the
rarer half of one of them: files that share half of their lines must, and lines that most files
hold, such as blank ones, lead to no comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkpi.config import CLEAN_NAMES
from panelkpi.operators.joins import computed_once


def resent_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of files where an earlier one holds at least half of a later one's lines.

    ``raw`` has ``source_file`` and the 22 named text columns, ``files`` has ``received_at``.  Lines are
    alike if all named columns are equal, null equal to null; each line counts once, so one found
    three times in a file and twice in the other is shared twice.  Files that arrived together
    are ordered by name.  Files without lines repeat nothing.
    """
    lines = computed_once(_counted_lines(raw))
    contents = computed_once(_file_contents(lines))
    sent = contents.join(files.select("source_file", "received_at"), "source_file")
    one = contents.groupBy("content").agg(F.min("source_file").alias("source_file"), F.first("n_lines").alias("n_lines"))
    distinct = lines.join(one, "source_file").select("content", "n_lines", "line", "n")
    same = one.select("content", F.col("content").alias("other"), F.col("n_lines").alias("n_shared"))
    alike = same.unionByName(_shared_lines(computed_once(_lines_in_several(distinct))))
    later = sent.select("content", "n_lines", "source_file", F.struct("received_at", "source_file").alias("_later"))
    earlier = sent.select(F.col("content").alias("other"), F.col("source_file").alias("earlier_file"), F.struct("received_at", "source_file").alias("_earlier"))
    # Half is tested before the earlier files are looked up, so only pairs of the result are formed, in either order.
    halves = alike.join(later, "content").where(F.col("n_shared") * 2 >= F.col("n_lines"))
    pairs = halves.join(earlier, "other").where("_earlier < _later")
    return pairs.select("source_file", "earlier_file", "n_lines", "n_shared", (F.col("n_shared") / F.col("n_lines")).alias("share"))


def _counted_lines(raw: DataFrame) -> DataFrame:
    """How often each file holds each line; a line is the digest of its named cells."""
    line = F.unhex(F.sha2(F.to_json(F.struct(*CLEAN_NAMES)), 256)).alias("line")
    return raw.select("source_file", line).groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("n"))


def _file_contents(lines: DataFrame) -> DataFrame:
    """Per file, its number of lines and a digest of them that does not depend on their order."""
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "line", "n")).cast("string") for seed in ("a", "b")]
    n_lines = F.sum("n")
    return lines.groupBy("source_file").agg(n_lines.alias("n_lines"), F.concat_ws(" ", n_lines.cast("string"), *digests).alias("content"))


def _lines_in_several(distinct: DataFrame) -> DataFrame:
    """Lines that several contents hold; ``leads`` marks those in the rarer half of their content.

    Whole levels of rarity are marked, so no content has to be sorted line by line.
    """
    common = distinct.groupBy("line").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = distinct.join(common, "line")
    levels = held.groupBy("content", "n_lines", "holders").agg(F.sum("n").alias("n"))
    from_here = F.sum("n").over(Window.partitionBy("content").orderBy(F.desc("holders")))
    # Lines of this and more common levels; where they are fewer than half, a rarer line must be shared too.
    leading = levels.select("content", "holders", (from_here * 2 >= F.col("n_lines")).alias("leads"))
    return held.join(leading, ["content", "holders"]).select("content", "line", "n", "leads")


def _shared_lines(held: DataFrame) -> DataFrame:
    """``n_shared`` of contents that may share half of one's lines, once in either order."""
    other = held.select(F.col("content").alias("other"), "line", F.col("n").alias("n_other"))
    met = held.where("leads").join(other, "line").where("content != other")
    pairs = met.select(F.least("content", "other").alias("content"), F.greatest("content", "other").alias("other")).distinct()
    sums = pairs.join(held, "content").join(other, ["other", "line"]).groupBy("content", "other").agg(F.sum(F.least("n", "n_other")).alias("n_shared"))
    both = F.array(F.struct("content", "other"), F.struct(F.col("other").alias("content"), F.col("content").alias("other")))
    return sums.select(F.explode(both).alias("p"), "n_shared").select("p.*", "n_shared")
