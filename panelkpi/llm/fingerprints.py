"""Fingerprint documents with MinHash, compare fingerprints, and find near copies with them.

A fingerprint holds, for each of 128 universal hash permutations, the smallest hash of the
document's five-word shingles.  The share of equal places of two fingerprints estimates the
Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from panelkpi.llm import components
from panelkpi.llm.similarity_join import document_sets, may_be_alike
from panelkpi.llm.text import map_texts, mix, row_type, shingles
from panelkpi.operators.joins import broadcast_if_small
from panelkpi.session import checkpoint_dir

PERMUTATIONS = 128
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 8  # 16 bands of 8: texts at 0.8 similarity share a band with probability 0.95, at 0.9 with 0.9999

BLOCK = 1000  # classes of a crowded band that one task compares with the rest of it


def permutations(n: int = PERMUTATIONS) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and increments of ``n`` universal hash functions x -> (a * x + b) mod 2**64."""
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return seeds[:n] | np.uint64(1), seeds[n:]


def signatures(texts: list[bytes], n: int = PERMUTATIONS) -> np.ndarray:
    """MinHash signatures, one row of ``n`` 16-bit values per text; texts without words are all zero."""
    hashes, bounds = shingles(texts, SHINGLE_WORDS)
    hashes >>= np.uint64(32)
    out = np.zeros((len(texts), n), dtype=">u2")
    filled = np.flatnonzero(np.diff(bounds))
    if not filled.size:
        return out
    values = np.empty_like(hashes)
    for k, (a, b) in enumerate(zip(*permutations(n))):
        np.multiply(hashes, a, out=values)
        np.add(values, b, out=values)
        out[filled, k] = (np.minimum.reduceat(values, bounds[filled]) >> np.uint64(48 - 16) & np.uint64(0xFFFF)).astype(">u2")
    return out


def fingerprints(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", others: dict[str, str] | None = None) -> DataFrame:
    """The fingerprint of every whole text as hexadecimal digits, with the columns ``keep``.

    ``others`` names further text columns and the columns for their fingerprints.

    Equal texts have equal fingerprints; letter case and kinds of white space do not count.  A
    text of fewer than five words is one shingle; null, empty and blank texts have a fingerprint
    of zeros, which is like itself and unlike all others.
    """
    others = others or {}
    rows = docs.select(*keep, *[F.col(c).cast("binary").alias(name) for c, name in others.items()], F.col(text).alias("_text"))
    names = [*keep, *others.values(), "fingerprint"]

    def run(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        more = [[v or b"" for v in part.column(i).to_pylist()] for i in range(len(keep), len(keep) + len(others))]
        made = [pa.array([row.tobytes().hex() for row in signatures(some)], pa.string()) for some in (*more, texts)]
        return pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keep))), *made], names=names)

    kept = [f"{row_type(docs.select(*keep))}"] if keep else []
    return map_texts(rows, run, ", ".join(kept + [f"`{name}` string" for name in names[len(keep) :]]), "_text")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal places of two fingerprints, from 0 to 1; null if either is null."""

    @pandas_udf("double")
    def equal(a: pd.Series, b: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=a.index, dtype="float64")
        both = a.notna() & b.notna()
        if both.any():
            x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), dtype=">u2").reshape(int(both.sum()), -1) for s in (a, b))
            out[both] = (x == y).mean(axis=1)
        return out

    return F.nanvl(equal(a, b), F.lit(None).cast("double"))


def likeness_to_next(rows: DataFrame, group: str, fingerprint: str = "fingerprint", into: str = "near_next") -> DataFrame:
    """``rows`` with the likeness of each fingerprint to that of the next row of its group; null for the last one.

    The next row is the one that follows in the task, so groups must be whole and sorted there, as
    after a window over them.  Nothing is shuffled.
    """
    names = rows.columns
    places = names.index(group), names.index(fingerprint)

    def finished(batch: pa.RecordBatch, following: pa.RecordBatch | None) -> pa.RecordBatch:
        groups, prints = ([*batch.column(i).to_pylist(), following.column(i)[0].as_py() if following else None] for i in places)
        values = np.frombuffer(bytes.fromhex("".join(p or "0" * 4 * PERMUTATIONS for p in prints)), ">u2").reshape(len(prints), -1)
        near = (values[1:] == values[:-1]).mean(axis=1)
        last = np.array([a != b for a, b in zip(groups, groups[1:])])
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, mask=last)], names=[*names, into])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                if held:
                    yield finished(held, batch)
                held = batch
        if held:
            yield finished(held, None)

    return rows.mapInArrow(run, f"{row_type(rows)}, `{into}` double")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id") -> DataFrame:
    """One row per document with the smallest ``key`` of its group of near copies (``group_id``).

    Texts with equal fingerprints form one class.  Classes that share a band of their
    signatures are joined if the Jaccard similarity of their whole shingle sets is at least
    ``similarity``: each is compared with the first class in the band, and then with all those
    in the band that are still in another group.  Null and blank texts are alone in their group.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    prints = fingerprints(docs, (key,)).where(F.col(key).isNotNull())
    members = prints.withColumn("_class", F.when(F.regexp_like("fingerprint", F.lit("[1-9a-f]")), F.sha2("fingerprint", 256)).otherwise(F.col(key).cast("string"))).checkpoint()
    classes = members.groupBy("_class").agg(F.min(key).alias("node"), F.first("fingerprint").alias("fingerprint")).where(F.length("_class") == 64)
    width = BAND_ROWS * 4
    bands = classes.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS * 4 - width), F.lit(width)), lambda i: F.substring("fingerprint", i + 1, F.lit(width)))).alias("band", "value"))
    one_band = ["band", "value"]
    firsts = bands.groupBy(*one_band).agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    bands = bands.join(broadcast_if_small(firsts.drop("last")), one_band).checkpoint()
    sets = shingle_sets(docs, key).dropDuplicates([key])

    def alike(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return (
            pairs.join(sets.select(F.col(key).alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col(key).alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(shared >= similarity * (F.size("set_a") + F.size("set_b") - shared))
            .select("a", "b")
        )

    groups = components.connected_components(alike(bands.select(F.col("node").alias("a"), F.col("first").alias("b")).where("a != b").distinct()))

    # A crowded band is dealt into blocks, each compared with the whole band in a task of its own.
    labelled = bands.join(groups, "node", "left").select(*one_band, "node", F.coalesce("component", "node").alias("label")).checkpoint()
    crowds = labelled.groupBy(*one_band).agg(F.min("label").alias("least"), F.max("label").alias("most"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    apart = labelled.join(broadcast_if_small(crowds.where("least != most").select(*one_band, "blocks")), one_band)
    sketches = document_sets(docs, SHINGLE_WORDS, key).dropDuplicates([key]).select(F.col(key).alias("node"), F.col("n_shingles").alias("size"), "sketch")
    apart = apart.join(sketches, "node").checkpoint()
    x = apart.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).alias("x")
    y = apart.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("y")
    same = reduce(Column.__and__, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in (*one_band, "block")])
    across = same & (F.col("x.label") < F.col("y.label")) & may_be_alike("x", "y", int(similarity * 100))
    rest = x.join(y, across).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    groups = components.connected_components(groups.select("node", "component").union(alike(rest)))
    nodes = members.join(classes.select("_class", "node"), "_class", "left")
    return nodes.join(groups, "node", "left").select(key, F.coalesce("component", "node", key).alias("group_id"))


def shingle_sets(docs: DataFrame, key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """Every text's distinct shingle hashes."""

    def run(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        hashes, bounds = shingles(texts, words)
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=[key, "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, "text"), run, f"`{key}` {kind}, shingles array<long>")
