"""Find and remove long passages that occur more than once, in one or in several documents.

A passage counts as repeated if all its bytes lie in strings of ``length`` bytes that also start
elsewhere.  Instead of all suffixes of the corpus only those at anchors are sorted: in every
string of ``length`` bytes the 128 bytes with the smallest hash are its anchor, so that equal
strings have equal anchors at equal places.  Anchors that occur once are dropped.  For the
others, the suffixes that start there are put in order by deep-shallow sorting; neighbours in
that order share the longest prefixes, and with what they share before the anchor that tells
how far each occurrence is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.suffix_sort import common_prefix, deep_shallow_order
from panelkpi.llm.text import byte_codes, map_texts, mix, prefix_hash, read_table, sorted_groups, span_hash
from panelkpi.operators.joins import broadcast_if_small
from panelkpi.session import checkpoint_dir

LENGTH = 400
ANCHOR = 128
PART_BYTES = 1 << 18


def anchors(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text number, position, hash, bytes before and after, and context hash of every anchor.

    The context is all that a string of ``length`` bytes around the anchor can reach.  Texts are
    handled about ``PART_BYTES`` at a time; of a longer text every part also sees what strings
    around its own anchors reach, so that memory does not depend on the length of a text.
    """
    found, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for low in range(0, len(text), PART_BYTES):
            start = max(0, low - length)
            parts.append((number, start, low, text[start : low + PART_BYTES + length]))
            size += len(parts[-1][3])
            if size >= PART_BYTES:
                found.append(_anchors_of_parts(parts, length))
                parts, size = [], 0
    found.append(_anchors_of_parts(parts, length))
    return tuple(map(np.concatenate, zip(*found)))


def _anchors_of_parts(parts: list[tuple[int, int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of parts (text number, where the part starts, where its own anchors start, bytes)."""
    part, place, *rest = _anchors([p[3] for p in parts], length)
    number, start, low = (np.array([p[i] for p in parts], np.int64)[part] for i in range(3))
    place = place + start
    own = (place >= low) & (place < low + PART_BYTES)
    return tuple(x[own] for x in (number, place, *rest))


def _anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    reach = length - ANCHOR
    windows = len(data) - length + 1
    if windows <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    prefix = prefix_hash(data, byte_codes())
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = mix(span_hash(prefix, at, at + ANCHOR))
    # Half of the hash decides, then the place: among equal ones the first.
    bits = np.uint64((1 << 32) - 1)
    ranked = hashes & ~bits | at.astype(np.uint64)
    # Smallest value of each run of reach + 1 places, from running minima of blocks in both directions.
    width = reach + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    start = np.arange(windows)
    least = np.minimum(after[start], before[start + reach])
    text = np.searchsorted(ends, start, side="right")
    inside = start + length <= ends[np.minimum(text, len(ends) - 1)]
    place = (least[inside] & bits).astype(np.int64)
    place = place[np.flatnonzero(np.diff(place, prepend=-1))]
    text = np.searchsorted(ends, place, side="right")
    first = ends[text] - np.array([len(t) for t in texts])[text]
    left, right = np.minimum(place - first, reach), np.minimum(ends[text] - place, length)
    context = mix(span_hash(prefix, place - left, place + right) + (left * 1024 + right).astype(np.uint64))
    return text, place - first, hashes[place].view(np.int64), left, right, context.view(np.int64)


def repeated_extent(before: list[bytes], after: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far each occurrence of an anchor is repeated by others: bytes before and after its start.

    ``before`` are the bytes before the anchor, last first; ``after`` those from its start on.
    Both are (0, 0) if no other occurrence shares ``length`` bytes around the anchor.
    """
    forward, backward = _neighbours(after, ANCHOR), _neighbours(before, 0)
    return [(_furthest(i, backward, forward, after, length), _furthest(i, forward, backward, before, length)) for i in range(len(after))]


def _neighbours(texts: list[bytes], start: int) -> tuple[list[int], list[int], list[int], list[int]]:
    """Sorted order, place of each text in it, what neighbours share, and the most each text shares."""
    order = deep_shallow_order(texts, start)
    shared = [common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])]
    rank, most = [0] * len(texts), [0] * len(texts)
    for r, i in enumerate(order):
        rank[i] = r
        most[i] = max(shared[max(r - 1, 0) : r + 1], default=0)
    return order, rank, shared, most


def _furthest(i: int, side: tuple, other_side: tuple, others: list[bytes], length: int) -> int:
    """The most that text ``i`` shares on one side with any text that shares ``length`` on both together.

    Going away from it in sorted order, the common part never grows, so the first one counts.
    """
    order, rank, shared, _ = side
    limit, best = length - other_side[3][i], 0
    for step in (1, -1):
        at, common = rank[i], length
        while 0 <= at + step < len(order):
            common = min(common, shared[at if step > 0 else at - 1])
            if common < limit or common <= best:
                break
            at += step
            if common + common_prefix(others[i], others[order[at]]) >= length:
                best = common
                break
    return best


def repeated_spans(docs: DataFrame, length: int = LENGTH, key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (from, to in bytes; they may overlap) of documents with repeated passages."""
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def find(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        text, *numbers = anchors(texts, length)
        return pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), *(pa.array(x.astype(np.int64)) for x in numbers)], names=[key, *columns])

    columns = ["place", "anchor", "left", "right", "context"]
    found = map_texts(docs.select(key, "text"), find, f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in columns))
    same = Window.partitionBy("anchor")
    found = found.withColumns({"n": F.count(F.lit(1)).over(same), "varied": F.min("context").over(same) != F.max("context").over(same)}).where("n > 1").drop("n").checkpoint()

    # Equal contexts repeat each other in full; different ones of one anchor are compared, each once.
    contexts = found.where("varied").groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(key, "place", "left", "right")).alias("first"))
    contexts = contexts.select("anchor", "context", "n", "first.*").checkpoint()
    wanted = contexts.groupBy(F.col(key).alias("_key")).agg(F.collect_list(F.struct("anchor", "context", "place", "left", "right")).alias("wanted"))

    def cut(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        rows = [
            (w["anchor"], w["context"], text[w["place"] - w["left"] : w["place"]][::-1], text[w["place"] : w["place"] + w["right"]])
            for text, some in zip(texts, part.column(1).to_pylist())
            for w in some
        ]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["anchor", "context", "before", "after"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for (anchor,), rows in sorted_groups(batches, 1):
            rows = list({r[1]: r for r in rows}.values())
            extents = repeated_extent([bytes(r[2]) for r in rows], [bytes(r[3]) for r in rows], length)
            out += [(anchor, r[1], low, high) for r, (low, high) in zip(rows, extents) if low + high]
            if len(out) > 5000:
                yield pd.DataFrame(out, columns=["anchor", "context", "low", "high"])
                out = []
        yield pd.DataFrame(out, columns=["anchor", "context", "low", "high"])

    texts = docs.select(key, "text").join(broadcast_if_small(wanted), F.col(key) == F.col("_key")).select("text", "wanted")
    pieces = map_texts(texts, cut, "anchor long, context long, before binary, after binary")
    extents = pieces.repartition("anchor").sortWithinPartitions("anchor", "context").mapInPandas(compare, "anchor long, context long, low long, high long")
    full = contexts.where("n > 1").select("anchor", "context", F.lit(length).cast("long").alias("low"), F.lit(length).cast("long").alias("high"))
    extents = extents.union(full).groupBy("anchor", "context").agg(F.max("low").alias("low"), F.max("high").alias("high"))
    some = found.where("varied").join(extents, ["anchor", "context"]).select(key, "place", F.least("low", "left").alias("low"), F.least("high", "right").alias("high"))
    every = some.union(found.where("not varied").select(key, "place", "left", "right"))
    return every.groupBy(key).agg(F.collect_list(F.struct((F.col("place") - F.col("low")).alias("from"), (F.col("place") + F.col("high")).alias("to"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["from"], s["to"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id") -> DataFrame:
    """Every document's bytes outside repeated passages: ``key``, ``kept`` (binary), ``n_bytes``, ``removed``.

    ``removed`` lists the maximal removed runs.  Strings are compared within and across
    documents, never over their ends, and as they were before anything was removed; all
    occurrences go.  Null counts as an empty text, and texts shorter than ``length`` stay whole.
    """
    spans = broadcast_if_small(repeated_spans(docs, length, key).withColumnRenamed(key, "_key").checkpoint())
    kind = docs.schema[key].dataType.simpleString()

    def cut(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        runs = [merged(s) for s in part.column(2).to_pylist()]
        kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in r)], [*(s for s, _ in r), len(t)])) for t, r in zip(texts, runs)]
        removed = pa.array([[{"from": a, "to": b} for a, b in r] for r in runs], pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()), removed], names=[key, "kept", "n_bytes", "removed"])

    rows = docs.select(key, "text").join(spans, F.col(key) == F.col("_key"), "left").select(key, "text", "spans")
    return map_texts(rows, cut, f"`{key}` {kind}, kept binary, n_bytes long, removed array<struct<from:long,to:long>>")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without its repeated passages, as lengths and a digest."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
