"""Link documents whose sets of word n-grams are alike, by a size-aware heavy-light join.

Two sets of sizes s and t reach a Jaccard similarity J only if they share
ceil(J * (s + t) / (1 + J)) members.

* Light sets are small: all their subsets of that fixed size are enumerated.  Sets that have
  such a subset in common are alike, so that a whole list of them is linked without comparing
  any two.
* Heavy sets are large and would have too many subsets.  Their members are dealt into parts by
  hash, about as many as the members in which two alike sets can differ, so that each part has
  a chance of over a third to be the same in both.  Every set lists 64 parts of two members or
  more, dealing anew where one dealing has fewer.  Alike sets have none in common with a
  probability below 1e-10, and a long text has no more lists than a short one.  The lists are
  scanned: every set is compared with the list's first, last and most copied set, and then only
  sets not yet connected are compared.  These lists stay short where lists of single n-grams
  would not, as a common passage hardly ever fills a whole part of two different documents.

The boundary lies where a set has more subsets to enumerate than parts to scan.
Equal sets count as one throughout, and no list is ever turned into all its pairs.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.components import connected_components
from panelkpi.llm.text import BASE, map_texts, mix, read_table, shingles
from panelkpi.operators.joins import broadcast_if_small
from panelkpi.session import checkpoint_dir

PARTS = 64  # listed of every heavy set on each of its levels
LEAST_MEMBERS = 2  # of a listed part
LEVEL_RATIO = 1.6
SKETCH_WORDS = 16
HEAVY, ONE_SIZE, TWO_SIZES = 0, 1, 2


def needed_overlap(s: int, t: int, percent: int) -> int:
    """Members that sets of sizes ``s`` and ``t`` must share: 100 * shared >= percent * union."""
    return -(-percent * (s + t) // (100 + percent))


@lru_cache
def light_partners(s: int, percent: int) -> tuple[tuple[int, int], ...]:
    """Sizes that a set of size ``s`` can be alike with, and the members it leaves out for each."""
    sizes = range(-(-s * percent // 100), s * 100 // percent + 1)
    found = ((t, s - needed_overlap(s, t, percent)) for t in sizes if needed_overlap(s, t, percent) <= min(s, t))
    return tuple((t, out) for t, out in found if t != s or out)


@lru_cache
def levels(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each level of heavy sets, and the number of parts that one dealing makes on it."""
    first = [1]
    while first[-1] <= largest * 100 // percent:
        first.append(max(first[-1] + 1, int(first[-1] * LEVEL_RATIO)))
    edges = np.array(first)
    return edges[:-1], 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent) + 1


@lru_cache
def boundary(percent: int) -> int:
    """The largest size that has no more subsets than parts."""
    s = 1
    while True:
        if sum(comb(s + 1, out) for _, out in light_partners(s + 1, percent)) > PARTS:
            return s
        s += 1


def _light_keys(members: np.ndarray, percent: int, limit: int) -> list[tuple[int, int]]:
    """Key and kind of every subset through which a small set can be linked."""
    keys, values, size = [], members.tolist(), len(members)
    total = sum(values)
    for t, out in light_partners(size, percent):
        if t > limit:
            continue
        low, high = sorted((size, t))
        kind = ONE_SIZE if low == high else TWO_SIZES
        salt = (low << 20 | high) * 0x9E3779B97F4A7C15
        keys += [((total - sum(left)) ^ salt, kind) for left in combinations(values, out)]
    return [(key & (1 << 64) - 1, kind) for key, kind in keys]


def _heavy_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the listed parts of large sets, and the place of the set each belongs to."""
    sizes = np.array([len(s) for s in sets])
    first, parts = levels(percent, int(sizes.max()))
    own = np.searchsorted(first, sizes, side="right") - 1
    up = np.flatnonzero((own + 1 < len(first)) & (sizes * 100 // percent >= first[np.minimum(own + 1, len(first) - 1)]))
    owner, level = np.concatenate((np.arange(len(sets)), up)), np.concatenate((own, own[up] + 1))
    dealings = -(-PARTS // parts[level])
    entry = np.repeat(np.arange(len(owner)), dealings)
    dealing = np.arange(len(entry)) - np.repeat(np.cumsum(dealings) - dealings, dealings)
    length = sizes[owner[entry]]
    members = np.concatenate([sets[i] for i in owner[entry]])
    hashes = mix(members + np.repeat(dealing.astype(np.uint64) * np.uint64(BASE), length))
    count = parts[level[entry]]
    part = ((hashes >> np.uint64(32)) * np.repeat(count, length).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    part += np.repeat(dealing * count, length)
    listed = part < PARTS
    slot = (np.repeat(entry * PARTS, length) + part)[listed]
    sums = np.zeros(len(owner) * PARTS, dtype=np.uint64)
    np.add.at(sums, slot, hashes[listed])
    filled = np.flatnonzero(np.bincount(slot, minlength=len(sums)) >= LEAST_MEMBERS)
    place = (filled % PARTS + (level[filled // PARTS] << 32)).astype(np.uint64)
    return mix(sums[filled] + mix(place)), owner[filled // PARTS]


def _distinct(texts: list[bytes], words: int) -> list[np.ndarray]:
    hashes, bounds = shingles(texts, words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def _node(members: np.ndarray) -> np.uint64:
    """The id of a set: equal sets have equal ids."""
    return mix(np.array([mix(members).sum(dtype=np.uint64) + np.uint64(len(members))]))[0]


def document_sets(docs: DataFrame, words: int, key: str) -> DataFrame:
    """Every document's set: its id ``node`` (null if the set is empty), size, and sketch.

    A sketch is the parity of the set's members by hash; sets differ in at least as many
    members as their sketches do in bits.
    """
    bits = 64 * SKETCH_WORDS

    def run(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        sets = _distinct(texts, words)
        nodes = np.array([_node(s) for s in sets], dtype=np.uint64).view(np.int64)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        sketches = [np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).view(np.int64) for s in sets]
        columns = [part.column(0), pa.array(nodes, mask=sizes == 0), pa.array(sizes), pa.array(sketches, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names=[key, "node", "n_shingles", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, "text"), run, f"`{key}` {kind}, node long, n_shingles long, sketch array<long>")


def list_entries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row for every list that a document's set belongs to: ``key``, ``node`` and ``tag`` (kind and size)."""
    limit = boundary(percent)

    def run(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        sets = [s for s in _distinct(texts, words) if len(s)]
        nodes = np.array([_node(s) for s in sets], dtype=np.uint64)
        heavy = [i for i, s in enumerate(sets) if len(s) * 100 // percent > limit]
        keys, owner = _heavy_keys([sets[i] for i in heavy], percent) if heavy else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        light = [(k, i, kind + 4 * len(s)) for i, s in enumerate(sets) if len(s) <= limit for k, kind in _light_keys(s, percent, limit)]
        more, at, tag = (np.array(c, dtype=d) for c, d in zip(zip(*light), (np.uint64, np.int64, np.int64))) if light else ([], [], [])
        key = np.concatenate((keys, more)).astype(np.uint64)
        node = nodes[np.concatenate((np.array(heavy, dtype=np.int64)[owner], at)).astype(np.int64)]
        tags = np.concatenate((np.zeros(len(keys), np.int64), tag)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), node.view(np.int64), tags)], names=["key", "node", "tag"])

    return map_texts(docs.select("text"), run, "key long, node long, tag long")


def _members(docs: DataFrame, words: int) -> DataFrame:
    """Every document's set with its members."""

    def run(part: pa.Table, texts: list[bytes]) -> pa.RecordBatch:
        sets = _distinct(texts, words)
        nodes = np.array([_node(s) for s in sets], dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "members"])

    return map_texts(docs.select("text"), run, "node long, members array<long>")


def _difference(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return reduce(Column.__add__, [F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SKETCH_WORDS)])


def may_be_alike(a: str, b: str, percent: int) -> Column:
    """False only if two sketches differ in more places than alike sets can."""
    return _difference(a, b) * (100 + percent) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent)


def _alike(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity exactly.

    Only the sets in ``pairs`` are made, from one document each.  Each ``a`` takes its set to
    where the set of ``b`` is, so that only one side of the pairs is moved more than once.
    """
    key = docs.columns[0]
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def side(name: str) -> DataFrame:
        wanted = sets.join(broadcast_if_small(pairs.select(F.col(name).alias("node")).distinct()), "node", "left_semi")
        chosen = docs.join(broadcast_if_small(wanted.select(F.col("first").alias("_first"))), F.col(key) == F.col("_first"), "left_semi")
        return _members(chosen, words).select(F.col("node").alias(name), F.col("members").alias(f"set_{name}"))

    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = side("a").join(broadcast_if_small(pairs), "a").join(side("b"), "b")
    return both.where(shared * (100 + percent) >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def link_documents(docs: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id") -> DataFrame:
    """Groups of documents connected by Jaccard similarities of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``key``, ``n_shingles`` (distinct runs of ``words``
    words; a shorter text is one run) and ``component_id``, the smallest key that can be
    reached by links.  Null and blank texts have no shingles and link with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(key, "text")
    documents = document_sets(docs, words, key).checkpoint()
    sets = documents.where("node is not null").groupBy("node").agg(
        F.min(key).alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("n_shingles").alias("size"), F.any_value("sketch").alias("sketch")
    ).checkpoint()
    sketches = sets.select("node", "sketch", "size")
    one_list = Window.partitionBy("key")
    entries = list_entries(docs, words, percent).withColumns(
        {"low": F.min("node").over(one_list), "high": F.max("node").over(one_list), "sizes": F.min("tag").over(one_list) != F.max("tag").over(one_list)}
    )
    lists = entries.where("low != high").distinct().checkpoint()
    kind = F.col("tag").bitwiseAND(F.lit(3))
    light = lists.where((kind == ONE_SIZE) | ((kind == TWO_SIZES) & F.col("sizes"))).select(F.col("node").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    heavy = lists.where(kind == HEAVY).join(sets.select("node", "copies"), "node").withColumn("central", F.max(F.struct("copies", "node")).over(one_list)["node"])

    ends = heavy.select(F.col("node").alias("a"), F.explode(F.array("low", "high", "central")).alias("b")).where("a != b").distinct()
    near = ends.join(sketches.alias("x"), F.col("a") == F.col("x.node")).join(sketches.alias("y"), F.col("b") == F.col("y.node")).where(may_be_alike("x", "y", percent))
    nearest = near.groupBy("a").agg(F.min_by("b", F.struct(_difference("x", "y"), "b")).alias("b"))
    links = _alike(nearest, docs, sets, words, percent).union(light).checkpoint()

    # What the ends of the lists left apart: compare only across groups found so far.
    groups = connected_components(links)
    labelled = heavy.select("key", "node").join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    apart = labelled.withColumns({"least": F.min("label").over(one_list), "most": F.max("label").over(one_list)}).where("least != most").select("key", "label", "node")
    sides = apart.join(sketches, "node")
    across = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label")) & may_be_alike("x", "y", percent)
    rest = sides.alias("x").join(sides.alias("y"), across).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    groups = connected_components(groups.select("node", "component").union(_alike(rest, docs, sets, words, percent)))

    labelled = documents.select(key, "node", "n_shingles").join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min(key).alias("smallest"))
    return labelled.join(smallest, "label", "left").select(key, "n_shingles", F.coalesce("smallest", key).alias("component_id"))


def link_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share at least nine tenths of their three-word runs."""
    return link_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
