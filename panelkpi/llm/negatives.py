"""Mine hard negatives: rows of another label that score high, but not too high, against an anchor.

Rows lie in parts, and every group of anchors visits every part.  There the rows are packed into an
R-tree by sort-tile-recursive packing: sorted and cut by one coordinate after the other until a
leaf's rows fill one box.  With the smallest and largest value of each coordinate a box bounds the
inner product with an anchor from both sides.  A best-first queue opens the most promising box
next; boxes outside the wanted scores are never opened, and the search ends when no box left can
hold a row as good as the last one found.  A row's label is one more coordinate of the boxes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.text import read_table
from panelkpi.session import checkpoint_dir

LEAF = 128
FANOUT = 16
PART_ROWS = 8192
GROUP_ANCHORS = 8192
EXACT = 2.0**52  # whole numbers up to here are exact in floating point


class BoxTree:
    """Rows of one length packed into boxes, level by level; level 0 holds the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        # The label and then the coordinates that vary most are cut first.
        by = [labels, *rows.T[np.argsort(-rows.var(axis=0), kind="stable")]]
        cut = list(_tiles(np.arange(len(ids)), by))
        order = np.concatenate(cut)
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.edges = np.cumsum([0, *map(len, cut)])
        values = np.column_stack((self.labels, self.rows))
        first = self.edges[:-1]
        low, high = np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            first = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            self.levels.append((low, high))

    def _open(self, level: int, nodes: slice, up: np.ndarray, down: np.ndarray, label: int, same: bool, least: float, most: float) -> Iterator[tuple]:
        """Entries for the queue of the boxes that may hold wanted rows."""
        low, high = (side[nodes] for side in self.levels[level])
        upper = high[:, 1:] @ up + low[:, 1:] @ down
        lower = low[:, 1:] @ up + high[:, 1:] @ down
        if same:
            labelled = (low[:, 0] <= label) & (label <= high[:, 0])
        else:
            labelled = (low[:, 0] != label) | (high[:, 0] != label)
        for i in np.flatnonzero(labelled & (upper >= least) & (lower <= most)).tolist():
            yield -min(float(upper[i]), most), level, nodes.start + i

    def best(self, anchor: int, vector: np.ndarray, label: int, same: bool, k: int, least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, other than the anchor, with the label (``same``) or another one.

        Only scores from ``least`` to ``most`` count; ties go to the smaller id.
        """
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        top = len(self.levels) - 1
        queue = list(self._open(top, slice(0, len(self.levels[top][0])), up, down, label, same, least, most))
        heapq.heapify(queue)
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(ids) == k and -bound < scores[-1]:  # an equal score may still have a smaller id
                break
            if level:
                for entry in self._open(level - 1, slice(node * FANOUT, (node + 1) * FANOUT), up, down, label, same, least, most):
                    heapq.heappush(queue, entry)
                continue
            leaf = slice(self.edges[node], self.edges[node + 1])
            found = self.rows[leaf] @ vector
            wanted = ((self.labels[leaf] == label) == same) & (found >= least) & (found <= most) & (self.ids[leaf] != anchor)
            if len(ids) == k:
                wanted &= found >= scores[-1]
            if wanted.any():
                ids, scores = np.concatenate((ids, self.ids[leaf][wanted])), np.concatenate((scores, found[wanted]))
                keep = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[keep], scores[keep]
        return ids, scores


def _tiles(rows: np.ndarray, by: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Sort-tile-recursive packing: sort by the first coordinate, cut into slabs, and go on in each with the next one."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not by:
        for i in range(0, len(rows), LEAF):
            yield rows[i : i + LEAF]
        return
    slabs = max(2, int(np.ceil(leaves ** (1 / len(by)))))
    size = -(-leaves // slabs) * LEAF
    order = rows[np.argsort(by[0][rows], kind="stable")]
    for i in range(0, len(rows), size):
        yield from _tiles(order[i : i + size], by[1:])


def _trees(rows: pd.DataFrame) -> dict[int, BoxTree]:
    """A tree for each length of vectors."""
    trees = {}
    for width, at in rows.groupby(rows["vector"].map(len)).indices.items():
        some = rows.iloc[at]
        matrix = np.array(some["vector"].tolist(), np.int64).reshape(len(some), width)
        exact = float(np.abs(matrix).max(initial=0)) ** 2 * max(width, 1) < EXACT
        trees[width] = BoxTree(some["id"].to_numpy(np.int64), some["label"].to_numpy(np.int64), matrix.astype(float) if exact else matrix.astype(object))
    return trees


def _meet(anchors: DataFrame, rows: DataFrame, find, schema: str) -> DataFrame:
    """Call ``find(anchor, tree)`` for every anchor and every part of ``rows``; it yields rows of ``schema``.

    A task gets one part and one group of anchors, both of limited size.
    """
    parts = rows.agg(F.max("part")).first()[0]
    if parts is None:
        return rows.sparkSession.createDataFrame([], schema)
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))
    everywhere = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts))))
    copied = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(some: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        trees = _trees(part) if len(some) else {}
        found = [row for anchor in some.itertuples(index=False) if (tree := trees.get(len(anchor.vector))) for row in find(anchor, tree)]
        return pd.DataFrame(found, columns=names)

    return everywhere.groupBy("part", "group").cogroup(copied.groupBy("part", "group")).applyInPandas(run, schema)


def _first(rows: DataFrame, k: int, score: str, other: str, *keys: str) -> DataFrame:
    """The ``k`` best rows of each key, numbered from 1; every part brought at most ``k``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives the highest-scoring rows of other labels within the score window.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers).  A row's score is its inner product
    with the anchor, which must fit in a long.  Positives are the anchor's best ``positives`` other rows of its label; negatives
    score from ``least_percent`` to ``most_percent`` of the positive's score, both included.  Ties go
    to the smaller id.  Fewer rows than asked for give fewer.  Rows with a null label or vector take
    no part, vectors of different lengths never meet, and an id that occurs more than once is one
    anchor.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    checkpoint_dir(rows.sparkSession)
    known = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select("id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("asks"))
    parts = max(1, -(-known.count() // PART_ROWS))
    # Dealt out one by one, so parts are equally large whatever the ids are.
    dealt = known.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")).checkpoint()
    anchors = dealt.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    dealt = dealt.drop("asks")

    def nearest(anchor, tree: BoxTree) -> Iterator[tuple]:
        ids, scores = tree.best(anchor.id, np.asarray(anchor.vector, tree.rows.dtype), anchor.label, True, positives)
        return zip([anchor.id] * len(ids), ids.tolist(), map(int, scores))

    best = _first(_meet(anchors, dealt, nearest, "anchor_id long, positive_id long, positive_score long"), positives, "positive_score", "positive_id", "anchor_id")
    wanted = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asked = anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()

    def below(anchor, tree: BoxTree) -> Iterator[tuple]:
        vector = np.asarray(anchor.vector, tree.rows.dtype)
        for positive in anchor.positives:
            score = int(positive["positive_score"])
            least, most = -(-least_percent * score // 100), most_percent * score // 100
            if least <= most:
                ids, scores = tree.best(anchor.id, vector, anchor.label, False, negatives, least, most)
                yield from ((anchor.id, positive["positive_id"], int(positive["rank"]), i, score, int(s)) for i, s in zip(ids.tolist(), scores))

    found = _meet(asked, dealt, below, "anchor_id long, positive_id long, place int, negative_id long, positive_score long, negative_score long")
    return _first(found, negatives, "negative_score", "negative_id", "anchor_id", "place").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_vectors(vectors: DataFrame, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``label`` and floor(scale * component) of every vector; those with a null or non-finite part are left out."""
    parts = F.col(vector)
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(parts.isNotNull() & ~bad).select(F.col(key).alias("id"), "label", F.transform(parts, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row counts as mislabelled and moves to the next label."""
    rows = whole_vectors(read_table(spark, folder, "embeddings"))
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("id") % 100 == 0)
