"""Exact top-k search by inner product, reading sorted lists of components from the top.

The candidates lie in blocks.  In each block every component has a list of the candidates,
sorted by value.  All queries read all lists to the same depth, from the end that scores
highest for them.  What a candidate's unread components can still add is limited by the last
value read, and at least what the far end of the list adds: that gives an upper and a lower
bound of every score.  Candidates whose upper bound is below the k-th best lower bound drop
out; when few are left, or the lists are read to the end, the scores of those left are resolved.
No value is looked up out of order before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.text import read_table

BLOCK = 4096
QUERY_BLOCK = 1024
DEPTHS = (0.5, 0.75, 0.9)  # shares of the lists after which the bounds are compared
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and floor(scale * component) of every vector; vectors null or with null or non-finite parts are left out."""
    parts = F.col(vector)
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(parts.isNotNull() & ~bad).select(F.col(key).alias("id"), F.transform(parts, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows gathered into blocks of vectors of one length: ids and a matrix as binary."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                for i in range(0, len(part), size):
                    some = part.iloc[i : i + size]
                    matrix = np.array(some["vector"].tolist(), dtype="<i8").reshape(len(some), width)
                    yield pd.DataFrame({"width": [width], "ids": [some["id"].to_numpy("<i8").tobytes()], "matrix": [matrix.tobytes()]})

    return rows.mapInPandas(run, "width int, ids binary, matrix binary")


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best rows of the block (place of the query, ids, scores), without itself."""
    n, width = block.shape
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * max(1, width)
    if limit >= 2**52:  # too large for exact floating-point sums: score every row in integers
        for i, q in enumerate(queries):
            yield _resolved(i, q, query_ids[i], block, ids, np.arange(n), k)
        return
    kind = np.float32 if limit < 2**22 else np.float64
    x = block.astype(kind)
    up, down = np.maximum(queries, 0).astype(kind).T, np.minimum(queries, 0).astype(kind).T
    order = np.argsort(-block, axis=0, kind="stable")
    lists = np.take_along_axis(x, order, axis=0)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    own = query_ids[None, :] == ids[:, None]
    alive = ~own
    for depth in (max(1, int(n * d)) for d in DEPTHS):
        if n <= 4 * k:
            break
        top, bottom = place < depth, place >= n - depth
        known = np.where(top, x, 0) @ up + np.where(bottom, x, 0) @ down
        # Components not read yet lie between the last value read and the far end of their list.
        most = known + np.where(top, 0, lists[depth - 1]) @ up + np.where(bottom, 0, lists[n - depth]) @ down
        least = known + np.where(top, 0, lists[-1]) @ up + np.where(bottom, 0, lists[0]) @ down
        least[own] = -np.inf
        floor = np.partition(least, n - k, axis=0)[n - k]
        alive = (most >= floor) & ~own
        if alive.sum() <= 8 * k * len(queries):
            break
    if alive.mean() > 0.05:  # most are left: resolve all at once
        scores = x @ queries.astype(kind).T
        scores[~alive] = -np.inf
        few = min(k, n)
        edge = np.partition(scores, n - few, axis=0)[n - few]
        alive = (scores >= edge) & alive
    for i, q in enumerate(queries):
        yield _resolved(i, q, query_ids[i], block, ids, np.flatnonzero(alive[:, i]), k)


def _resolved(i: int, query: np.ndarray, own: int, block: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[int, np.ndarray, np.ndarray]:
    rows = rows[ids[rows] != own]
    scores = block[rows] @ query
    best = np.lexsort((ids[rows], -scores))[:k]
    return i, ids[rows][best], scores[best]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with the candidates other than itself.

    Both have ``id`` and ``vector`` (whole numbers).  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id; fewer candidates give fewer rows.
    Vectors of different lengths never meet.  Every block of queries meets every block of
    candidates, and only ``k`` rows of each query leave such a meeting.
    """
    spark = queries.sparkSession
    asked = _blocks(queries, QUERY_BLOCK).withColumnsRenamed({"ids": "query_ids", "matrix": "query_matrix"})
    # Fewer, fuller query blocks: the queries of all partitions meet before they are cut into blocks.
    pairs = _blocks(candidates, BLOCK).join(asked, "width").repartition(max(spark.sparkContext.defaultParallelism, 8))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                block, asked = (np.frombuffer(m, "<i8").reshape(-1, pair.width) for m in (pair.matrix, pair.query_matrix))
                ids, query_ids = np.frombuffer(pair.ids, "<i8"), np.frombuffer(pair.query_ids, "<i8")
                found = list(best_in_block(asked, query_ids, block, ids, k))
                counts = [len(f[1]) for f in found]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, counts), "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.mapInPandas(run, RESULT).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every_nth(key: Column, n: int) -> Column:
    return F.pmod(key, F.lit(n)) == 0


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50, among all others."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(every_nth(F.col("id"), 50)).repartition(1 + spark.sparkContext.defaultParallelism // 8), vectors)
