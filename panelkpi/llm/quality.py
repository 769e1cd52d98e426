"""Score the quality of texts by how well known good and known bad text compress them.

Two zstandard dictionaries are built, one from text labelled good and one from text labelled
bad.  A text like the good ones gets shorter with the first, one like the bad ones with the
second; the difference of both compressed sizes per byte of text is turned into the
probability that the text is good by a logistic curve fitted to labelled texts that neither
dictionary has seen.  Scores depend on the text alone.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from panelkpi.llm.text import read_table
from panelkpi.session import checkpoint_dir

PIECE_BYTES = 1024  # texts are compressed in pieces, so that what a long text repeats counts for little
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
THRESHOLD = 0.3
PER_CLASS = 4000  # a model is fitted to at most so many texts of each label


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False, write_checksum=False))
        return made

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -30, 30)))


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes that the good dictionary saves over the bad one per byte of the whole text; 0 for an empty one."""
    parts = pieces(text)
    good, bad = (sum(len(c.compress(p)) for p in parts) for c in compressors)
    return (bad - good) / sum(map(len, parts)) if parts else 0.0


def fit_quality_model(labelled: DataFrame, per_class: int = PER_CLASS, seed: int = 7, counts: dict[int, int] | None = None) -> QualityModel:
    """Fit a model to ``labelled`` (columns ``text`` and ``quality``, 1 for good and 0 for bad).

    At most ``per_class`` texts of each label are used, chosen by a hash of the text: half of them
    build the dictionary, half fit the curve, weighted so that both labels count as often as
    they occur; pass ``counts`` where ``labelled`` is a sample already.  At most eight pieces of a
    text go into a dictionary.  Rows without a text or label are ignored.  Raises ``ValueError`` if a label
    has too few texts to build a dictionary from.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("quality").isin(0, 1)).select("text", "quality")
    counts = counts or label_counts(rows)
    rng = random.Random(seed)
    dictionaries, scored = {}, []
    for label in (1, 0):
        chosen = rows.where(F.col("quality") == label).orderBy(F.xxhash64("text"), "text").limit(per_class).select("text")
        texts = [r.text for r in chosen.collect()]
        rng.shuffle(texts)
        cut = (len(texts) + 1) // 2
        parts = [p for t in texts[:cut] for p in _some(pieces(t), 8, rng)]
        dictionaries[label] = _dictionary(parts, label)
        scored += [(t, label, counts[label] / max(1, len(texts) - cut)) for t in texts[cut:]]
    model = QualityModel(dictionaries[1], dictionaries[0], 1.0, 0.0)
    compressors = model.compressors()
    x = np.array([size_difference(t, compressors) for t, _, _ in scored])
    y = np.array([label for _, label, _ in scored], dtype=float)
    slope, intercept = _logistic(x, y, np.array([w for _, _, w in scored]))
    return QualityModel(dictionaries[1], dictionaries[0], slope, intercept)


def label_counts(labels: DataFrame) -> dict[int, int]:
    return {r.quality: r.n for r in labels.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}


def _some(parts: list[bytes], most: int, rng: random.Random) -> list[bytes]:
    return rng.sample(parts, min(most, len(parts)))


def _dictionary(parts: list[bytes], label: int) -> bytes:
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, parts)) // 4))
    try:
        return zstandard.train_dictionary(size, parts, level=LEVEL).as_bytes()
    except zstandard.ZstdError as error:
        raise ValueError(f"too little text with quality {label} to build a dictionary from: {len(parts)} pieces") from error


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Weighted logistic regression on one variable by Newton's method, lightly regularised."""
    scale = float(np.abs(x).mean()) or 1.0
    design = np.column_stack((x / scale, np.ones(len(x))))
    weight = weight / weight.mean()
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - np.array([0.1, 0.0]) * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([0.1, 1e-6])
        step = np.linalg.solve(hessian, gradient)
        beta = beta + step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text is good; null and empty texts score as no evidence."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.compressors()
        for texts in batches:
            yield texts.map(lambda t: size_difference(t, compressors), na_action=None).astype(float).pipe(model.probability)

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that a model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def corpus_model(spark: SparkSession, folder: str, documents: DataFrame | None = None, per_class: int = PER_CLASS) -> QualityModel:
    """A model fitted to the labelled documents of a folder, without those held out.

    At most ``per_class`` documents of each label are chosen from the labels alone, so that only
    their texts are read and no text is shuffled.
    """
    documents = read_table(spark, folder, "documents") if documents is None else documents
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    one, other = (labels.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (1, 0))
    checkpoint_dir(spark)
    chosen = documents.select("doc_id", "text").join(F.broadcast(one.unionByName(other)), "doc_id").select("text", "quality").checkpoint()
    return fit_quality_model(chosen, per_class, counts=label_counts(labels))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it counts as good."""
    model = corpus_model(spark, folder)
    scored = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
