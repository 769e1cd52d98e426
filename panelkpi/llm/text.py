"""Shared text handling: batches of whole texts, and hashed word shingles in numpy.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D), with A-Z
lower-cased.  A text's shingles are its runs of ``n`` consecutive words; a text with fewer
words has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 21  # text handled by numpy at once; bounds a task's working memory
WORD_SEPARATORS = "\t\n\x0b\x0c\r "


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_type(df: DataFrame) -> str:
    """The columns of ``df`` as the text of a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def word_count(text: Column) -> Column:
    """Number of words in a text column as a long; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_SEPARATORS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).cast("long")


def map_texts(df: DataFrame, fn: Callable[[pa.Table, list[bytes]], pa.RecordBatch], schema: str, text: str = "text") -> DataFrame:
    """Apply ``fn`` to pieces of ``df`` of about ``CHUNK_BYTES`` of text each, never splitting a text.

    ``fn`` gets the rows and their texts as UTF-8 (null as empty) and returns a record batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text)
            for part in text_chunks(batch, place):
                column = part.column(place)
                yield fn(part, [v or b"" for v in column.cast(_binary_like(column.type)).to_pylist()])

    return df.mapInArrow(run, schema)


def text_chunks(batch: pa.RecordBatch, place: int, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with up to ``most`` bytes of text in column ``place`` each, or with one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _binary_like(kind: pa.DataType) -> pa.DataType:
    return pa.large_binary() if pa.types.is_large_string(kind) else pa.binary()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    values = np.full(1 << bits, base, dtype=np.uint64)
    values[0] = 1
    return np.cumprod(values)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return _powers(base, max(21, int(n).bit_length()))[:n]


def prefix_hash(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Prefix sums that give the hash of any ``data[i:j]`` as ``span_hash(prefix, i, j)``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    return (prefix[stop] - prefix[start]) * powers(pow(BASE, -1, 1 << 64), len(prefix))[start]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return byte_codes()[fold], space


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and each text's bounds in them (one more than texts)."""
    codes, space = _tables()
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    blank = space[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    start, stop = edge[0::2], edge[1::2]
    words = mix(span_hash(prefix_hash(data, codes), start, stop))
    last = np.searchsorted(start, ends)
    first = np.concatenate(([0], last[:-1]))
    count = last - first
    sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    at = np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(count, n), sizes)
    total = length.astype(np.uint64)
    short = bool((length < n).any())
    for k in range(n):
        term = words[np.minimum(at + k, len(words) - 1)] * factors[k] if len(words) else total
        total = total + (np.where(length > k, term, np.uint64(0)) if short else term)
    return mix(total), bounds


def sorted_groups(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Groups of rows that follow each other with equal first ``keys`` columns, across batches.

    Missing values in these columns must have been replaced before.
    """
    key, rows = None, []
    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            if row[:keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:keys], []
            rows.append(row)
    if rows:
        yield key, rows
