"""Pack tokenised documents into as few fixed-length training sequences as possible.

Sequences are filled greedily, always with the longest document that still fits; then the
shortest document of the sequence is exchanged for two others if those fill the gap better.
Documents of equal length are interchangeable, so the packing is worked out on the number of
documents of each length, as recipes (which lengths go together) with a repeat count.  The
recipes are few, however many documents there are; the documents then find their places by
their number among those of their length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkpi.llm.text import read_table, row_type
from panelkpi.session import checkpoint_dir

SEQUENCE_TOKENS = 1024
SALTS = 64  # documents of one length are numbered in so many groups, as one length may be very common
CACHED_WORDS = 400_000
BLOCK_BYTES = 1 << 25  # pieces that a task holds at once to pack them where they are
# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece int, start long, length long, ids binary"
PLACES = "sequence_id long, offset long"
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary, with the ids of whole words remembered.

    Words that follow a single space are encoded on their own, which gives the same ids as
    encoding the text at once; texts with other spacing, and those that hold a special
    token's name, are encoded at once.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()) or r"(?!)")
        unicode_of = _byte_letters()
        ranks = {bytes(unicode_of[c] for c in word): i for word, i in self.whole.get_vocab(with_added_tokens=False).items() if all(c in unicode_of for c in word) and not self.special.fullmatch(word)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self.special.search(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *words = text.split(" ")
        if not all(words) or first[-1:].isspace() or any(map(str.isspace, map(_first, words))):
            return self._ids(text)
        known = self.known
        try:
            return self._ids(first) + b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._ids(" " + w)
            return self._ids(first) + b"".join([known[w] for w in words])

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()


def _first(word: str) -> str:
    return word[0]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 2, most: int = SEQUENCE_TOKENS, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Token ids of every whole text with ``end_id`` after them, cut only if longer than ``most``.

    Returns the columns ``keep`` with ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  All pieces but the first are full;
    null counts as an empty text, which is the end id alone.  ``vocabulary`` is the path of a
    byte-level BPE vocabulary on every executor.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    return rows.mapInArrow(_cut_into_pieces(vocabulary, end_id, most, keep), f"{row_type(docs.select(*keep))}, {PIECES}")


def _cut_into_pieces(vocabulary: str, end_id: int, most: int, keep: tuple[str, ...]) -> Step:
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(vocabulary)
        for batch in batches:
            at, piece, start, length, ids = [], [], [], [], []
            for i, value in enumerate(batch.column(len(keep))):
                data = tokenizer.encode(value.as_py() or "") + end
                n = len(data) // 4
                edges = [0, *range(n % most or most, n + 1, most)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    at.append(i), piece.append(k), start.append(a), length.append(b - a), ids.append(data[4 * a : 4 * b])
                if len(ids) >= 2000 or i == batch.num_rows - 1:
                    kept = [batch.column(c).take(pa.array(at, pa.int64())) for c in range(len(keep))]
                    made = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(kept + made, names=[*keep, "piece", "start", "length", "ids"])
                    at, piece, start, length, ids = [], [], [], [], []

    return run


def packing_recipes(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Recipes (repeats, lengths) that place ``counts`` documents of each length in sequences.

    One recipe is repeated for as long as its documents last, so that there are hardly more
    recipes than lengths, and the work does not depend on the number of documents.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        if not 0 < length <= capacity:
            raise ValueError(f"a document of {length} tokens does not fit in {capacity}")
        left[length] = n
    recipes = []
    while (sizes := np.flatnonzero(left)).size:
        chosen, gap = [], capacity
        spare = left.copy()
        while (fits := sizes[(sizes <= gap) & (spare[sizes] > 0)]).size:
            chosen.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap and len(chosen) > 1 and (pair := _best_two(spare, gap + chosen[-1], chosen[-1])):
            chosen[-1:] = pair
        used = {c: chosen.count(c) for c in chosen}
        repeats = int(min(left[c] // n for c, n in used.items()))
        for c, n in used.items():
            left[c] -= n * repeats
        recipes.append((repeats, chosen))
    return recipes


def _best_two(spare: np.ndarray, room: int, beaten: int) -> list[int] | None:
    """The two unpacked lengths with the largest sum up to ``room`` and above ``beaten``."""
    free = spare[: room + 1] > 0
    lengths = np.flatnonzero(free)
    if not lengths.size:
        return None
    # For each length, the longest partner that still fits; a length pairs with itself only if two are left.
    longest = np.maximum.accumulate(np.where(free, np.arange(room + 1), 0))
    partner = longest[room - lengths]
    alone = (partner == lengths) & (spare[lengths] < 2)
    partner = np.where(alone, np.where(lengths > 0, longest[np.maximum(lengths - 1, 0)], 0), partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return sorted((int(lengths[best]), int(partner[best])), reverse=True) if total[best] > beaten else None


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the sequence that each is in and its place there.

    ``pieces`` needs ``length`` (1 to ``capacity``) and the columns ``order``; all its columns
    are kept, and ``sequence_id`` and ``offset`` are added.  Pieces of one sequence follow each
    other without a gap from offset 0.  Repeated rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    salt = F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int")
    numbered = pieces.withColumn("_salt", salt).withColumn("_n", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1).checkpoint()
    groups = sorted(map(tuple, numbered.groupBy("length", "_salt").count().collect()))  # at most capacity * SALTS rows
    counts: dict[int, int] = {}
    before = []
    for length, group, n in groups:
        before.append((length, group, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n
    # For each length, runs of document numbers: where the run starts, the sequences and the offset it fills.
    runs: dict[int, list[tuple[int, int, int]]] = {}
    used = dict.fromkeys(counts, 0)
    sequence = 0
    for repeats, lengths in packing_recipes(counts, capacity):
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    first = {(length, group): n for length, group, n in before}
    table = {length: tuple(np.array(r, dtype=np.int64).T) for length, r in runs.items()}
    shared = spark.sparkContext.broadcast((first, table))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, table = shared.value
        for rows in batches:
            sequence_id, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for (length, group), at in rows.groupby(["length", "_salt"]).indices.items():
                number = rows["_n"].to_numpy()[at] + first[length, group]
                starts, sequences, offsets = table[length]
                run = np.searchsorted(starts, number, side="right") - 1
                sequence_id[at] = sequences[run] + number - starts[run]
                offset[at] = offsets[run]
            yield rows.drop(columns=["_salt", "_n"]).assign(sequence_id=sequence_id, offset=offset)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInPandas(place, f"{kept}, sequence_id long, offset long")


def pack_blocks(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``pieces`` packed where they lie, in blocks of about ``block_bytes``, without moving any row between tasks.

    For pieces that carry their tokens: the result is as from ``pack``, but a sequence never
    crosses a block, and its pieces follow each other in the output, so that a reader gets whole
    sequences from one file.  Each block may end with a few sequences that more pieces would have
    filled.  ``pieces`` needs ``length``; all its columns are kept, and null or repeated values in
    the others are as good as any.
    """
    return pieces.mapInArrow(_fill_blocks(capacity, block_bytes), f"{row_type(pieces)}, {PLACES}")


def pack_texts(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``pack_blocks`` of the ``token_pieces`` of whole texts, in one step, so that token ids stay in one process."""
    rows = docs.select(*keep, F.col(text).alias("_text"))
    cut, fill = _cut_into_pieces(vocabulary, end_id, capacity, keep), _fill_blocks(capacity, BLOCK_BYTES)
    return rows.mapInArrow(lambda batches: fill(cut(batches)), f"{row_type(docs.select(*keep))}, {PIECES}, {PLACES}")


def _fill_blocks(capacity: int, block_bytes: int) -> Step:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40  # more sequences than a task can hold
        for block in _blocks(batches, block_bytes):
            sequence, offset = block_places(block.column("length").to_numpy(), capacity)
            order = np.lexsort((offset, sequence))
            made = [pa.array(first + sequence), pa.array(offset)]
            packed = pa.RecordBatch.from_arrays([*block.columns, *made], names=[*block.schema.names, "sequence_id", "offset"])
            for i in range(0, len(order), 2000):
                yield packed.take(pa.array(order[i : i + 2000]))
            first += int(sequence.max()) + 1

    return run


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Batches joined until they hold ``most`` bytes; the last block may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) >= most:
            block, held = pa.concat_batches(held), []
            yield block
    if held:
        yield pa.concat_batches(held)


def block_places(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset of every piece, given the pieces' lengths."""
    sizes, counts = np.unique(lengths, return_counts=True)
    by_length = np.argsort(lengths, kind="stable")
    unplaced = dict(zip(sizes.tolist(), np.split(by_length, np.cumsum(counts)[:-1])))
    sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
    number = 0
    for repeats, recipe in packing_recipes(dict(zip(sizes.tolist(), counts.tolist())), capacity):
        filled = 0
        for length in recipe:
            rows, unplaced[length] = np.split(unplaced[length], [repeats])
            sequence[rows] = np.arange(number, number + repeats)
            offset[rows] = filled
            filled += length
        number += repeats
    return sequence, offset


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = token_pieces(docs, vocabulary_path()).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)
