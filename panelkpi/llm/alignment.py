"""Align the tokens of two tokenizers over the same texts, and find which tokens stand for each other.

Both tokenizers cut the same bytes.  All tokens are sorted by where they start; a new group
begins where a token starts at the furthest end reached before it, so groups are the shortest
stretches that both tokenizers cut alike.  Within a group every overlapping pair of tokens is a
link.  How many documents of the corpus link a pair of ids tells how well one id translates the
other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkpi.llm.packing import ByteTokenizer, vocabulary_path
from panelkpi.llm.pieces import LONGEST_KNOWN, SPACE, model_path, piece_coder
from panelkpi.llm.text import BASE, read_table, row_type, text_chunks
from panelkpi.session import output_dir

MOST_SHARED = 2_000_000  # so many pairs of ids, the most frequent ones, are sent to every executor
PAIR_BITS = 32
KNOWN_WORDS = 150_000
CHUNK_BYTES = 1 << 20  # of text or ids handled at once
COUNTED_AT_ONCE = 1_000_000
RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long, rare array<struct<pair: long, links: long>>"


class Tokenizers:
    """A byte-level vocabulary (A) and a SentencePiece model (B), with the ids of words that follow a space remembered."""

    def __init__(self, bytes_path: str, pieces_path: str):
        # Special tokens' names are plain text here, so only the plain encoding is used.
        self.a, self.b = ByteTokenizer(bytes_path).encoding, piece_coder(pieces_path)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        size = self.a.max_token_value + 1
        self.a_sizes, self.b_sizes = np.array([len(self._a_bytes(i)) for i in range(size)]), np.diff(self.b.edges)
        self.ids = max(size, self.b.size)
        # Every id with each separator that may stand before it: next of its kind, first B id, first A id, and first of all.
        self.written = [f"{sign}{i}" for sign in (",", "|", ";", "") for i in range(self.ids)]

    def _a_bytes(self, i: int) -> bytes:
        try:
            return self.a.decode_single_token_bytes(i)
        except KeyError:
            return b""

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of a space and each text by A and by B; none where B doesn't keep these bytes."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        whole: list[list[str] | None] = []
        new: set[str] = set()
        for text in texts:
            words = None
            if text and SPACE not in text and self.b.model.normalize(text) == SPACE + text.replace(" ", SPACE):
                words = text.split(" ")
                # A joins white space across words, so texts with more of it than single spaces are encoded at once.
                if not all(words) or any(map(str.isspace, map(itemgetter(0), words))):
                    words = [text]
                new.update(set(words).difference(self.known))
            whole.append(words)
        known, long = self.known, {}
        for word, ids in self._new(list(new)):
            (known if len(word) <= LONGEST_KNOWN else long)[word] = ids
        if long:
            known = known | long
        coded = []
        for words in whole:
            both = [known[w] for w in words] if words else []
            coded.append((b"".join([a for a, _ in both]), b"".join([b for _, b in both])))
        return coded

    def forget(self) -> None:
        """Free the memory that only encoding needs."""
        self.known.clear()
        self.b.known.clear()
        self.b.pairs.clear()

    def _new(self, words: list[str]) -> Iterator[tuple[str, tuple[bytes, bytes]]]:
        """The ids of new words by both tokenizers; whole texts with odd white space are among them."""
        simple = [w for w in words if " " not in w and not w[0].isspace() and not w[-1].isspace()]
        rest = list(set(words).difference(simple))
        ids = np.asarray(self.a.encode_to_numpy("".join([" " + w for w in simple])), np.int64)
        ends = np.cumsum([len(w.encode()) + 1 for w in simple])
        stops = (4 * (np.searchsorted(np.cumsum(self.a_sizes[ids]), ends) + 1)).tolist()
        data = ids.astype("<u4").tobytes()
        a = [data[i:j] for i, j in zip([0, *stops], stops)] + [np.asarray(self.a.encode_to_numpy(" " + w), "<u4").tobytes() for w in rest]
        pieces = dict(zip(simple, self.b.split(simple)))
        b = [pieces[w] for w in simple] + self.b.encode(rest)
        return zip(simple + rest, zip(a, b))


@lru_cache(maxsize=1)
def tokenizers(bytes_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(bytes_path, pieces_path)


class Aligned:
    """The tokens of several texts one after the other, with the bytes that each covers."""

    def __init__(self, both: Tokenizers, a: list[bytes], b: list[bytes]):
        self.a, self.b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (a, b))
        self.a_edges, self.b_edges = (np.cumsum([0, *(len(i) // 4 for i in ids)]) for ids in (a, b))
        self.a_end, self.b_end = np.cumsum(both.a_sizes[self.a]), np.cumsum(both.b_sizes[self.b])
        self.a_start, self.b_start = self.a_end - both.a_sizes[self.a], self.b_end - both.b_sizes[self.b]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in A and in B of every two tokens whose bytes overlap."""
        first = np.searchsorted(self.b_end, self.a_start, side="right")
        count = np.searchsorted(self.b_start, self.a_end, side="left") - first
        a = np.repeat(np.arange(len(self.a)), count)
        return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of the group that each A token and each B token is in."""
        start, end = np.concatenate((self.a_start, self.b_start)), np.concatenate((self.a_end, self.b_end))
        order = np.lexsort((start,))
        reached = np.maximum.accumulate(end[order])
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(start[order] >= np.concatenate(([0], reached[:-1]))) - 1
        return number[: len(self.a)], number[len(self.a) :]


class PairTable:
    """Values of pairs of ids, found by hashing: as many slots as make collisions rare."""

    def __init__(self, pairs: np.ndarray):
        self.bits = max(4, int(2 * len(pairs)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.pairs = pairs
        left, slot = np.arange(len(pairs)), self._slot(pairs)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            more = self.slots[slot] != left
            left, slot = left[more], (slot[more] + 1) % len(self.slots)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair among those of the table, or -1."""
        slot = self._slot(pairs)
        place = self.slots[slot]
        left = np.flatnonzero(place >= 0)
        while len(left := left[self.pairs[place[left]] != pairs[left]]):
            slot[left] = (slot[left] + 1) % len(self.slots)
            place[left] = self.slots[slot[left]]
            left = left[place[left] >= 0]
        return place


def encode_both(docs: DataFrame, bytes_path: str, pieces_path: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` with the ids ``a`` and ``b`` of every whole text, little-endian unsigned 32-bit.

    Texts that are null or empty, or of which the pieces don't give back every byte, have none.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(bytes_path, pieces_path)
        for batch in batches:
            for part in text_chunks(batch, len(keep), CHUNK_BYTES):
                a, b = zip(*both.encode([v or "" for v in part.column(len(keep)).to_pylist()]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=[*keep, "a", "b"])

    return rows.mapInArrow(run, f"{row_type(rows.drop('_text'))}, a binary, b binary")


def _aligned(batches: Iterator[pa.RecordBatch], both: Tokenizers, places: tuple[int, int]) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    both.forget()
    for batch in batches:
        for part in text_chunks(batch, places[0], CHUNK_BYTES):
            yield part, Aligned(both, *(part.column(p).to_pylist() for p in places))


def pair_counts(coded: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """For every linked pair of ids how many texts link it, and whether that is the most of its A id.

    ``coded`` has the ids ``a`` and ``b``.  Returns ``pair`` (the A id times 2**32, plus the B id),
    ``n`` and ``best``.  Counts are added up in every task before they are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(bytes_path, pieces_path)
        seen: list[np.ndarray] = []
        for _, rows in _aligned(batches, both, (0, 1)):
            a, b = rows.links()
            text = np.searchsorted(rows.a_edges, a, side="right")
            linked = np.sort((text * both.ids + rows.a[a]) * both.ids + rows.b[b])
            seen.append(linked[np.diff(linked, prepend=-1) > 0] % (both.ids * both.ids))
            if sum(map(len, seen)) > COUNTED_AT_ONCE:
                yield batch_of(seen, both)
                seen = []
        yield batch_of(seen, both)

    def batch_of(seen: list[np.ndarray], both: Tokenizers) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate([np.empty(0, np.int64), *seen]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array((pairs // both.ids << PAIR_BITS) + pairs % both.ids), pa.array(counts)], names=["pair", "n"])

    summed = coded.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))  # an A id has at most as many rows as B has ids
    return summed.select("pair", "n", (F.col("n") == most).alias("best"))


def align_texts(coded: DataFrame, counts: DataFrame, bytes_path: str, pieces_path: str, hashed: bool = False, most_shared: int = MOST_SHARED) -> DataFrame:
    """``coded`` without its ids, but with what its tokens have in common.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are numbers of tokens, groups and links;
    ``groups`` lists the ids of each group (``a1,a2|b1;a3|b2,b3``), or is that list's SHA-256 if
    ``hashed``; it is empty for texts without tokens.  ``n_best`` counts the links that are the
    most frequent ones of their A id in ``counts``, ties included, and ``count_sum`` adds up the
    counts of all links.

    The most frequent pairs, about ``most_shared``, are looked up where the texts are; only links of rarer
    pairs are joined with their counts, so no join key is frequent.
    """
    total = counts.count()
    floor = 0
    if total > most_shared:
        floor = counts.agg(F.percentile_approx("n", 1 - most_shared / total, 100_000)).first()[0]
    shared = counts.where(F.col("n") > floor).toArrow()
    table = coded.sparkSession.sparkContext.broadcast([shared[c].to_numpy() for c in ("pair", "n", "best")])
    keep = [c for c in coded.columns if c not in ("a", "b")]
    rows = coded.select(*keep, "a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(bytes_path, pieces_path)
        pairs, n, best = table.value
        places = PairTable(pairs)
        for part, rows in _aligned(batches, both, (len(keep), len(keep) + 1)):
            a, b = rows.links()
            link_edges = np.searchsorted(a, rows.a_edges)
            pair = (rows.a[a] << PAIR_BITS) + rows.b[b]
            at = places.find(pair)
            known = at >= 0
            text = np.repeat(np.arange(part.num_rows), np.diff(link_edges))
            sums = [np.bincount(text[known], v[at[known]], part.num_rows).astype(np.int64) for v in (best, n)]
            groups, written = _write_groups(rows, both, hashed)
            made = [np.diff(rows.a_edges), np.diff(rows.b_edges), groups, np.diff(link_edges)]
            rare = _listed(text[~known], pair[~known], part.num_rows)
            columns = [*map(pa.array, made), pa.array(written, pa.string()), *map(pa.array, sums), rare]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], names=[*keep, *(c.split()[0] for c in RESULT.split(", ", 7))])

    found = rows.mapInArrow(run, ", ".join(filter(None, [row_type(coded.select(*keep)), RESULT])))
    return found.drop("rare") if total <= most_shared else _with_rare(found, counts)


def _listed(text: np.ndarray, pair: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` texts its distinct pairs and how many links each has."""
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    first = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.diff(pair, prepend=-1).astype(bool))
    links = np.diff(first, append=len(text))
    items = pa.StructArray.from_arrays([pa.array(pair[first]), pa.array(links)], names=["pair", "links"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32()), items)


def _write_groups(rows: Aligned, both: Tokenizers, hashed: bool) -> tuple[np.ndarray, list[str]]:
    """For each text its number of groups, and their ids as text or as its hash."""
    a_group, b_group = rows.groups()
    n = a_group[-1] + 1 if len(a_group) else 0
    a_upto, b_upto = (np.concatenate(([0], np.cumsum(np.bincount(g, minlength=n)))) for g in (a_group, b_group))
    # A group's A ids stand before its B ids, and after all ids of the groups before it.
    a_place, b_place = np.arange(len(a_group)) + b_upto[a_group], np.arange(len(b_group)) + a_upto[b_group + 1]
    codes = np.empty(len(a_group) + len(b_group), np.int64)
    codes[a_place], codes[b_place] = rows.a, rows.b
    codes[a_upto[1:] + b_upto[:-1]] += both.ids
    codes[a_upto[:-1] + b_upto[:-1]] += 2 * both.ids
    edges = rows.a_edges + rows.b_edges
    codes[edges[:-1][np.diff(edges) > 0]] += both.ids
    words = list(map(both.written.__getitem__, codes.tolist()))
    texts = ["".join(words[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    before = np.searchsorted(a_upto, rows.a_edges)
    return np.diff(before), [hashlib.sha256(t.encode()).hexdigest() if t and hashed else t for t in texts]


def _with_rare(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the counts of the links that were not looked up."""
    spark = found.sparkSession
    path = output_dir(spark, "aligned")
    found.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    links = found.select("_row", F.explode("rare").alias("r")).select("_row", "r.*")
    sums = links.join(counts, "pair").groupBy("_row").agg(F.sum(F.col("best").cast("long") * F.col("links")).alias("_best"), F.sum(F.col("n") * F.col("links")).alias("_sum"))
    none = F.lit(0).cast("long")
    joined = found.drop("rare").join(sums, "_row", "left")
    added = {"n_best": F.col("n_best") + F.coalesce("_best", none), "count_sum": F.col("count_sum") + F.coalesce("_sum", none)}
    return joined.withColumns(added).drop("_row", "_best", "_sum")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document by both tokenizers match, with a checksum of its groups."""
    paths = vocabulary_path(), model_path()
    kept = output_dir(spark, "tokens")
    encode_both(read_table(spark, folder, "documents"), *paths).write.parquet(kept)
    coded = spark.read.parquet(kept)
    counts = pair_counts(coded, *paths).checkpoint()
    found = align_texts(coded, counts, *paths, hashed=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
