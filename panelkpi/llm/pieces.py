"""Encode texts with a SentencePiece model of the merge (BPE) type, and decode them.

Such a model merges neighbouring pieces by their scores, best first.  The same pieces are found
from left to right: always take the longest piece that matches (an Aho-Corasick automaton finds
them all at once), keep it if it is compatible with the piece before it, that is, if merging the
two pieces' characters anew gives these two pieces, and otherwise try its shorter prefixes.  A
place from which nothing fits is marked as failed and never tried again.  Pieces that are
compatible pair by pair are those of the whole text.

No piece holds a space after another character, nor a character that the vocabulary lacks, so
texts are cut there; the pieces of words seen before are remembered.  Characters that the
vocabulary lacks become one id for each of their bytes.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.llm.text import read_table, row_type, text_chunks

SPACE = "▁"  # stands for a space in a model's pieces
END = "\0"  # ends a word; in no piece
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NEVER = float("-inf")
NONE = -1  # stands for no piece
RECENT_PAIRS = 1 << 21
SPREAD = 0x9E3779B97F4A7
KNOWN_WORDS = 250_000
KNOWN_PAIRS = 300_000
FEW_WORDS = 24  # so few words are split one by one
LONGEST_KNOWN = 64  # longer words are not remembered


class PieceCoder:
    """Ids of texts, and texts of ids, by a merge-type SentencePiece model.

    New words are split all at once: every step tries one piece of each of them.  Letters that
    occur in pieces but are none themselves get numbers above the vocabulary while a word is
    split, and become bytes in its ids.
    """

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = size = model.get_piece_size()
        plain = {model.id_to_piece(i): i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) or END in p for p in plain) or model.normalize("a") != SPACE + "a":
            raise ValueError("this model does not mark the start of every word, or its pieces run across words")
        self.scores = {p: model.get_score(i) for p, i in plain.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        numbers = plain | {c: size + i for i, c in enumerate(sorted(set("".join(plain)) - set(plain)))}
        self.text = sorted(numbers, key=numbers.get)
        self.place = np.full(max(numbers.values()) + 1, NONE)  # of each number in ``text``
        self.place[[numbers[p] for p in self.text]] = np.arange(len(self.text))
        self.length = np.zeros(len(self.place), np.int64)
        self.shorter = np.full(len(self.place), NONE)  # the longest other piece that a piece begins with
        for piece, i in numbers.items():
            self.length[i] = len(piece)
            self.shorter[i] = next((numbers[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in numbers), NONE)
        self.letters = np.full(sys.maxunicode + 1, NONE, np.int32)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)  # of pieces of several letters
        for piece, i in numbers.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
            else:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.recent = np.full(RECENT_PAIRS, NONE), np.zeros(RECENT_PAIRS, bool)
        self.known: dict[str, bytes] = {}
        spelled = [self._bytes_of(i) for i in range(size)]
        self.flat = np.frombuffer(b"".join(spelled), np.uint8)
        self.edges = np.concatenate(([0], np.cumsum([len(b) for b in spelled])))

    def _bytes_of(self, i: int) -> bytes:
        model = self.model
        if model.is_control(i):
            return b""
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return (model.decode([i]) if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ")).encode()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        cut = [self._words(self.model.normalize(t)) for t in texts]
        new: set[str] = set()
        for words in cut:
            new.update(set(words).difference(self.known))
        long = {}
        for word, ids in zip(new, self.split(list(new))):
            (self.known if len(word) <= LONGEST_KNOWN else long)[word] = ids
        known = self.known | long if long else self.known
        return [b"".join([known[w] for w in words]) for words in cut]

    def _words(self, text: str) -> list[str]:
        """Words without the space before them; further spaces stay at their start."""
        return [w[1:] for w in WORDS.findall(text)] if SPACE * 2 in text else text.split(SPACE)[1:]

    def split(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space, found by backtracking in all words side by side."""
        if not words:
            return []
        text = SPACE + (END + SPACE).join(words) + END
        ends = np.cumsum([len(w) + 2 for w in words])
        longest = self.letters[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(np.int64)
        # Of the matches that begin at one place, the longest comes last.
        match = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        longest[match[:, 0] + 1 - self.length[match[:, 1]]] = match[:, 1]
        chosen = self._backtrack(longest)
        place = np.flatnonzero(chosen != NONE)
        ids = chosen[place]
        # Letters without a piece of their own become bytes.
        strange = longest == NONE
        strange[ends - 1] = False
        bare = np.concatenate((np.flatnonzero(strange), place[ids >= self.size]))
        if len(bare):
            spelled = [(i, self.bytes[b]) for i in bare.tolist() for b in text[i].encode()]
            place = np.concatenate((place[ids < self.size], [i for i, _ in spelled]))
            order = np.argsort(place, kind="stable")
            ids = np.concatenate((ids[ids < self.size], [b for _, b in spelled]))[order]
            place = place[order]
        stops = (4 * np.searchsorted(place, ends)).tolist()
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def _backtrack(self, longest: np.ndarray) -> np.ndarray:
        """The piece that begins at each place, or ``NONE``; runs of places with a longest match are split on their own."""
        inside = longest != NONE
        at = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        chosen = np.full(len(longest), NONE)
        failed = np.zeros(len(longest) + 1, bool)
        before = np.full(len(longest) + 1, NONE)  # where the piece begins that ends at a place
        last, piece = np.full(len(at), NONE), longest[at]
        while len(at) >= FEW_WORDS:
            end = at + self.length[piece]
            fits = (piece != NONE) & ~failed[end]
            fits[fits] = self.compatible(last[fits], piece[fits])
            kept, stop = at[fits], end[fits]
            chosen[kept] = piece[fits]
            before[stop] = kept
            # Where nothing fits, the piece before is taken back, and its shorter ones are tried.
            stuck = piece == NONE
            failed[at[stuck]] = True
            back = before[at[stuck]]
            again = chosen[back]
            chosen[back] = NONE
            earlier = before[back]
            piece = self.shorter[np.where(fits | stuck, 0, piece)]
            piece[stuck] = self.shorter[again]
            last[stuck] = np.where(earlier == NONE, NONE, chosen[earlier])
            at[stuck] = back
            last[fits] = chosen[kept]
            piece[fits] = longest[stop]
            at[fits] = stop
            left = ~fits | (piece != NONE)
            at, last, piece = at[left], last[left], piece[left]
        for state in zip(at.tolist(), last.tolist(), piece.tolist()):
            self._backtrack_one(*state, *map(memoryview, (longest, chosen, before, failed)))
        return chosen

    def _backtrack_one(self, at: int, last: int, piece: int, longest: memoryview, chosen: memoryview, before: memoryview, failed: memoryview) -> None:
        """The same steps for a single word, which may be a very long one."""
        length, shorter = memoryview(self.length), memoryview(self.shorter)
        while True:
            if piece == NONE:
                failed[at] = True
                at = before[at]
                piece, chosen[at] = shorter[chosen[at]], NONE
                last = NONE if before[at] == NONE else chosen[before[at]]
            elif not failed[at + length[piece]] and self._pair(last, piece):
                chosen[at], last = piece, piece
                before[at + length[piece]] = at
                at += length[piece]
                piece = longest[at]
                if piece == NONE:
                    return
            else:
                piece = shorter[piece]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair, whether merging the letters of both pieces anew gives these two; ``left`` may be ``NONE``."""
        keys = (left + 1) << 32 | right
        slot = (keys * SPREAD >> 20) % RECENT_PAIRS
        recent, verdict = self.recent
        missed = np.flatnonzero(recent[slot] != keys)
        found = verdict[slot]
        found[missed] = [self._pair(a, b) for a, b in zip(left[missed].tolist(), right[missed].tolist())]
        recent[slot], verdict[slot] = keys, found
        return found

    def _pair(self, left: int, right: int) -> bool:
        key = (left + 1) << 32 | right
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) > KNOWN_PAIRS:
                self.pairs.clear()
            pieces = [self.text[self.place[p]] for p in (left, right) if p != NONE]
            found = self.pairs[key] = self.merged("".join(pieces)) == pieces
        return found

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best pair first, of equal ones the leftmost."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for, one after the other, with the space before the first word."""
        sizes = (self.edges[1:] - self.edges[:-1])[ids]
        ends = np.cumsum(sizes)
        shift = self.edges[ids] - (ends - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, as the model's own library gives it."""
        if len(ids) and 0 <= ids[0] < self.size and self.place[ids[0]] != NONE:
            try:
                text = self.spell(ids).tobytes().decode()
                return text[1:] if text[0] == " " else text
            except UnicodeDecodeError:  # bytes that are no text: the library marks them
                pass
        return self.model.decode(ids.tolist()) if len(ids) else ""


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """One coder for each Python worker, which keeps the words it knows from task to task."""
    return PieceCoder(path)


def encode_texts(docs: DataFrame, model: str, end_id: int | None = 2, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids`` (array of int) of every whole text, with ``end_id`` after them if given.

    Null counts as an empty text, which has no ids but the end id.  ``model`` is the path of a
    merge-type SentencePiece model on every executor.  Every row gives one row.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            for part in text_chunks(batch, len(keep)):
                parts = [ids + end for ids in coder.encode([v or "" for v in part.column(len(keep)).to_pylist()])]
                edges = np.cumsum([0, *map(len, parts)]) // 4
                ids = pa.array(np.frombuffer(b"".join(parts), "<i4"))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(pa.array(edges, pa.int32()), ids)], names=[*keep, "ids"])

    return rows.mapInArrow(run, f"{row_type(rows.drop('_text'))}, ids array<int>")


def decode_ids(rows: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the text of their ids in a new column; null ids give null."""
    schema = f"{row_type(rows)}, `{into}` string"
    place = rows.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_coder(model).decode
        for batch in batches:
            texts = [decode(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else None for v in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, into])

    return rows.mapInArrow(run, schema)


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the text read back from them."""
    coded = decode_ids(encode_texts(read_table(spark, folder, "documents"), model_path()), model_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.transform("ids", lambda i: i.cast("string")), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
