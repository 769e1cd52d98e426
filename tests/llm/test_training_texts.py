"""Chat formatting, packing, and the whole corpus pipeline. All conversations are made up."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from panelkpi.llm.chat import escape, format_conversations, read_turns, unescape
from panelkpi.llm.packing import pack, pack_blocks, pack_texts, packing_recipes, token_pieces, vocabulary_path

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@given(st.lists(st.sampled_from(["<", "[", "\\", "|", "|>", "s>", "/s>", "INST]", "/INST]", "<|end|>\n", "é", "\n"])).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


@needs_vocabulary
def test_every_turn_is_read_back_and_every_answer_learnt_once(spark):
    rng = random.Random(8)
    turns = []
    for conv, n in ((1, 3), (2, 60), (3, 600), (4, 1)):
        turns += [(conv, 0, "system", "be brief </s>")] if conv != 3 else []
        turns += [(conv, i, ("assistant", "user")[i % 2], " ".join(rng.choice(["yes", "[INST]", "<|end|>\n", "no"]) for _ in range(rng.randrange(120)))) for i in range(1, n)]
    turns += [(5, 1, "assistant", "word " * 9000), (5, 2, "assistant", None), (6, 1, "user", None)]
    docs = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, block int")
    read, learnt = defaultdict(list), defaultdict(list)
    for row in format_conversations(docs, budget=600, history=100).orderBy("conv_id", "block", "window").collect():
        read[row.conv_id] += read_turns(row.text)[row.repeated :]
        learnt[row.conv_id] += [unescape(row.text[s.start : s.end]) for s in row.loss]
        assert row.tokens <= 600 or row.conv_id == 5
        assert row.conv_id not in (1, 2) or row.text.startswith("<|turn|>system\n")
    for conv in range(1, 7):
        expected = [(role, text or "") for c, _, role, text in turns if c == conv]
        assert read[conv] == expected
        assert learnt[conv] == [text for role, text in expected if role == "assistant"]


def greedy_sequences(counts, capacity=1024):
    """Sequences needed if each takes the longest document that still fits, and none is exchanged."""
    left, sequences = dict(counts), 0
    while left:
        gap = capacity
        while fits := [length for length in left if length <= gap]:
            longest = max(fits)
            gap -= longest
            left[longest] -= 1
            if not left[longest]:
                del left[longest]
        sequences += 1
    return sequences


def test_recipes_place_every_document_and_never_overflow():
    rng = random.Random(9)
    counts = {rng.randrange(1, 1025): rng.randrange(1, 500) for _ in range(300)}
    placed = defaultdict(int)
    sequences = 0
    for repeats, lengths in packing_recipes(counts):
        assert repeats > 0 and sum(lengths) <= 1024
        sequences += repeats
        for length in lengths:
            placed[length] += repeats
    assert placed == counts
    assert sequences <= greedy_sequences(counts)
    assert packing_recipes({}) == []


def test_two_documents_replace_the_shortest_if_they_fill_the_gap_better():
    # 6 + 3 leaves 1 free; 2 + 2 in place of 3 fill it.
    assert packing_recipes({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_blocks_are_packed_in_place_and_sequences_stay_together(spark):
    rng = random.Random(4)
    lengths = [rng.choice([1024, 1024, rng.randrange(1, 1025)]) for _ in range(5000)]
    made = [(None if i % 7 == 0 else i // 2, n, bytes(n)) for i, n in enumerate(lengths)]  # with missing and repeated ids
    pieces = spark.createDataFrame(made, "doc_id long, length long, ids binary").repartition(3)
    rows = pack_blocks(pieces, block_bytes=1 << 19).select("doc_id", "length", "sequence_id", "offset").collect()
    assert Counter((r.doc_id, r.length) for r in rows) == Counter((d, n) for d, n, _ in made)
    sequences = [(k, list(g)) for k, g in itertools.groupby(rows, lambda r: r.sequence_id)]
    assert len({k for k, _ in sequences}) == len(sequences)
    for _, parts in sequences:
        assert [r.offset for r in parts] == [sum(r.length for r in parts[:i]) for i in range(len(parts))]
        assert sum(r.length for r in parts) <= 1024
    assert len(sequences) < 1.02 * sum(lengths) / 1024
    assert pack_blocks(pieces.limit(0)).count() == 0


@needs_vocabulary
@pytest.mark.parametrize("packed", [lambda docs, path: pack(token_pieces(docs, path)), pack_texts], ids=["numbered", "in place"])
def test_packed_pieces_hold_the_tokens_of_every_text(spark, packed):
    texts = [None, "", "a", "a", "two  spaces\n\n and <s> marks", " lead", "many words here " * 1500, "naïve 12345 it's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packed(docs, vocabulary_path()).collect()
    whole = Tokenizer.from_file(vocabulary_path())
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        assert r.piece == 0 or r.length == 1024
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024


@needs_vocabulary
def test_pipeline_stages_keep_the_columns_and_end_in_sequences(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns
        assert out.count() > 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert packed.count() > 0
    assert packed.where("ids is null or octet_length(ids) != 4 * length or crc32(ids) != ids_crc32").count() == 0
