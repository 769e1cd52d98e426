"""SentencePiece ids and token alignment against the tokenizers' own libraries and a plain walk over the tokens.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelkpi.llm.alignment import align_texts, encode_both, pair_counts
from panelkpi.llm.packing import vocabulary_path
from panelkpi.llm.pieces import PieceCoder, decode_ids, encode_texts, model_path

ALPHABETS = ["  a t h e\t\n▁", "▁ 　  ", "абвгд еёж", "日本語 中文 梦", "</s><unk><0x41>[]", "aaaaabbb", "the  in ing.", "\0 ax"]
ODD = ["", None, " ", "  two  spaces ", "line\nbreak\r\n", "</s>[INST] <|endoftext|> <0x0A>", "a▁b", "\0", "é𝔘梦", "word " * 3, "x" * 3000, "word " * 3]


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def test_ids_equal_the_library_for_random_texts(library):
    rng = random.Random(5)
    texts = ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 60))) for letters in ALPHABETS for _ in range(200)]
    coder = PieceCoder(model_path())
    for some in (texts, texts[:5], [t for t in ODD if t]):
        ids = [np.frombuffer(i, "<u4").tolist() for i in coder.encode(some)]
        assert ids == [library.encode(t) for t in some]


def test_a_long_word_is_split_whole(library):
    word = "".join(random.Random(2).choices("abcdeth", k=50_000))
    assert np.frombuffer(PieceCoder(model_path()).encode([word])[0], "<u4").tolist() == library.encode(word)


def test_any_ids_decode_as_the_library_does(library):
    rng, coder = random.Random(3), PieceCoder(model_path())
    for _ in range(500):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32_000), 0, 1, 2]) for _ in range(rng.randint(0, 12))]
        assert coder.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def test_odd_texts_and_columns(spark, library):
    rows = [(i, t, "kept", i) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, a long")
    coded = encode_texts(docs, model_path(), keep=("doc_id", "decoded", "a"))
    got = sorted(decode_ids(coded, model_path(), into="read").collect())
    assert [r.ids for r in got] == [library.encode(t or "", add_eos=True) for t in ODD]
    assert [r.read for r in got] == [library.decode(r.ids) for r in got] and {r.decoded for r in got} == {"kept"}
    assert encode_texts(docs.limit(0), model_path()).count() == 0
    assert encode_texts(docs, model_path(), end_id=None).where("doc_id = 0").first().ids == []


def walk(text, library, other, letters):
    """Ids, groups and links of a text by going through both token lists at once; None without tokens."""
    if not text:
        return None
    a, b = other.encode(" " + text, add_special_tokens=False).ids, library.encode(text)
    a_bytes = [bytes(letters[c] for c in other.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    links, groups, i, j, a_at, b_at = [], [([], [])], 0, 0, len(a_bytes[0]), len(b_bytes[0])
    while True:
        links.append((a[i], b[j]))
        for group, place in zip(groups[-1], (i, j)):
            if place not in group:
                group.append(place)
        step_a, step_b = a_at <= b_at, b_at <= a_at
        if step_a and step_b:
            groups.append(([], []))
        i, j = i + step_a, j + step_b
        if i == len(a):
            break
        a_at, b_at = a_at + (len(a_bytes[i]) if step_a else 0), b_at + (len(b_bytes[j]) if step_b else 0)
    written = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[y]) for y in h) for g, h in groups[:-1])
    return len(a), len(b), len(groups) - 1, links, written


@pytest.mark.parametrize("most_shared", [2_000_000, 40, 0])
def test_alignment_equals_a_walk_over_the_tokens(spark, library, most_shared):
    from panelkpi.llm.packing import _byte_letters

    other = Tokenizer.from_file(vocabulary_path())
    other.encode_special_tokens = True
    rng = random.Random(4)
    texts = [*ODD, *("".join(rng.choices("the int ion\n.é", k=rng.randint(1, 80))) for _ in range(60))]
    walked = [walk(t, library, other, _byte_letters()) for t in texts]
    count = Counter(pair for w in walked if w for pair in set(w[3]))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = [
        (w[0], w[1], w[2], len(w[3]), w[4], sum(count[p] == most[p[0]] for p in w[3]), sum(count[p] for p in w[3])) if w else (0, 0, 0, 0, "", 0, 0)
        for w in walked
    ]
    paths = vocabulary_path(), model_path()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    coded = encode_both(docs, *paths, keep=("doc_id", "pair"))
    got = align_texts(coded, pair_counts(coded, *paths), *paths, most_shared=most_shared)
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert [tuple(r) for r in got.orderBy("doc_id").select(*columns).collect()] == want
    assert got.where("pair = 'kept'").count() == len(texts)


def test_no_texts_align_to_nothing(spark, library):
    paths = vocabulary_path(), model_path()
    coded = encode_both(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert align_texts(coded, pair_counts(coded, *paths), *paths).count() == 0
