"""Similarity join, fingerprints and repeated passages against brute-force versions. All texts are made up."""

import random

import numpy as np
import pytest

from panelkpi.llm import repeats
from panelkpi.llm.fingerprints import BAND_ROWS, fingerprints, likeness, likeness_to_next, near_copies, signatures
from panelkpi.llm.repeats import without_repeats
from panelkpi.llm.similarity_join import link_documents
from panelkpi.llm.suffix_sort import deep_shallow_order
from pyspark.sql import functions as F

ODD = [None, "", " \t\n", "one", "ONE", "one two", "one two"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, node string")


def edited_copies(rng, words, sizes, copies):
    """Groups of texts that differ from each other in a few words."""
    out = []
    for size in sizes:
        base = [f"w{rng.randrange(words)}" for _ in range(size)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(0, max(2, size // 25))):
                text[rng.randrange(size)] = f"w{rng.randrange(words)}"
            out.append(" ".join(text))
    return out


def brute_force_groups(texts, n, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_linked_groups_equal_brute_force(spark, n, percent):
    rng = random.Random(percent)
    texts = ODD + edited_copies(rng, 5000, [4, 8, 12, 20, 31, 45, 70, 120, 200, 400], 7)
    found = link_documents(table(spark, texts), words=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(texts, n, percent)


def test_linking_an_empty_table_gives_an_empty_one(spark):
    assert link_documents(table(spark, ["x"]).limit(0)).collect() == []


def test_fingerprints_estimate_similarity(spark):
    base = [f"w{i}" for i in range(400)]
    changed = base[:300] + [f"v{i}" for i in range(100)]
    rows = fingerprints(table(spark, [" ".join(base), " ".join(base).upper(), " ".join(changed), None, ""])).orderBy("doc_id").collect()
    prints = [r.fingerprint for r in rows]
    assert prints[0] == prints[1] != prints[2]
    assert set(prints[3]) == set(prints[4]) == {"0"}
    pair = spark.createDataFrame([(prints[0], prints[2]), (prints[0], None)], "a string, b string")
    same, unknown = [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(same - 296 / 496) < 0.15 and unknown is None


def test_near_copies_are_grouped_and_others_are_not(spark):
    rng = random.Random(5)
    a, b = ([f"w{rng.randrange(10**6)}" for _ in range(300)] for _ in range(2))
    texts = [" ".join(a), " ".join(a[:150] + ["new"] + a[151:]), " ".join(b), " ".join(a), None, ""]
    assert {r.doc_id: r.group_id for r in near_copies(table(spark, texts)).collect()} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5}


def test_copies_are_found_behind_another_first_text_in_their_band(spark):
    # Pages of one template, too different from each other to be copies; each has one real copy.
    rng = random.Random(6)
    template, texts = [f"w{i}" for i in range(400)], []
    for page in range(150):
        own = template[:335] + [f"p{page}x{i}" for i in range(65)]
        texts += [" ".join(own), " ".join(own[:-25] + [f"c{page}x{i}" for i in range(25)])]
    rng.shuffle(texts)
    prints = signatures([t.encode() for t in texts])
    runs = [{tuple(t.split()[i : i + 5]) for i in range(396)} for t in texts]
    group = {r.doc_id: r.group_id for r in near_copies(table(spark, texts), 0.85).collect()}
    pairs = [(a, b) for a in range(300) for b in range(a) if (prints[a] == prints[b]).reshape(-1, BAND_ROWS).all(axis=1).any()]
    alike = [(a, b) for a, b in pairs if len(runs[a] & runs[b]) >= 0.85 * len(runs[a] | runs[b])]
    assert 100 < len(alike) <= 150 < len(pairs)
    assert {(a, b) for a in range(300) for b in range(a) if group[a] == group[b]} == set(alike)


def test_suffix_order_equals_plain_sorting():
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [b"a" * n for n in range(0, 300, 7)] + [b"a" * 100] * 3
    assert [texts[i] for i in deep_shallow_order(texts, 0)] == sorted(texts)


def brute_force_kept(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = {}
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            starts.setdefault(text[i : i + length], []).append((d, i))
    gone = [bytearray(len(t)) for t in data]
    for places in starts.values():
        if len(places) > 1:
            for d, i in places:
                gone[d][i : i + length] = b"\1" * length
    return {d: bytes(c for c, g in zip(text, gone[d]) if not g) for d, text in enumerate(data)}


def test_removed_passages_equal_brute_force(spark):
    rng = random.Random(11)

    def noise(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    long, edge, short = noise(700), noise(400).encode()[:400].decode(errors="ignore"), noise(200)
    texts = [
        *ODD,
        noise(300) + long + noise(100),
        long[100:] + noise(50) + long[:450],
        noise(10) + edge + "x",
        edge + noise(500),
        short + noise(300),
        short,
        "z" * 1500,  # overlaps itself
        "ab" * 199 + "c",
        noise(900),
    ]
    found = {r.doc_id: bytes(r.kept) for r in without_repeats(table(spark, texts)).collect()}
    assert found == brute_force_kept(texts, 400)


def test_anchors_of_long_texts_do_not_depend_on_parts(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 100, n, dtype=np.uint8)) for n in (9000, 10, 450, 2500, 0, 4096, 399, 400)]
    whole = {tuple(r) for r in zip(*map(list, repeats._anchors(texts, 400)))}
    monkeypatch.setattr(repeats, "PART_BYTES", 1000)
    assert {tuple(r) for r in zip(*map(list, repeats.anchors(texts)))} == whole and len(whole) > 20


def test_likeness_to_the_next_row(spark):
    texts = ["one two three four five six", "one two three four five six", "other words are in this text", None]
    rows = spark.createDataFrame([(g, i, t) for g in (1, 2) for i, t in enumerate(texts)], "g int, i int, text string")
    prints = fingerprints(rows.repartition("g").sortWithinPartitions("g", "i"), ("g", "i"))
    got = {(r.g, r.i): r.near_next for r in likeness_to_next(prints, "g").collect()}
    assert got[1, 0] == got[2, 0] == 1.0 and got[1, 1] < 0.1 and got[1, 3] is None and got[2, 3] is None
