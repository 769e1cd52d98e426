"""Hard negatives against scoring every row, on made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from panelkpi.llm import negatives
from panelkpi.llm.negatives import hard_negatives, whole_vectors

ROWS = "id long, label int, vector array<long>"


def brute_force(rows, every, positives, wanted, least, most):
    known = [r for r in rows if None not in r]
    found = []
    for anchor, label, vector in sorted({r[0]: r for r in reversed(known) if r[0] % every == 0}.values()):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in known if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= most * -p][:wanted]
            found += [(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, values", [(3, 3), (6, 40), (4, 1_000_000_000)])
def test_equals_scoring_every_row(spark, monkeypatch, size, values):
    monkeypatch.setattr(negatives, "PART_ROWS", 150)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 20)
    rng = random.Random(size)
    rows = [(i, rng.randrange(4), [rng.randint(-values // 3, values) for _ in range(size)]) for i in range(400)]
    rows += [(1000 + i, rng.randrange(4), rows[7][2]) for i in range(60)]  # one vector many times
    rows += [(2000 + i, 1, [rng.randint(0, 5)] * (size + 1)) for i in range(20)]  # of another length
    rows += [(3000, None, rows[0][2]), (3005, 1, None), (3010, 9, [1] * size)]
    got = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") % 5 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 3, 4, 30, 90)


def test_small_leaves_prune_without_losing_rows():
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.integers(-50, 50, (20, 3))
    rows = (centres[rng.integers(0, 20, 5000)] + rng.integers(-2, 3, (5000, 3))).astype(float)
    ids, labels = np.arange(5000), rng.integers(0, 3, 5000)
    tree = negatives.BoxTree(ids, labels, rows)
    assert len(tree.levels) > 1 and np.diff(tree.edges).max() <= negatives.LEAF
    for anchor in range(0, 5000, 500):
        scores = rows @ rows[anchor]
        order = np.lexsort((ids, -scores))
        want = [i for i in order if labels[i] != labels[anchor] and 0 <= scores[i] <= 900][:7]
        found, score = tree.best(anchor, rows[anchor], labels[anchor], False, 7, 0, 900)
        assert found.tolist() == want and score.tolist() == scores[want].tolist()


def test_tables_without_usable_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives(empty, F.col("id") % 5 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1, 2]), (0, 1, [1, 2]), (1, 2, [1, 2])], ROWS)
    assert hard_negatives(alone, F.col("id") % 5 == 0).count() == 0  # its own copy is no positive


def test_vectors_with_parts_that_are_no_numbers_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001], 3), (2, [nan, 0.0], 3), (3, [inf, 0.0], 3), (4, None, 3), (5, [None, 1.0], 3), (6, [], 3)]
    got = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.id, r.vector) for r in got.collect()) == [(1, [128, -1]), (6, [])]
