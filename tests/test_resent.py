"""Files sent again under another name, on made-up lines."""

import datetime as dt
import random
from collections import Counter

from panelkpi.operators.resent import resent_files
from tests.rows import RAW_SCHEMA, raw_frame


def found(spark, sent):
    """Result for files given as name -> (day of arrival, lines); a line is (code, name)."""
    raw = raw_frame(spark, [{"source_file": f, "org_code": code, "org_name": name} for f, (_, lines) in sent.items() for code, name in lines])
    files = spark.createDataFrame([(f, dt.datetime(2024, 1, day)) for f, (day, _) in sent.items()], "source_file string, received_at timestamp_ntz")
    return {(r.source_file, r.earlier_file): (r.n_lines, r.n_shared, r.share) for r in resent_files(raw, files).collect()}


def brute_force(sent):
    bags = {f: Counter(lines) for f, (_, lines) in sent.items()}
    order = sorted(sent, key=lambda f: (sent[f][0], f))
    out = {}
    for i, later in enumerate(order):
        for earlier in order[:i]:
            n, shared = bags[later].total(), (bags[later] & bags[earlier]).total()
            if n and 2 * shared >= n:
                out[later, earlier] = (n, shared, shared / n)
    return out


def test_lines_pair_one_to_one_and_half_is_enough(spark):
    a, b, blank = ("A", "x"), ("B", "x"), (None, None)
    sent = {
        "first": (1, [a, a, a, b]), "twice": (2, [a, a, ("C", "x"), ("D", "x")]), "again": (3, [b, a, a, a]), "third": (3, [a, a, a, b]),
        "less": (4, [a, ("E", "x"), ("F", "x")]), "case": (5, [("a", "x"), ("A", "x ")]), "swapped": (6, [("x", "A")]),
        "blank": (7, [blank]), "blank too": (8, [blank, ("G", None)]), "other null": (9, [(None, "G")]), "empty": (9, []),
    }
    got = found(spark, sent)
    assert got == brute_force(sent)
    assert got["twice", "first"] == (4, 2, 0.5) and got["third", "again"] == (4, 4, 1.0)
    assert ("less", "first") not in got and got["blank too", "blank"] == (2, 1, 0.5)


def test_random_files_with_very_common_lines(spark):
    rng = random.Random(5)
    sent = {}
    for i in range(60):
        lines = [(f"{rng.randrange(4)}", None) for _ in range(rng.randrange(6))] + [(f"own {rng.randrange(150)}", "n") for _ in range(rng.randrange(8))]
        earlier = rng.choice(list(sent.values()))[1] if sent and i % 3 == 0 else []
        sent[f"f{i}"] = (rng.randrange(1, 9), lines + earlier[: rng.randrange(len(earlier) + 1)])
    expected = brute_force(sent)
    assert len(expected) > 50
    assert found(spark, sent) == expected


def test_no_files(spark):
    files = spark.createDataFrame([], "source_file string, received_at timestamp_ntz")
    assert resent_files(spark.createDataFrame([], RAW_SCHEMA), files).collect() == []
