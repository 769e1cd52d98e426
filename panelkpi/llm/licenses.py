"""Find licence notices in texts with MinHash bands over overlapping windows of words.

A window of four words slides over every text by two words, and over every notice by one, so
that each occurrence of a notice of five words or more holds a window that its template has
too.  Equal windows have equal MinHash values and always share a band; windows that differ in
one word still do so half of the time, and a notice has several.  Shared bands retrieve
the templates; a match counts if the words around it contain enough of the template's shingles.
Notices of fewer than five words are too short for that: they are one shingle, and are looked up
at every word of a text by the hash of a run of their own length.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelkpi.llm.text import WORD_SEPARATORS, read_table

WINDOW_WORDS = 4
STRIDE = 2
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Constants of the hash permutations h -> h xor c; two bands of two permutations.
PERMUTATIONS = ((0x243F6A8885A308D3, 0x13198A2E03707344), (-0x5BF0A8B1457695D9, -0x3A49D68C1B0E4F27))
#: Short notices under which texts are commonly published.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("All-Rights-Reserved", "All rights reserved"),
)


def plain_words(text: Column) -> Column:
    """Lower-case words of a text without its punctuation; none for null or blank texts."""
    plain = F.btrim(F.translate(F.lower(F.coalesce(text, F.lit(""))), ".,;:\"'()*#/", ""), F.lit(WORD_SEPARATORS))
    return F.filter(F.split(plain, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def window_bands(words: Column, stride: int) -> Column:
    """Start and band values of every window of a list of words; short lists have none."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1)))

    def band(hashes: Column, start: Column, constants: tuple[int, int]) -> Column:
        members = [F.get(hashes, start + k) for k in range(WINDOW_WORDS - 1)]
        return F.xxhash64(*(reduce(F.least, [m.bitwiseXOR(F.lit(c)) for m in members]) for c in constants))

    def every(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS + 1, F.lit(stride)),
            lambda i: F.struct(i.alias("start"), *(band(hashes, i, c).alias(f"band{k}") for k, c in enumerate(PERMUTATIONS))),
        )

    long_enough = F.size(words) >= WINDOW_WORDS
    return F.when(long_enough, F.element_at(F.transform(F.array(pairs), every), 1))


def run_hash(words: Column, start: Column, n: int) -> Column:
    """Hash of the ``n`` words from ``start`` (from 0) on."""
    return F.xxhash64(*(F.get(words, start + k) for k in range(n)))


def word_shingles(words: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of ``n`` words; a shorter list is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")))


def license_templates(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    return spark.createDataFrame(list(notices), "license string, notice string")


def _where_known(windows: list[Row], value: str) -> tuple[list[int], Callable[[Column, Column], Column]]:
    """Values of the templates' windows, and a function from a text's window to the templates that may be there.

    It takes the window's value and start, and gives each template's number, first word in the text and length.
    """
    places = defaultdict(list)
    for w in windows:
        places[w[value]].append({"template": w.template, "inside": w.start, "length": w.length})
    known = F.from_json(F.lit(json.dumps(places)), "map<string, array<struct<template: int, inside: int, length: int>>>")

    def templates(found: Column, start: Column) -> Column:
        here = F.transform(
            F.try_element_at(known, found.cast("string")),
            lambda p: F.struct(p.template.alias("template"), F.greatest(start - p.inside, F.lit(0)).alias("word"), p.length.alias("length")),
        )
        return F.coalesce(here, F.array())

    return list(places), templates


def _short_places(words: Column, templates: DataFrame, n: int) -> Column:
    """Where in a text the templates of ``n`` words are."""
    known, at = _where_known(templates.select("template", "length", F.lit(0).alias("start"), run_hash(F.col("notice"), F.lit(0), n).alias("run")).collect(), "run")
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n))
    return F.flatten(F.transform(F.filter(starts, lambda i: run_hash(words, i, n).isin(known)), lambda i: at(run_hash(words, i, n), i)))


def find_licenses(docs: DataFrame, templates: DataFrame, key: str = "doc_id", containment: float = CONTAINMENT) -> DataFrame:
    """Notices of ``templates`` (license, notice) in every whole text of ``docs``.

    Returns one row per document and license found: ``key``, ``license``, ``containment`` (the
    largest share of the notice's shingles found) and ``word`` (where it starts, roughly, in
    words from 0).  Null and blank texts have none; repeated rows count as one document.
    Templates may have any length, from one word to whole licence texts: each is compared once
    with as many words as it has, wherever its windows say that it starts.  Those of fewer than
    five words are found only word for word.  Templates are the caller's list and are shared
    with all tasks.
    """
    notices = templates.select("license", plain_words(F.col("notice")).alias("notice")).where(F.size("notice") > 0).distinct().collect()
    wanted = docs.sparkSession.createDataFrame([(n, *row) for n, row in enumerate(notices)], "template int, license string, notice array<string>")
    numbered = wanted.select("template", F.size("notice").alias("length"), "notice")
    windows = numbered.where(F.col("length") >= SHINGLE_WORDS).select("template", "length", F.inline(window_bands(F.col("notice"), 1))).collect()
    bands = {f"band{n}": _where_known(windows, f"band{n}") for n in range(len(PERMUTATIONS))}

    words = F.col("words")
    hits = F.filter(window_bands(words, STRIDE), lambda w: reduce(Column.__or__, [w[band].isin(known) for band, (known, _) in bands.items()]))
    places = [F.flatten(F.transform(hits, lambda w: F.concat(*(at(w[band], w.start) for band, (_, at) in bands.items()))))]
    for n in sorted({len(row.notice) for row in notices if len(row.notice) < SHINGLE_WORDS}):
        places.append(_short_places(words, numbered.where(F.col("length") == n), n))
    matches = (
        docs.select(key, plain_words(F.col("text")).alias("words"))
        # Exploded in place: as a column of its own, the windows would be worked out again by a filter on it.
        .select(key, "words", F.explode(F.array_distinct(F.concat(*(F.coalesce(p, F.array()) for p in places)))).alias("place"))
        .select(key, "place.template", "place.word", F.slice("words", F.col("place.word") + 1, F.col("place.length")).alias("around"))
        .join(F.broadcast(wanted.select("template", "license", word_shingles(F.col("notice")).alias("wanted"))), "template")
        .withColumn("share", F.size(F.array_intersect("wanted", word_shingles(F.col("around")))) / F.size("wanted"))
        .where(F.col("share") >= containment)
    )
    return matches.groupBy(key, "license").agg(F.max("share").alias("containment"), F.min("word").alias("word"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), license_templates(spark))
