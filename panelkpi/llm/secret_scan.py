"""Find secrets in texts: fixed patterns, and random-looking strings found by their entropy.

Patterns find what has a recognisable shape: values assigned to a name such as ``password``,
cloud access keys, and long hexadecimal runs.  What has no shape is found by a window that
slides over each candidate string; the Shannon entropy of its characters, kept up to date by
counts that change by one character in and one out, must exceed what ordinary identifiers
reach.  What a pattern found is cut out of such a string, and the rest of it is looked at by
itself.  Strings that the allow-list knows (identifiers that are public by nature) are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from panelkpi.llm.text import read_table

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
JOINTS = "+/_=-"
WINDOW = 24
#: Bits per character that a window must reach, by the class of characters the string is made of.
#: A random window of 24 reaches about 3.2 (hexadecimal) and 4.2 (letters and digits).
MIN_ENTROPY = {"hex": 3.0, "alphanumeric": 3.9}
#: Public strings that look random: UUIDs, integrity digests, and files embedded in web pages; also plain words and numbers.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"sha(?:256|384|512)-[A-Za-z0-9+/=]+",
    r"base64,[A-Za-z0-9+/_=-]+",
    r"[A-Za-z]+(?:[-_/][A-Za-z]+)*",
    r"[0-9_/=+-]+",
)
EMBEDDED = "base64,"  # what precedes an embedded file; the allow-list sees it together with the file
SPANS = "array<struct<kind:string,start:int,end:int>>"

# One entry more than a window holds, as the next character is counted before the first one leaves.
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]


def character_class(text: str) -> str:
    return "hex" if re.fullmatch(r"[0-9a-fA-F_=-]+", text) else "alphanumeric"


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With counts c of a window of w characters, it is log2(w) - sum(c * log2(c)) / w; moving
    the window by one character changes two terms of the sum.
    """
    window = min(window, len(text))
    term = _TERM if window <= WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 2)]
    counts: dict[str, int] = {}
    total = 0.0
    least = math.inf
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += term[n + 1] - term[n]
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += term[n - 1] - term[n]
        if i >= window - 1:
            least = min(least, total)
    return math.log2(window) - least / window if window else 0.0


def _candidates(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Long strings without the ``known`` spans (by start) in them: start, end, and whether nothing was cut out."""
    passed = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while passed < len(known) and known[passed][1] <= start:
            passed += 1
        at = passed
        while at < len(known) and known[at][0] < end:
            if known[at][0] - start >= WINDOW:
                yield start, known[at][0], False
            start = max(start, known[at][1])
            at += 1
        if end - start >= WINDOW:
            yield start, end, (start, end) == m.span()


def find_secrets(text: str | None, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """Secret spans (kind, start, end) of a text in code points, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    for start, end, whole in _candidates(text, known):
        # What is left beside a known secret still has the character that joined them.
        word = text[start:end] if whole else text[start:end].strip(JOINTS)
        context = EMBEDDED if text.endswith(EMBEDDED, 0, start) else ""
        if allowed is not None and allowed.fullmatch(context + word):
            continue
        if highest_entropy(word) >= MIN_ENTROPY[character_class(word)]:
            found.append(("entropy", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(df: DataFrame, text: str = "text", name: str = "secrets", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``df`` with the secret spans of every whole text in column ``name``; none for null or empty texts.

    ``allow`` are regular expressions for whole strings that entropy must not report; the
    fixed patterns always report.  Positions count code points, and ends are exclusive.
    """
    pattern = re.compile("|".join(f"(?:{a})" for a in allow)) if allow else None

    @pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, pattern)], na_action=None)

    return df.withColumn(name, spans(F.coalesce(F.col(text), F.lit(""))))


def redact(df: DataFrame, text: str = "text", length: str | None = "n_chars", mark: str = "[SECRET]") -> DataFrame:
    """``df`` with every secret in its texts replaced by ``mark``; overlapping spans become one mark.

    Rows stay as they are otherwise; column ``length``, if there, follows the changed text.
    """

    @pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pattern = re.compile("|".join(f"(?:{a})" for a in ALLOWED))
        for texts in batches:
            yield texts.map(lambda t: t if t is None else _cut(t, find_secrets(t, pattern), mark), na_action=None)

    out = df.withColumn(text, cleaned(F.col(text)))
    if length and length in df.columns:
        kind = df.schema[length].dataType
        out = out.withColumn(length, F.coalesce(F.char_length(text).cast(kind), F.col(length)))
    return out


def _cut(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each fixed kind, a digest of those, and all spans."""
    found = secret_spans(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    base = F.filter("secrets", lambda s: s.kind != "entropy")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
