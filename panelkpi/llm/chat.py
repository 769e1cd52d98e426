"""Format conversations as training texts of limited length, with a mask for what to learn.

Every text is a run of whole turns, chosen on the prefix sums of their token counts so that
it fits a budget.  It opens with the conversation's system turn and a limited history from
before the run; these repeated turns are never learnt again, so that each assistant turn is a
target exactly once.  Turns are marked by control strings; those inside a turn's own text are
escaped, and reading a formatted text back gives the turns as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.llm.packing import ByteTokenizer, vocabulary_path
from panelkpi.llm.text import sorted_groups

BUDGET = 2048
HISTORY = 512
BLOCK_TURNS = 256  # a conversation is formatted in blocks of so many turns, side by side
HISTORY_TURNS = 8
START, END = "<|turn|>", "<|end|>\n"
# Control strings of this template and of other common ones: <|...|>, <s>, </s>, [INST], <<SYS>>.
CONTROL = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
FORMATTED = "conv_id long, block long, window int, text string, repeated int, tokens long, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Put one backslash more into every control string, so that none is left."""
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A marked turn, and where its text starts in it."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END, len(head)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(body)) for role, body in _TURN.findall(text)]


def windows(tokens: np.ndarray, first: int, system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Runs of turns (history from, targets from, targets to) that cover ``first`` to the end.

    Each run takes as many turns as fit in ``budget`` beside ``system`` tokens and its history,
    which takes up to ``history`` tokens.  A turn too long for that stands alone, whole.
    """
    total = np.concatenate(([0], np.cumsum(tokens)))
    start = first
    while start < len(tokens):
        since = int(np.searchsorted(total, total[start] - history, side="left"))
        stop = int(np.searchsorted(total, total[since] + budget - system, side="right")) - 1
        if stop <= start:
            since, stop = start, max(start + 1, int(np.searchsorted(total, total[start] + budget - system, side="right")) - 1)
        yield since, start, stop
        start = stop


def format_conversations(turns: DataFrame, vocabulary: str | None = None, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Formatted texts of all conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per text: ``conv_id``, ``block`` and ``window`` (their order), ``text``,
    ``repeated`` (how many of its first turns were in earlier texts), ``tokens``, and ``loss``,
    the spans of assistant texts to learn, in code points.  Null roles and texts count as
    empty, null turn numbers come first, and repeated turn numbers are ordered by role and
    text.  A system turn is kept in all texts if it opens the conversation.  Conversations of
    any length are formatted in blocks of turns, so that a long one is not left to one task.
    """
    path = vocabulary or vocabulary_path()
    rows = turns.select(
        F.coalesce("conv_id", F.lit(-(1 << 63))).alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    later = rows.where(F.pmod("turn", F.lit(BLOCK_TURNS)) >= BLOCK_TURNS - HISTORY_TURNS).withColumn("block", F.col("block") + 1)
    blocks = rows.groupBy("conv_id", "block").agg(F.min(F.struct("turn", "role", "text")).alias("opening"))
    openings = blocks.groupBy("conv_id").agg(F.min(F.struct("block", "opening")).alias("first")).where(F.col("first.opening.role") == "system")
    systems = blocks.select("conv_id", "block").join(openings, "conv_id").where(F.col("block") > F.col("first.block")).select("conv_id", "block", "first.opening.*")
    order = ["conv_id", "block", "kind", "turn", "role", "text"]
    parts = systems.withColumn("kind", F.lit(0)).select(order).union(later.withColumn("kind", F.lit(1)).select(order)).union(rows.withColumn("kind", F.lit(2)).select(order))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(path)
        out = []
        for (conv, block), group in sorted_groups(batches, 2):
            if group[-1][2] == 2:
                out += _format_block(conv, block, group, tokenizer, budget, history)
            if len(out) > 500:
                yield pd.DataFrame(out, columns=names)
                out = []
        yield pd.DataFrame(out, columns=names)

    names = ["conv_id", "block", "window", "text", "repeated", "tokens", "loss"]
    return parts.repartition("conv_id", "block").sortWithinPartitions(*order).mapInPandas(run, FORMATTED)


def _format_block(conv: int, block: int, group: list[tuple], tokenizer: ByteTokenizer, budget: int, history: int) -> list[tuple]:
    made = [format_turn(role, text) for *_, role, text in group]
    tokens = np.array([len(tokenizer.encode(text)) // 4 for text, _ in made])
    own = next(i for i, row in enumerate(group) if row[2] == 2)
    opens = group[0][2] == 0
    system = 1 if opens or (own == 0 and group[0][4] == "system") else 0
    first = own - system if opens else own
    out = []
    for n, (since, start, stop) in enumerate(windows(tokens[system:] if system else tokens, max(0, first if opens else own - system), int(tokens[:system].sum()), budget, history)):
        since, start, stop = since + system, start + system, stop + system
        new_system = bool(system) and not opens and n == 0
        chosen = [*range(system), *range(since, stop)]
        text, loss = "", []
        for i in chosen:
            if i >= start and group[i][4] == "assistant":
                at = len(text) + made[i][1]
                loss.append({"start": at, "end": at + len(made[i][0]) - made[i][1] - len(END)})
            text += made[i][0]
        out.append((conv, block, n, text, len(chosen) - (stop - start) - new_system, int(tokens[chosen].sum()), loss))
    if not out:  # nothing but the system turn
        out.append((conv, block, 0, made[0][0], 0, int(tokens[0]), []))
    return out
