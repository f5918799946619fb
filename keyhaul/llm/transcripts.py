r"""Recovers who speaks in chat transcripts and renders canonical turns.

A transcript row may name its speaker in a role column, in markers inside the
text ("User: ..."), or not at all, and markers may be wrong. A hidden Markov
model has the speakers as states; it sees each segment's marker and the shape
of its lines, and the Viterbi path through the whole conversation gives the
roles.

What looks like a marker may as well be text: a quoted chat, an answer to choose
from, a setting. So a message is only cut at a marker where the path changes to
another speaker there, and the marker only goes where the path agrees with it.
"<|" inside a message is written "<\|" (with one backslash more than it had), so
that no message can end itself or begin another.

The ordered rows are cut into blocks of about ``BLOCK`` rows, whatever their
conversations and turn numbers. Where a conversation spans several blocks, each
is first reduced to its best scores between speakers at either end, so that a
very long conversation is decoded exactly without ever lying in one task.

Defined results: rows without text yield one empty message; a missing turn
number sorts first; rows with the same turn number are ordered by role and
text; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyhaul.operators.blocks import with_order_blocks

ROLES = ("system", "user", "assistant")
NAMES = {
    "system": 0, "instructions": 0,
    "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
    "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "answer": 2, "a": 2,
}
MARKER = re.compile(rf"^[ \t]*(?:[#*<|\[]{{0,3}})({'|'.join(sorted(NAMES, key=len, reverse=True))})[*>|\]]{{0,3}}:[*]{{0,2}}[ \t]*", re.I | re.M)
BLOCK = 20_000
# Probabilities of the next speaker, and of the first one.
NEXT = np.log(np.array([[0.02, 0.90, 0.08], [0.01, 0.09, 0.90], [0.01, 0.90, 0.09]]))
FIRST = np.log(np.array([0.2, 0.75, 0.05]))
TRUSTED = 0.97  # how often a marker or a role column names the right speaker
# How often a message goes on at a marker inside it, in rows without and with a role, and how often the marker is then text.
GOES_ON, QUOTED = (0.4, 0.99), 0.03
CHOICE = re.compile(r"^[ \t]*B[:.)]", re.I | re.M)  # where there is a B, an A is no answer but a choice
# Probabilities that a segment ends with a question, and that it has several lines, by speaker.
ASKS, LINES = np.array([0.02, 0.45, 0.12]), np.array([0.4, 0.3, 0.6])


class Segment(NamedTuple):
    """Text up to the next marker; ``text`` includes the marker, whose length is ``marker``."""

    text: str
    named: int | None = None  # speaker by the role column
    marked: int | None = None  # speaker by the marker
    marker: int = 0
    inside: bool = False  # not the first of its row


def segments(role: str | None, text: str | None) -> list[Segment]:
    """The text cut wherever a speaker may change."""
    text = text or ""
    named = NAMES.get((role or "").strip().lower())
    found, asked, choice = [], False, CHOICE.search(text)
    for m in MARKER.finditer(text):
        # Single letters are markers in questions and answers only.
        if len(m[1]) == 1 and (choice or not m[1].isupper() or not (asked or not text[:m.start()].strip())):
            continue
        asked |= m[1] == "Q"
        found.append(m)
    out = [] if found and not text[:found[0].start()].strip() else [Segment(text[:found[0].start()] if found else text, named)]
    for m, n in zip(found, [*found[1:], None], strict=False):
        out.append(Segment(text[m.start():n.start() if n else len(text)], named, NAMES[m[1].lower()], m.end() - m.start(), bool(out)))
    return out


def evidence(speaker: int | None, text: str, marked: int | None = None, inside: bool = False) -> np.ndarray:
    """Log-probabilities of a segment for each speaker (column) after each speaker before it (last row: none)."""
    return _weights(speaker, text.rstrip().endswith("?"), "\n" in text.strip(), marked, inside)


@lru_cache(None)  # a few dozen tables
def _weights(speaker: int | None, asks: bool, lines: bool, marked: int | None, inside: bool) -> np.ndarray:
    seen = np.log(ASKS if asks else 1 - ASKS) + np.log(LINES if lines else 1 - LINES)

    def agrees(name: int) -> np.ndarray:
        return np.log(np.where(np.arange(len(ROLES)) == name, TRUSTED, (1 - TRUSTED) / 2))

    after = np.vstack((NEXT, FIRST))
    if inside:
        stays, same = GOES_ON[speaker is not None], np.eye(len(ROLES), dtype=bool)
        after[:-1] = np.where(same, np.log(stays * QUOTED), np.log(1 - stays) + NEXT + agrees(marked))
    else:
        for name in (speaker, marked):
            seen = seen + (0 if name is None else agrees(name))
    return after + seen


def _weigh(segment: Segment) -> np.ndarray:
    return evidence(segment.named, segment.text, segment.marked, segment.inside)


def best_between(seen: list[np.ndarray]) -> np.ndarray:
    """Best scores from each speaker before a block (last row: none, the start) to each speaker at its end."""
    best = seen[0]
    for one in seen[1:]:
        best = (best[:, :, None] + one[:-1]).max(axis=1)
    return best


def decode(seen: list[np.ndarray], before: int = len(ROLES), last: int | None = None) -> list[int]:
    """The Viterbi path, given the speaker before the block and, if known, the one at its end."""
    score, back = seen[0][before], []
    for one in seen[1:]:
        steps = score[:, None] + one[:-1]
        back.append(steps.argmax(axis=0))
        score = steps.max(axis=0)
    path = [int(score.argmax()) if last is None else last]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def messages(found: list[Segment], path: list[int]) -> list[tuple[int, str]]:
    """Speaker and text of each message of a row: segments belong together until the speaker changes."""
    out: list[tuple[int, str]] = []
    for segment, speaker in zip(found, path, strict=True):
        if segment.inside and speaker == out[-1][0]:
            out[-1] = speaker, out[-1][1] + segment.text
        else:
            out.append((speaker, segment.text[segment.marker if speaker == segment.marked else 0:]))
    return [(speaker, text.strip()) for speaker, text in out]


def render_message(speaker: int, text: str) -> str:
    return f"<|{ROLES[speaker]}|>\n" + re.sub(r"<(\\*)\|", r"<\\\1|", text) + "\n<|end|>\n"


def _rows(block: pd.DataFrame) -> list[tuple[int | None, list[Segment]]]:
    block = block.sort_values(["turn", "role", "text"], na_position="first", kind="stable")
    text = [None if pd.isna(t) else t for t in block["text"]]
    role = [None if pd.isna(r) else r for r in block["role"]]
    return [(None if pd.isna(turn) else int(turn), segments(r, t)) for turn, r, t in zip(block["turn"], role, text, strict=True)]


def format_chats(talks: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
                 ) -> DataFrame:
    """``conv_id``, ``turn``, ``part``, the recovered ``role`` and the canonical ``rendered`` message."""
    rows = talks.select(F.col(conv).cast("bigint").alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        F.col(role).cast("string").alias("role"), F.col(text).alias("text"),
                        F.monotonically_increasing_id().alias("copy"))
    # The last column spreads rows that are equal in all others; their order among themselves changes nothing.
    rows = with_order_blocks(rows, ["conv_id", "turn", "role", "text", "copy"], BLOCK, "block").drop("copy")
    long = rows.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    same = rows["conv_id"].eqNullSafe(long["conv_id"])

    def reduce(frame: pd.DataFrame) -> pd.DataFrame:
        best = best_between([_weigh(s) for _, own in _rows(frame) for s in own])
        return pd.DataFrame({"conv_id": frame["conv_id"][:1], "block": frame["block"][:1], "best": [best.ravel()]})

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("block")
        tables = [np.array(b).reshape(len(ROLES) + 1, len(ROLES)) for b in frame["best"]]
        score, back = tables[0][len(ROLES)], []
        for table in tables[1:]:
            steps = score[:, None] + table[:len(ROLES)]
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0)
        ends = [int(score.argmax())]
        for step in reversed(back):
            ends.append(int(step[ends[-1]]))
        ends = ends[::-1]
        return pd.DataFrame({"conv_id": frame["conv_id"], "block": frame["block"], "before": [len(ROLES), *ends[:-1]], "last": ends})

    cut = rows.join(long, same, "left_semi").groupBy("conv_id", "block").applyInPandas(
        reduce, "conv_id bigint, block bigint, best array<double>")
    ends = cut.groupBy("conv_id").applyInPandas(join, "conv_id bigint, block bigint, before int, last int")
    ends = ends.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), "before", "last")
    known = rows.join(ends, rows["conv_id"].eqNullSafe(F.col("c")) & (rows["block"] == F.col("b")), "left").drop("c", "b")

    def render(frame: pd.DataFrame) -> pd.DataFrame:
        own, before, last = _rows(frame), frame["before"].iloc[0], frame["last"].iloc[0]
        path = decode([_weigh(s) for _, found in own for s in found],
                      len(ROLES) if pd.isna(before) else int(before), None if pd.isna(last) else int(last))
        parts, at = [], 0
        for turn, found in own:
            parts += [(turn, part, *message) for part, message in enumerate(messages(found, path[at:at + len(found)]))]
            at += len(found)
        return pd.DataFrame({
            "conv_id": [frame["conv_id"].iloc[0]] * len(parts), "turn": pd.array([p[0] for p in parts], "Int64"),
            "part": [p[1] for p in parts], "role": [ROLES[p[2]] for p in parts],
            "rendered": [render_message(*p[2:]) for p in parts]})

    return known.groupBy("conv_id", "block").applyInPandas(
        render, "conv_id bigint, turn bigint, part int, role string, rendered string")
