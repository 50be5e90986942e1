"""Repair the turns of conversations with the cheapest edits.

A whole conversation is an optional system turn followed by user and assistant
turns in alternation, the assistant's last. Each turn can be kept, given another
role or deleted, and empty turns can be inserted. Conversations are brought
together and sorted by one shuffle; then each task streams through its rows and
follows, for every role that may have come last, the cheapest edits so far. That
takes a few bytes a turn, which go to a temporary file of the task if a
conversation is very long, as its texts do. Walking back over them gives the edits.
"""

from __future__ import annotations

import hashlib
import io
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, by their initials; a turn that breaks off costs extra unless it is deleted.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: Bytes of one conversation's texts, and of its edits, that a task holds in memory.
MAX_HELD = 32 << 20

# What came last: nothing yet, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_COMPLETE = (NOTHING, ASSISTANT)
_IN_ORDER = {"su", "ua", "au"}

#: Cheapest edits up to some turn by what comes last: (cost, place among the others in ASCII order), or None.
Paths = tuple[tuple[int, int] | None, ...]
START: Paths = ((0, 0), None, None, None)


def _with_inserts(paths: Paths) -> Iterator[tuple[int, int, str, int, int]]:
    """Go on from each path with no, one or two inserted turns: more never pay."""
    for last, path in enumerate(paths):
        if path:
            now = last
            for n in range(3):
                yield path[0] + n * INSERT, path[1], "I" * n, last, now
                now = _NEXT[now]


@cache
def step(paths: Paths, initial: str, fault: str) -> tuple[int, Paths, bytes]:
    """Take in one turn: the cost all paths share, the paths, and how each one came about.

    Of equally cheap edits the first in ASCII order win. Two paths over the same
    turns differ before either ends, so their order never changes later on.
    """
    found: dict[int, tuple] = {}
    for cost, place, inserts, last, now in _with_inserts(paths):
        ways = [(DELETE, "D", now)]
        if fault not in ("blank", "duplicate"):
            extra = BROKEN_OFF * (fault == "truncated")
            ways.append((REROLE + extra, "R", _NEXT[now]))
            role = _INITIALS.get(initial)
            if role == _NEXT[now] or (role == SYSTEM and now == NOTHING):
                ways.append((KEEP + extra, "K", role))
        for more, edit, then in ways:
            way = (cost + more, place, inserts + edit, last)
            found[then] = min(found.get(then, way), way)
    shared = min(way[0] for way in found.values())
    places = sorted(found, key=lambda then: found[then][1:3])
    after = tuple((found[k][0] - shared, places.index(k)) if k in found else None for k in range(4))
    # One byte for each path: what came last before, the number of inserts, and the edit.
    how = bytes(found[k][3] | (len(found[k][2]) - 1) << 2 | "DKR".index(found[k][2][-1]) << 4 if k in found else 0
                for k in range(4))
    return shared, after, how


@dataclass
class Conversation:
    """One conversation while its turns stream by."""

    id: str | None
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    cost: int = 0
    paths: Paths = START
    n_turns: int = 0
    before: str | None = None  # initial of the previous turn's role
    first: int | None = None   # smallest, latest and number of different turn numbers
    last: int | None = None
    numbers: int = 0
    edits: str = ""

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0

    def add(self, number: int | None, role: str, fault: str) -> bytes:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.numbers += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in _IN_ORDER
        self.before = initial
        if fault:
            self.counts[fault] += 1
        shared, self.paths, how = step(self.paths, initial, fault)
        self.cost += shared
        self.n_turns += 1
        return how

    def finish(self, steps: io.IOBase) -> None:
        """Choose the cheapest complete path and walk back over ``steps`` to list its edits."""
        cost, _, inserts, last, _ = min(w for w in _with_inserts(self.paths) if w[4] in _COMPLETE)
        self.cost += cost
        backwards, block = [inserts], 1 << 16
        for start in reversed(range(0, self.n_turns, block)):
            steps.seek(4 * start)
            how = steps.read(4 * min(block, self.n_turns - start))
            part = []
            for at in range(len(how) - 4, -1, -4):
                way = how[at + last]
                part.append("DKR"[way >> 4] + "I" * (way >> 2 & 3))
                last = way & 3
            backwards.append("".join(part))
        self.edits = "".join(backwards)[::-1]

    def repaired(self, turns: io.IOBase) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn that the repaired conversation has."""
        turns.seek(0)
        now = NOTHING
        for edit in self.edits:
            role, text = ("", "") if edit == "I" else pickle.load(turns)
            if edit == "D":
                continue
            now = _INITIALS[role[0]] if edit == "K" else _NEXT[now]
            yield edit, role if edit == "K" else _NAMES[now], text


def walk(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[Conversation, Iterator[tuple[str, str, str]]]]:
    """Each conversation of sorted rows, which may go on over any number of batches, and its repaired turns."""
    with tempfile.SpooledTemporaryFile(MAX_HELD) as steps, tempfile.SpooledTemporaryFile(MAX_HELD) as turns:
        now: Conversation | None = None
        for batch in batches:
            for conversation, number, numbered, role, text, fault in zip(*(batch[c].tolist() for c in batch.columns)):
                if now is None or conversation != now.id:
                    if now:
                        now.finish(steps)
                        yield now, now.repaired(turns)
                    now = Conversation(conversation)
                    for file in (steps, turns):
                        file.seek(0)
                        file.truncate()
                steps.write(now.add(number if numbered else None, role, fault))
                pickle.dump((role, "" if fault in ("blank", "duplicate") else text), turns)
        if now:
            now.finish(steps)
            yield now, now.repaired(turns)


def _sorted_turns(turns: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns of a conversation in one partition, in order, each with its first fault."""
    texts = turns.select(
        F.col(conversation_col).cast("string").alias("conversation"), F.col(turn_col).cast("long").alias("number"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    # Both sorts below keep to the partitions that this one shuffle makes.
    together = texts.repartition("conversation").withColumn("same", F.md5(F.concat("role", F.lit("\0"), "text")))
    earlier = F.row_number().over(Window.partitionBy("conversation", "same").orderBy("number"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    return (together.withColumn("fault", fault).sortWithinPartitions("conversation", "number", "role", "text")
            .select("conversation", F.coalesce("number", F.lit(0)).alias("number"), F.col("number").isNotNull().alias("numbered"),
                    "role", "text", "fault"))


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return the turns of the repaired conversations: conversation, ``position`` from 1, ``edit``, ``role``, ``text``.

    ``edit`` is K for a kept turn, R for one with another role and I for an
    inserted, empty one. Rows are taken by turn number, those without one first
    and equal numbers by role and text. Null roles and texts count as one space.
    Blank turns and repeats of an earlier turn go. Rows with a null conversation
    form one conversation; one that loses all turns is absent, and other columns
    are ignored.
    """
    rows = _sorted_turns(turns, conversation_col, turn_col, role_col, text_col)
    schema = "conversation string, position long, edit string, role string, text string"
    columns = ["conversation", "position", "edit", "role", "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for conversation, repaired in walk(batches):
            for position, turn in enumerate(repaired, 1):
                held.append((conversation.id, position, *turn))
                size += len(turn[2]) + 100
                if size > 1 << 22:
                    yield pd.DataFrame(held, columns=columns)
                    held, size = [], 0
        yield pd.DataFrame(held, columns=columns)

    kind = turns.select(conversation_col).schema[0].dataType
    return rows.mapInPandas(run, schema).select(F.col("conversation").cast(kind).alias(conversation_col), *columns[1:])


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def audit_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return what is wrong with each conversation and how ``repair_conversations`` mends it.

    ``gaps`` is how many turn numbers are missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault:
    without a word, like an earlier turn, or without a full stop, question or
    exclamation mark at the end. ``illegal`` counts neighbouring turns whose roles
    don't follow each other. ``cost`` and ``audit`` are those of the cheapest
    edits, one letter each, and ``repaired_sha256`` is a digest of the repaired
    turns, written as ``role:text`` and joined by line breaks. Nulls and ties
    are treated as in ``repair_conversations``.
    """
    rows = _sorted_turns(turns, conversation_col, turn_col, role_col, text_col)
    columns = ["conversation", *(f.split()[0] for f in AUDIT.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for c, repaired in walk(batches):
            digest, between = hashlib.sha256(), b""
            for _, role, text in repaired:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            held.append((c.id, c.gaps, *c.counts.values(), c.illegal, c.cost, c.edits, digest.hexdigest()))
            if len(held) == 10_000 or c.n_turns > 10_000:
                yield pd.DataFrame(held, columns=columns)
                held = []
        yield pd.DataFrame(held, columns=columns)

    kind = turns.select(conversation_col).schema[0].dataType
    return rows.mapInPandas(run, f"conversation string, {AUDIT}").select(
        F.col("conversation").cast(kind).alias(conversation_col), *columns[1:])
