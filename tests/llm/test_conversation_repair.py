"""Repaired conversations against trying out all edits. The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import io
import random
import re
from collections import defaultdict

from revlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string"


def cheapest(turns):
    """The cheapest edits of (role initial, fault) pairs, the first in ASCII order among equals."""
    best = (10**9, "")

    def go_on(at, roles, cost, edits, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, edits))
        else:
            role, fault = turns[at]
            go_on(at + 1, roles, cost + 2, edits + "D", inserts)
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                go_on(at + 1, roles + role, cost + extra, edits + "K", inserts)
                for new in "ua":
                    go_on(at + 1, roles + new, cost + 1 + extra, edits + "R", inserts)
        if inserts < 3:
            for new in "ua":
                go_on(at, roles + new, cost + 5, edits + "I", inserts + 1)

    go_on(0, "", 0, "", 0)
    return best


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(700):
        turns = [(rng.choice("suax"), rng.choice(["", "", "", "truncated", "blank"])) for _ in range(rng.randrange(6))]
        conversation, steps = repair.Conversation("x"), io.BytesIO()
        for role, fault in turns:
            steps.write(conversation.add(None, role, fault))
        conversation.finish(steps)
        assert (conversation.cost, conversation.edits) == cheapest(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hi."), (1, 4, "user", "Hello?"),
            (1, 5, "user", " \t"), (1, 6, "assistant", "Bye"),
            (2, None, "assistant", "Alone."),
            (3, 0, None, "Who am I?"), (3, 1, "assistant", "You."), (3, 1, "assistant", None),
            (None, 7, "user", "Lost."), (None, 9, "assistant", "Found.")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS fault", "2 AS number", "3 AS conversation").repartition(3)
    got = {r[0]: tuple(r[1:8]) for r in repair.audit_conversations(df).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (1, 1, 1, 1, 3, 7, "KKRDDD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 1, 0, 0, 2, 3, "RDK"),
                   None: (1, 0, 0, 0, 0, 0, "KK")}
    turns = defaultdict(list)
    for r in sorted(repair.repair_conversations(df).collect(), key=lambda r: (str(r.conv_id), r.position)):
        turns[r.conv_id].append((r.edit, r.role, r.text))
    assert turns == {1: [("K", "system", "Be kind."), ("K", "user", "Hello?"), ("R", "assistant", "Hi.")],
                     3: [("R", "user", "Who am I?"), ("K", "assistant", "You.")],
                     None: [("K", "user", "Lost."), ("K", "assistant", "Found.")]}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.audit_conversations(df).collect()}
    assert digests[3] == hashlib.sha256(b"user:Who am I?\nassistant:You.").hexdigest()
    assert digests[2] == hashlib.sha256(b"").hexdigest()


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.audit_conversations(empty).collect() == repair.repair_conversations(empty).collect() == []


def test_long_conversations_go_over_batches_and_to_disk(spark, monkeypatch):
    monkeypatch.setattr(repair, "MAX_HELD", 1000)
    import pandas as pd
    n = 150_000
    role = lambda k: "assistant" if k % 2 else "user"
    columns = ["conversation", "number", "numbered", "role", "text", "fault"]
    batches = (pd.DataFrame([("1", k, True, role(k), f"{k}.", "") for k in range(at, at + 10_000)], columns=columns)
               for at in range(0, n, 10_000))
    [(conversation, turns)] = ((c, list(t)) for c, t in repair.walk(batches))
    assert (conversation.cost, conversation.edits) == (0, "K" * n)
    assert turns == [("K", role(k), f"{k}.") for k in range(n)]
