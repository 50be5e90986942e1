"""Reviewer sessions built from day blocks equal a direct walk over each reviewer's times."""

from __future__ import annotations

import datetime as dt
import random

from revlens.operators import sentiment


def brute_force(rows, gap_days):
    by_user = {}
    for user, t, p in rows:
        by_user.setdefault(user, []).append((t, p))
    out = []
    for user, items in by_user.items():
        items.sort()
        current = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if (cur[0] - prev[0]).total_seconds() > gap_days * 86400:
                out.append((user, current))
                current = []
            current.append(cur)
        out.append((user, current))
    return sorted((u, s[0][0], s[-1][0], len(s), round(sum(p for _, p in s) / len(s), 9))
                  for u, s in out)


def test_sessions_match_direct_walk(spark):
    rng = random.Random(7)
    start = dt.datetime(2010, 1, 1)
    rows = []
    # An invented timeline: one very active reviewer with bursts on the same
    # day, gaps of exactly seven days and long pauses; two quieter reviewers.
    t = start
    for i in range(400):
        t += dt.timedelta(seconds=rng.choice([30, 3600, 86400 * 2, 86400 * 7, 86400 * 7 + 1,
                                              86400 * 30]))
        rows.append(("hot", t, rng.randint(-5, 5)))
    for user in ("a", "b"):
        for i in range(20):
            rows.append((user, start + dt.timedelta(days=rng.randint(0, 400)), rng.randint(-3, 3)))
    rows.append(("a", start, 1))
    rows.append(("a", start, 2))
    df = spark.createDataFrame(rows, "user_id string, reviewed_at timestamp, polarity long")
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["n_reviews"],
                  round(r["mean_polarity"], 9))
                 for r in sentiment.reviewer_sessions(df, gap_days=7).collect())
    assert got == brute_force(rows, 7)
