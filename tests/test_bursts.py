"""Busy spans found from daily blocks equal a direct scan of each business's reviews."""

from __future__ import annotations

import datetime as dt
import random

from revlens.operators.bursts import review_bursts

WEEK = dt.timedelta(days=7)


def _scan(rows, min_reviews, factor):
    out = []
    for business in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == business)
        spans = []
        for t in sorted({r[1] for r in own}):
            week = [r for r in own if t - WEEK < r[1] <= t]
            before = sum(t - 53 * WEEK < r[1] <= t - WEEK for r in own)
            if len(week) >= min_reviews and 52 * len(week) >= factor * before:
                first = min(r[1] for r in week)
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = t
                else:
                    spans.append([first, t])
        for first, last in spans:
            inside = [r for r in own if first <= r[1] <= last]
            out.append((business, first, last, len(inside), len({r[0] for r in inside}),
                        round(sum(r[2] for r in inside) / len(inside), 9)))
    return sorted(out)


def test_bursts_match_direct_scan(spark):
    rng = random.Random(3)
    rows = []
    # Invented review times: quiet years, busy days, pauses of exactly one week and 53 weeks,
    # and times before 1970.
    for business in range(6):
        t = dt.datetime(1969, 6, 1) + dt.timedelta(seconds=business)
        for _ in range(250):
            t += rng.choice([dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(hours=5), dt.timedelta(days=2),
                             WEEK, WEEK - dt.timedelta(microseconds=1), dt.timedelta(days=20), 52 * WEEK, 53 * WEEK][:4 + business])
            rows.append((f"b{business}", f"u{rng.randrange(9)}", t, rng.randrange(-4, 5)))
    df = spark.createDataFrame(rows + [("b0", "u1", None, 3)], "business_id string, user_id string, reviewed_at timestamp, polarity long")
    for min_reviews, factor in ((3, 3), (2, 1.5), (4, 8)):
        got = sorted((*r[:5], round(r[5], 9)) for r in review_bursts(df, min_reviews, factor).select(
            "business_id", "burst_start", "burst_end", "n_reviews", "n_reviewers", "mean_polarity").collect())
        assert got == _scan(rows, min_reviews, factor) and got
    assert review_bursts(df.limit(0)).collect() == []
