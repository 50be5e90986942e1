"""Small hand-made input tables. All ids, texts and ratings are invented for the tests."""

from __future__ import annotations

import base64

from revlens.sources.raw import BUSINESS_COLUMNS, REVIEW_COLUMNS


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


# (review_id, user_id, business_id, decoded text, review_date)
REVIEWS = [
    ("r1", "u1", "b1", "Good food. GREAT service!", "1262304000"),
    ("r2", "u1", "b2", "bad, bad; not good", "1293840000.5"),
    ("r3", "u2", "b1", "the no good/bad", "999999999"),
    ("r4", "u3", "b3", "", "1293839999"),
    ("r5", "u1", "b4", "CAFÉ café", "1325376000"),
    ("r6", "u2", "b2", "a bad day", "1300000000"),
]
BUSINESSES = [("b1", "Tempe", "4.5"), ("b2", "Tempe", "3.0"), ("b3", "Mesa", "2.0"),
              ("b4", "tempe", "5.0")]
EDGES = [("u1", "u2"), ("u1", "u2"), ("u1", "u3"), ("u2", "u3"), ("u2", "u2"), ("u3", "u5"),
         ("u4", "u2")]
LEXICON = ["good 2", "great 3", "bad -3", "no -1", "not good -2", "café 1", "good 3"]
STOPWORDS = ["the", "a", "no", "not"]


def raw_reviews(spark, rows=None, header_at=(0,)):
    rows = [(i, u, b, b64(t) if t else "", d) for i, u, b, t, d in (rows or REVIEWS)]
    for pos in header_at:
        rows.insert(pos, REVIEW_COLUMNS)
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REVIEW_COLUMNS))


def raw_review_rows(spark, rows):
    """Raw review rows given exactly (bodies already encoded or corrupt)."""
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REVIEW_COLUMNS))


def raw_businesses(spark, rows=None, header_at=(0,)):
    full = [(b, "name", "addr", c, "AZ", "85281", "33.4", "-111.9", s, "10", "Food")
            for b, c, s in (rows or BUSINESSES)]
    for pos in header_at:
        full.insert(pos, BUSINESS_COLUMNS)
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS))


def raw_edges(spark, rows=None, header_at=(0,)):
    rows = list(rows if rows is not None else EDGES)
    for pos in header_at:
        rows.insert(pos, ("src_user_id", "dst_user_id"))
    return spark.createDataFrame(rows, "src_user_id string, dst_user_id string")


def word_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                                 "line_no bigint, line string")
