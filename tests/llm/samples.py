"""Rows and helpers for tests that compare an operator with a plain restatement."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Rows made up for these tests: nulls, empty and odd texts, repeated rows and ids.
ODD_ROWS = [
    (None, "a row without an id", "en", "web", 19),
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\r\n", "en", None, 4),
    (4, "one", "en", "web", 3),
    (4, "one", "en", "web", 3),
    (5, "zwei drei vier   fünf \U0001f600", "de", "web", 20),
    (6, "\x00 nul \x1f and \x7f controls", "en", "web", 20),
    (7, "x" * 5000, "en", "web", 5000),
    (8, "again and " * 3000, "en", "web", 30000),
    (-9, "Again AND " * 3000, "en", "web", 30000),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Documents numbered from 0 with the given texts."""
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return WORD.findall(text or "")
