"""Differences between sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from samples import ODD_ROWS

from revlens.llm import source_divergence as module
from revlens.llm.source_divergence import radix_order, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, min_documents, top):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        found = Counter(t.translate(LOWER) for t in TERM.findall(text))
        sources[lang].add(source)
        documents[lang].update(found.keys())
        counts[lang, source].update(found)
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        share = lambda n, of: 1 + 10**9 * (n + 5) // (of + 5 * len(kept))
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in names}
        q = {t: share(sum(counts[lang, s][t] for s in names), sum(total.values())) for t in kept}
        for s in names:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                yield from ((lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found[:most], 1))


@pytest.mark.parametrize("block_numbers", [1 << 20, 7])
def test_equals_plain_counting(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(module, "BLOCK_NUMBERS", block_numbers)
    rng = random.Random(4)
    # Terms of all lengths around 8 and 16 bytes, many with equal starts.
    terms = ["ab" * (n // 2) + c for n in (0, 2, 6, 8, 14, 16, 18, 40) for c in ("a", "B", "é", "漢")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["web", "news", "", None]),
             rng.choice([" ", "1", "\n"]).join(rng.choices(terms, k=rng.randrange(12)))) for _ in range(300)]
    rows += [(lang, source, text) for _, text, lang, source, _ in ODD_ROWS] + [("xx", "a", "rare"), ("xx", "b", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    got = [tuple(r) for r in source_divergence(docs, min_documents=9, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == set(plain(rows, 9, 4))


def test_no_rows_and_clashing_columns(spark, no_docs, odd_docs):
    assert source_divergence(no_docs).collect() == []
    clashing = odd_docs.selectExpr("*", "1 AS term", "2 AS n", "3 AS part", "4 AS value")
    assert source_divergence(clashing).columns == ["lang", "source", "part", "item", "value", "rank"]


def test_counts_beyond_64_bits_stay_exact(spark):
    n = 5 * 10**15
    row = spark.createDataFrame([(n, 2 * n, 3)], "n long, total long, kept long").select(
        module._share(module.F.col("n"), module.F.col("total"), module.F.col("kept"))).first()
    assert row[0] == 1 + 10**9 * (n + 5) // (2 * n + 15)


def test_radix_order_is_stable():
    rng = np.random.default_rng(5)
    words = [rng.integers(0, 3, 1000, np.uint64) << np.uint64(s) for s in (50, 3)]
    assert radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()
