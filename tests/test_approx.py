"""Approximate jobs stay inside their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import data_dir
from revlens.operators import sentiment
from revlens.plans import jobs
from revlens.plans.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers(spark, folder):
    exact = jobs.distinct_reviewers(spark, data_dir(folder)).first()[0]
    est = jobs.approx_distinct_reviewers(spark, data_dir(folder)).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_degree_quantiles(spark, folder):
    base = data_dir(folder)
    degrees = {"out": sorted(r[1] for r in jobs.out_degrees(spark, base).collect()),
               "in": sorted(r[1] for r in jobs.in_degrees(spark, base).collect())}
    got = jobs.approx_degree_quantiles(spark, base).collect()
    assert len(got) == 6
    for direction, q, degree in got:
        assert _rank_ok(degrees[direction], degree, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_length_quantiles(spark, folder):
    base = data_dir(folder)
    lengths = sorted(len(r["text"]) for r in jobs.load_reviews(spark, base).collect()
                     if r["text"] is not None)
    got = jobs.approx_review_length_quantiles(spark, base).collect()
    assert [r[0] for r in got] == [0.5, 0.9, 0.99]
    for q, length in got:
        assert _rank_ok(lengths, length, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_terms(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    counts = {r["token"]: r["n_occurrences"] for r in
              sentiment.term_counts(t.reviews, t.lexicon, t.stopwords).collect()}
    total = sum(counts.values())
    ck = sorted(counts.values(), reverse=True)[9]
    got = jobs.approx_top_terms(spark, base).collect()
    assert len(got) == 10
    for token, est in got:
        assert abs(est - counts[token]) <= 0.001 * total
        assert counts[token] >= ck - 0.002 * total
    returned = {r[0] for r in got}
    assert all(t in returned for t, c in counts.items() if c > ck + 0.002 * total)
