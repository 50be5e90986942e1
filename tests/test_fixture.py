"""Hand-worked values on a six-review fixture (see fixtures.py)."""

from __future__ import annotations

import datetime as dt

import pytest

import fixtures as fx
from revlens.operators import cities, graph, ingest, sentiment


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "reviews": ingest.load_reviews(fx.raw_reviews(spark, header_at=(0, 3))),
        "businesses": ingest.load_businesses(fx.raw_businesses(spark)),
        "edges": ingest.load_friendships(fx.raw_edges(spark, header_at=(0, 4))),
        "lexicon": ingest.load_lexicon(fx.word_lines(spark, fx.LEXICON)),
        "stopwords": ingest.load_stopwords(fx.word_lines(spark, fx.STOPWORDS)),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def approx_rows(df, places=6):
    return sorted(tuple(round(v, places) if isinstance(v, float) else v for v in r)
                  for r in df.collect())


def test_lexicon_later_line_wins(tables):
    lex = dict(rows(tables["lexicon"]))
    assert len(lex) == 6 and lex["good"] == 3 and lex["not good"] == -2


def test_city_means(tables):
    assert approx_rows(cities.mean_rating_by_city(tables["businesses"])) == [
        ("Mesa", 2.0), ("Tempe", 3.75), ("tempe", 5.0)]


def test_header_look_alike_is_data(spark):
    """A row that differs from the header in its body only is data, also where bodies aren't read."""
    header = fx.REVIEW_COLUMNS
    alike = (*header[:3], "other", header[4])
    raw = fx.raw_review_rows(spark, [header, alike, (*header[:3], None, header[4]), ("r", "u", "b", None, None)])
    assert rows(ingest.load_review_facts(raw).select("review_id")) == [("r",), ("review_id",), ("review_id",)]


def test_city_gap_and_keywords(tables):
    """Means 3 (b1), -1.5 (b2), 0 (b3) and 2 (b4) against ratings 4.5, 3, 2 and 5."""
    polarity = sentiment.review_polarity(tables["reviews"], tables["lexicon"], tables["stopwords"])
    gaps = cities.city_rating_gap(polarity, tables["businesses"]).collect()
    assert {r["city"]: r["n_businesses"] for r in gaps} == {"Mesa": 1, "Tempe": 2, "tempe": 1}
    assert sum(r["gap"] * r["n_businesses"] for r in gaps) == pytest.approx(0)
    words = sentiment.business_keywords(sentiment.review_tokens(tables["reviews"], tables["stopwords"]), 1)
    assert [(r[0], r[1], r[2], r[3]) for r in words.orderBy("business_id").collect()] == [
        ("b1", "food", 1, 1), ("b2", "bad", 2, 1), ("b4", "café", 2, 1)]


def test_degrees(tables):
    e = tables["edges"]
    assert rows(graph.out_degrees(e)) == [("u1", 3), ("u2", 2), ("u3", 1), ("u4", 1)]
    assert rows(graph.in_degrees(e)) == [("u2", 4), ("u3", 2), ("u5", 1)]
    assert approx_rows(graph.degree_stats(e)) == [("in", 3, 2.333333, 2.0), ("out", 4, 1.75, 1.5)]
    assert rows(graph.degree_stats(e, integer_division=True)) == [("in", 3, 2, 2), ("out", 4, 1, 1)]


def test_tokens_and_polarity(tables):
    toks = {r["review_id"]: r["tokens"] for r in
            sentiment.review_tokens(tables["reviews"], tables["stopwords"]).collect()}
    assert toks == {"r1": ["good", "food", "great", "service"], "r2": ["bad,", "bad", "good"],
                    "r3": ["goodbad"], "r4": [], "r5": ["café", "café"], "r6": ["bad", "day"]}
    pol = {r["review_id"]: (r["polarity"], r["n_tokens"], r["n_matched"]) for r in
           sentiment.review_polarity(tables["reviews"], tables["lexicon"], tables["stopwords"])
           .collect()}
    assert pol == {"r1": (6, 4, 2), "r2": (0, 3, 2), "r3": (0, 1, 0), "r4": (0, 0, 0),
                   "r5": (2, 2, 2), "r6": (-3, 2, 1)}


def test_top_businesses(tables):
    top = sentiment.top_businesses_by_sentiment(tables["reviews"], tables["lexicon"],
                                                tables["stopwords"])
    assert [tuple(r) for r in top.collect()] == [("b1", 6, 1), ("b4", 2, 2), ("b3", 0, 3),
                                                 ("b2", -3, 4)]


def test_top_businesses_legacy_options(tables):
    top = sentiment.top_businesses_by_sentiment(tables["reviews"], tables["lexicon"],
                                                tables["stopwords"], ascii_lower=True,
                                                skip_after_stopword=True)
    assert [tuple(r) for r in top.collect()] == [("b1", 5, 1), ("b4", 1, 2), ("b3", 0, 3),
                                                 ("b2", -3, 4)]


def test_legacy_tokens(tables):
    toks = {r["review_id"]: r["tokens"] for r in
            sentiment.review_tokens(tables["reviews"], tables["stopwords"], ascii_lower=True,
                                    skip_after_stopword=True).collect()}
    assert toks["r3"] == ["no", "goodbad"]
    assert toks["r5"] == ["cafÉ", "café"]
