"""Edge cases of the ingest and text rules. Bodies, dates and words are made up for the tests."""

from __future__ import annotations

import fixtures as fx
from revlens.operators import graph, ingest, sentiment
from revlens.operators.common import top_k
from pyspark.sql import functions as F


def test_stopword_runs(spark):
    r = ingest.load_reviews(fx.raw_reviews(spark, [("r1", "u", "b", "the a no not", "1")]))
    stop = ingest.load_stopwords(fx.word_lines(spark, fx.STOPWORDS))
    assert sentiment.review_tokens(r, stop).first()["tokens"] == []
    assert sentiment.review_tokens(r, stop, skip_after_stopword=True).first()["tokens"] == ["a", "not"]


def test_empty_word_lists(spark):
    r = ingest.load_reviews(fx.raw_reviews(spark, [("r1", "u", "b", "good bad", "1")]))
    empty = ingest.load_stopwords(fx.word_lines(spark, ["", "\r"]))
    no_lex = ingest.load_lexicon(fx.word_lines(spark, ["   ", ""]))
    assert empty.count() == 0 and no_lex.count() == 0
    assert sentiment.review_tokens(r, empty).first()["tokens"] == ["good", "bad"]
    assert sentiment.review_polarity(r, no_lex, empty).first()["polarity"] == 0


def test_word_lists_with_crlf(spark):
    stop = ingest.load_stopwords(fx.word_lines(spark, ["the\r", "and ", "The", "the"]))
    assert sorted(r[0] for r in stop.collect()) == ["The", "and ", "the"]
    lex = ingest.load_lexicon(fx.word_lines(spark, ["good\t2\r", "", "bad  -3  ", "x y", "z +4"]))
    assert sorted(tuple(r) for r in lex.collect()) == [("bad", -3), ("good", 2), ("z", 4)]


def test_k_bounds(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v long")
    assert top_k(df, 0, [F.desc("v")]).count() == 0
    assert [tuple(r) for r in top_k(df, 5, [F.desc("v")]).collect()] == [("b", 2, 1), ("a", 1, 2)]


def test_bad_rating_is_null(spark):
    b = ingest.load_businesses(fx.raw_businesses(spark, [("b1", "X", "n/a"), ("b2", "X", " 4 "),
                                                         ("b3", "X", "")]))
    assert sorted((r[0], r[2]) for r in b.collect()) == [("b1", None), ("b2", 4.0), ("b3", None)]


def test_bodies(spark):
    raw = fx.raw_review_rows(spark, [
        ("r1", "u", "b", '"Z29vZA=="', "1"),      # quoted: quotes are dropped
        ("r2", "u", "b", "Z", "1"),               # truncated
        ("r3", "u", "b", "/w==", "1"),            # not UTF-8
        ("r4", "u", "b", None, "1"),              # null body
        ("r5", "u", "b", "Z29v\r\nZA==", "1"),    # line breaks inside
        ("r6", "u", "b", "QQ", "1"),              # unpadded
        ("r7", "u", "b", "QU=B", "1"),            # padding inside
        ("r8", "u", "b", "QUJD\r\n", "1"),        # trailing line break only
        ("r9", "u", "b", "\r", "1"),              # nothing but a line break
    ])
    got = {r["review_id"]: r["text"] for r in ingest.load_reviews(raw).collect()}
    assert got == {"r1": "good", "r2": None, "r3": None, "r4": "", "r5": "good", "r6": None,
                   "r7": None, "r8": "ABC", "r9": ""}


def test_no_edges(spark):
    e = ingest.load_friendships(fx.raw_edges(spark, [], header_at=(0,)))
    assert graph.degree_stats(e).count() == 0


def test_header_rows_mid_file_dropped(spark):
    e = ingest.load_friendships(fx.raw_edges(spark, [("a", "b"), ("src_user_id", "x")],
                                             header_at=(0, 1, 2)))
    assert sorted(tuple(r) for r in e.collect()) == [("a", "b"), ("src_user_id", "x")]


def test_any_k_ranks_alike(spark):
    rows = 150_000
    df = spark.range(0, rows).selectExpr("id", "id % 7 as v").repartition(5)
    order = [F.desc("v"), F.asc("id")]
    expected = sorted(range(rows), key=lambda i: (-(i % 7), i))
    for k in (30, 120_000):
        top = top_k(df, k, order).collect()
        assert [(r[0], r[2]) for r in top] == [(i, n + 1) for n, i in enumerate(expected[:k])]


def test_keywords_read_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def words(text):
        read.add(1)
        return text.split()

    texts = spark.createDataFrame([("a", "x x y"), ("b", "y z"), ("b", "z")], "business_id string, text string")
    tokenized = texts.select("business_id", F.udf(words, "array<string>")("text").alias("tokens"))
    got = {(r.business_id, r.token, r.n_uses) for r in sentiment.business_keywords(tokenized).collect()}
    assert got == {("a", "x", 2), ("b", "z", 2)} and read.value == 3


def test_keywords_of_unnamed_businesses(spark):
    rows = [(None, ["x", "y"]), ("a", ["x", "x", "z"]), ("b", ["z"]), ("c", ["w"]), ("d", []), ("e", None)]
    tokenized = spark.createDataFrame(rows, "business_id string, tokens array<string>")
    # Three named businesses have tokens; a row without a name still counts as a user of its tokens.
    got = {(r.business_id, r.token, r.n_uses, r.n_businesses, r.weight) for r in sentiment.business_keywords(tokenized).collect()}
    assert got == {(None, "x", 1, 2, 0.405465), (None, "y", 1, 1, 1.098612), ("a", "x", 2, 2, 0.81093),
                   ("a", "z", 1, 2, 0.405465), ("b", "z", 1, 2, 0.405465), ("c", "w", 1, 1, 1.098612)}
