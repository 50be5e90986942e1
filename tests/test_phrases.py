"""Terms of several words: the longest match counts, as in a plain reading of the words."""

from __future__ import annotations

from compare import data_dir
from revlens.operators import phrases, sentiment
from revlens.plans import jobs
from revlens.plans.tables import Tables


def _read(words, terms):
    """Polarity, matches and phrases, word by word."""
    at = polarity = matched = longer = 0
    most = max(len(t.split(" ")) for t in terms)
    while at < len(words):
        n = next((n for n in range(min(most, len(words) - at), 0, -1) if " ".join(words[at:at + n]) in terms), 0)
        if n:
            polarity += terms[" ".join(words[at:at + n])]
            matched += 1
            longer += n > 1
        at += n or 1
    return polarity, matched, longer


def _frames(spark, texts, terms, stops):
    reviews = spark.createDataFrame([(str(i), "u", "b", t) for i, t in enumerate(texts)],
                                    "review_id string, user_id string, business_id string, text string")
    return (reviews, spark.createDataFrame(list(terms.items()), "term string, score int"),
            spark.createDataFrame([(w,) for w in stops], "word string"))


def test_longest_match_wins(spark):
    terms = {"good": 3, "not good": -2, "not good at all": -4, "all": 1, "at": 5, "it's great": 2, "bad": -3}
    texts = ["Not good", "not GOOD at all!", "not good at", "not\ngood. all", "good good not", "not/good bad",
             "not not good at all all", "", None, "it's great", "good"]
    frames = _frames(spark, texts, terms, ["not", "at"])
    got = {r["review_id"]: tuple(r)[3:] for r in phrases.phrase_sentiment(*frames).collect()}
    assert got == {"0": (-2, 1, 1), "1": (-4, 1, 1), "2": (-2, 1, 1), "3": (-1, 2, 1), "4": (6, 2, 0), "5": (-3, 1, 0),
                   "6": (-3, 2, 1), "7": (0, 0, 0), "8": (0, 0, 0), "9": (2, 1, 1), "10": (3, 1, 0)}


def test_single_words_score_as_before(spark):
    frames = _frames(spark, ["good the bad good", "The day", None], {"good": 3, "bad": -3, "the": 9}, ["the"])
    old = sentiment.review_polarity(*frames).select("review_id", "polarity").collect()
    assert phrases.phrase_sentiment(*frames).select("review_id", "polarity").collect() == old
    none = phrases.phrase_sentiment(frames[0], frames[1].limit(0), frames[2])
    assert [tuple(r)[3:] for r in none.collect()] == [(0, 0, 0)] * 3


def test_given_reviews(spark):
    for folder in ("odd", "sf0.001"):
        t = Tables(spark, data_dir(folder))
        stops = {r["word"] for r in t.stopwords.collect()}
        terms = {r["term"]: r["score"] for r in t.lexicon.collect() if r["term"] not in stops}
        want = sorted((*r[:3], *_read(r["tokens"], terms)) for r in sentiment.tokenize_reviews(t.reviews).select(
            "review_id", "user_id", "business_id", "tokens").collect())
        assert sorted(map(tuple, jobs.phrase_sentiment(spark, t.base_dir).collect())) == want
        assert any(r[-1] for r in want)
