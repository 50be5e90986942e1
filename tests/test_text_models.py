"""Predicted stars and copied reviews on made-up texts."""

from __future__ import annotations

import datetime as dt
import random

from revlens.operators.copies import copied_reviews
from revlens.operators.star_model import predict_business_stars


def test_own_stars_never_reach_a_prediction(spark):
    rng = random.Random(8)
    stars = {f"b{k}": rng.choice([1.0, 2.0, 3.0, 4.0, 5.0]) for k in range(120)}
    texts = [(b, " ".join(rng.choices(["good", "fine", "food"] if rng.random() * 5 < s else ["bad", "cold", "food"], k=6)))
             for b, s in stars.items() for _ in range(8)] + [("silent", None), ("unlisted", "good fine")]
    reviews = spark.createDataFrame(texts, "business_id string, text string").repartition(1)

    def predict(rated):
        table = spark.createDataFrame([(b, "x", s) for b, s in rated.items()], "business_id string, city string, stars double")
        return {r.business_id: r for r in predict_business_stars(reviews, table.repartition(1)).collect()}

    first = predict(stars)
    assert set(first) == {*stars, "silent", "unlisted"} and all(1 <= r.predicted_stars <= 5 for r in first.values())
    mean = sum(stars.values()) / len(stars)
    error = sum((first[b].predicted_stars - s) ** 2 for b, s in stars.items())
    assert error < 0.5 * sum((s - mean) ** 2 for s in stars.values())
    for changed in ("b3", "b77"):
        second = predict(stars | {changed: 1.0 if stars[changed] > 3 else 5.0})
        assert abs(second[changed].predicted_stars - first[changed].predicted_stars) < 1e-9
        assert any(abs(second[b].predicted_stars - first[b].predicted_stars) > 1e-6 for b in stars)
    assert {r.predicted_stars for r in predict({}).values()} == {3.0}


def test_copied_reviews_are_true_and_nearly_all_found(spark):
    rng = random.Random(9)
    day = lambda k: dt.datetime(2010, 1, 1) + dt.timedelta(days=k)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    # A popular text with many copies, pairs of texts, and texts that share only their start.
    popular, greeting, rows = words(40), words(4), []
    for k in range(300):
        text = list(popular) if k % 3 == 0 else greeting + words(rng.randrange(1, 40))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        rows.append((f"r{k}", day(rng.randrange(500)), text))
        if k % 5 == 1:
            rows.append((f"c{k}", day(rng.randrange(500)), text[:-1] + words(rng.randrange(3))))
    rows += rows[:10] + [("null", None, popular), ("short", day(900), popular[:2]), ("r0", day(901), popular), ("none", day(9), None)]
    phrases = [set(zip(t or (), (t or ())[1:], (t or ())[2:])) for _, _, t in rows]
    true = {}
    for (one, at, _), p in zip(rows, phrases):
        for (other, before, _), q in zip(rows, phrases):
            if one != other and at and before and before < at and p and q and 2 * len(p & q) >= len(p | q):
                true.setdefault(one, set()).add((other, round(len(p & q) / len(p | q), 9)))
    df = spark.createDataFrame(rows, "review_id string, reviewed_at timestamp, tokens array<string>").repartition(3)
    got = copied_reviews(df).collect()
    assert len(got) == len({r.review_id for r in got}) >= 0.95 * len(true) > 50
    assert all((r.source_review_id, round(r.similarity, 9)) in true[r.review_id] for r in got)


def test_common_phrases_of_earlier_reviews_hide_no_copy(spark):
    rng = random.Random(10)
    day = lambda k: dt.datetime(2010, 1, 1) + dt.timedelta(days=k)
    rows = []
    for n in range(8):
        text = [f"t{n}w{k}" for k in range(20)]
        # Made-up earlier reviews that each share one phrase with the text and nothing else.
        rows += [(f"e{n}.{k}.{i}", day(i), text[k:k + 3] + [f"x{rng.randrange(10**9)}" for _ in range(20)]) for k in range(18) for i in range(6)]
        rows += [(f"source{n}", day(100), text), (f"copy{n}", day(200), text[:-1] + ["end"])]
    df = spark.createDataFrame(rows, "review_id string, reviewed_at timestamp, tokens array<string>")
    got = {(r.review_id, r.source_review_id) for r in copied_reviews(df).collect()}
    assert got == {(f"copy{n}", f"source{n}") for n in range(8)}
