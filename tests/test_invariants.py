"""Invariants that tie the jobs together, on the table folders and on repartitioned input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalize
from revlens.operators import graph, sentiment
from revlens.plans import jobs
from revlens.plans.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return Tables(spark, data_dir(request.param))


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_degrees_sum_to_edges(tables):
    n_edges = tables.friendships.count()
    assert total(graph.out_degrees(tables.friendships), "degree") == n_edges
    assert total(graph.in_degrees(tables.friendships), "degree") == n_edges


def test_polarity_sums_to_business_scores(tables):
    pol = sentiment.review_polarity(tables.reviews, tables.lexicon, tables.stopwords)
    per_business = pol.groupBy("business_id").agg(F.sum("polarity").alias("score"))
    direct = sentiment.business_scores(tables.reviews, tables.lexicon, tables.stopwords)
    assert normalize(per_business.collect()) == normalize(direct.collect())
    contributions = sentiment.lexicon_term_contributions(tables.reviews, tables.lexicon,
                                                         tables.stopwords)
    assert total(contributions, "total_score") == total(pol, "polarity")


def test_repartitioning_changes_nothing(spark):
    base = data_dir("odd")
    plain = jobs.top_businesses_by_sentiment(spark, base).collect()
    t = Tables(spark, base)
    shuffled = t.raw("reviews").repartition(7, "user_id")
    from revlens.operators import ingest
    again = sentiment.top_businesses_by_sentiment(ingest.load_reviews(shuffled), t.lexicon,
                                                  t.stopwords).collect()
    assert plain == again
