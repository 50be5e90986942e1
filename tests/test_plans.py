"""Physical plans: built-ins only, broadcast word table, pushed-down scans."""

from __future__ import annotations

from compare import data_dir
from revlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    df = jobs.top_businesses_by_sentiment(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in plan(df) or "broadcast" in text.lower()
    assert "TakeOrderedAndProject" in plan(df)


def test_text_free_query_reads_no_bodies(spark):
    text = jobs.most_reviewed_businesses(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    with_body = [line for line in scans if "review_text" in line]
    assert len(scans) == 2 and len(with_body) == 1


def test_scoring_reviews_needs_no_shuffle(spark):
    df = jobs.review_polarity(spark, data_dir("sf0.01"))
    assert "hashpartitioning" not in plan(df)


def test_per_city_top_k_limits_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.most_reviewed_businesses_per_city(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_direction_top_k_limits_each_task(spark):
    df = jobs.top_degree_users(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_keywords_read_word_uses_once_after_counting(spark):
    df = jobs.business_keywords(spark, data_dir("sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert len([line for line in lines if "Relation" in line and "n_uses" in line]) == 1
