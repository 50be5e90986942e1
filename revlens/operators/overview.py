"""One analysis-ready row per review, with what the other tables say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import out_degrees
from revlens.operators.ingest import distinct_businesses
from revlens.operators.sentiment import review_polarity


def review_overview(reviews: DataFrame, businesses: DataFrame, friendships: DataFrame,
                    lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every review row with ``text_length, polarity``, its business's ``city`` and
    ``stars`` (null if unlisted) and its reviewer's ``out_degree`` (0 without friends)."""
    scored = review_polarity(reviews.withColumn("text_length", F.length("text").cast("long")), lexicon, stopwords,
                             carry=("reviewed_at", "text_length"))
    listed = distinct_businesses(businesses).withColumn("city", F.when(F.col("city") != "", F.col("city")))
    degrees = out_degrees(friendships).withColumnRenamed("degree", "out_degree")
    return (scored.join(listed, "business_id", "left").join(degrees, "user_id", "left")
            .select("review_id", "user_id", "business_id", "reviewed_at", "text_length", F.col("polarity").cast("long").alias("polarity"),
                    "city", "stars", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))
