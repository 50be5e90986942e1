"""Clean tables of one input folder, loaded lazily and on demand."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import ingest
from revlens.sources.raw import read_raw


class Tables:
    """The clean review, business, friendship, lexicon and stop-word tables
    read from a folder holding one Parquet table per raw export.

    Each property is a lazy DataFrame; nothing is read until a query runs, and
    Catalyst prunes the columns a query does not use.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread a scan over all cores when its files give fewer splits than
        the cluster has cores (a few large row groups). Each core then moves
        less than one split, which costs less than leaving cores idle while
        texts are decoded."""
        try:
            cores = self.spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:
            # Sessions without RDD access (Spark Connect) keep the scan as it is.
            return df
        return df.repartition(cores) if splits < cores else df

    @cached_property
    def reviews(self) -> DataFrame:
        return ingest.load_reviews(self.spread(self.raw("reviews")))

    @cached_property
    def review_facts(self) -> DataFrame:
        """Reviews without their texts, for queries that need none."""
        return ingest.load_review_facts(self.raw("reviews"))

    @cached_property
    def businesses(self) -> DataFrame:
        return ingest.load_businesses(self.raw("businesses"))

    @cached_property
    def friendships(self) -> DataFrame:
        return ingest.load_friendships(self.raw("friendships"))

    @cached_property
    def lexicon(self) -> DataFrame:
        return ingest.load_lexicon(self.raw("lexicon"))

    @cached_property
    def stopwords(self) -> DataFrame:
        return ingest.load_stopwords(self.raw("stopwords"))
