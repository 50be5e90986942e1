"""A stored table of current reviews that takes one export after another.

Reviews are dealt into buckets by id. A merge writes only buckets in which an
export changes something, into a new folder, and then publishes a list of all
buckets and their folders as one small file. Readers follow the latest list, so
they see a merge whole or not at all, and a merge that fails leaves no trace in
what they see. Nothing is overwritten or deleted. One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ingest import load_reviews

#: What decides between versions of a review, the first column weighing most. Null is lowest.
VERSION = ("reviewed_at", "text", "user_id", "business_id")
COLUMNS = ("review_id", "user_id", "business_id", "text", "reviewed_at")
_SCHEMA = "review_id string, user_id string, business_id string, text string, reviewed_at timestamp"
_LIST_SCHEMA = "merge long, bucket int, folder string"
BUCKETS = 256


def latest_versions(reviews: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per review_id: the version with the latest time, ties by text, user and business.

    ``within`` names columns that all versions of a review share, such as the one
    by which the rows are already partitioned; they are kept.
    """
    newest = reviews.groupBy(*within, "review_id").agg(F.max(F.struct(*VERSION)).alias("v"))
    return newest.select(*within, "review_id", *[F.col(f"v.{c}").alias(c) for c in COLUMNS[1:]])


def _published(spark: SparkSession, path: str) -> list:
    """The latest list of buckets; there are at most as many as a store was made with."""
    try:
        lists = spark.read.schema(_LIST_SCHEMA).parquet(f"{path}/merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return lists.join(lists.agg(F.max("merge").alias("merge")), "merge", "left_semi").collect()


def _read(spark: SparkSession, path: str, buckets: list) -> DataFrame:
    if not buckets:
        return spark.createDataFrame([], f"{_SCHEMA}, bucket int")
    folders = [f"{path}/rows/merge={b.folder}/bucket={b.bucket}" for b in buckets]
    return (spark.read.schema(f"{_SCHEMA}, merge string, bucket int").option("basePath", f"{path}/rows")
            .parquet(*folders).select(*COLUMNS, "bucket"))


def current_reviews(spark: SparkSession, path: str) -> DataFrame:
    """``review_id, user_id, business_id, text, reviewed_at`` of every review's current version."""
    return _read(spark, path, [b for b in _published(spark, path) if b.folder]).select(*COLUMNS)


def _changed_buckets(incoming: DataFrame, stored: DataFrame) -> set[int]:
    """Buckets in which an incoming review is new or newer than its stored version.

    Times settle most buckets. Texts are read only for buckets in which reviews
    of equal time are all that could have changed.
    """
    version = lambda side, columns: F.struct(*[F.col(f"{side}.{c}") for c in columns])
    newer = lambda columns: F.col("s.bucket").isNull() | (version("i", columns) > version("s", columns))
    both = incoming.alias("i").join(stored.alias("s"), "review_id", "left")
    by_time = both.groupBy(F.col("i.bucket").alias("bucket")).agg(
        F.bool_or(newer(VERSION[:1])).alias("changed"),
        F.bool_or(F.col("i.reviewed_at").eqNullSafe(F.col("s.reviewed_at"))).alias("tied")).collect()
    changed = {r.bucket for r in by_time if r.changed}
    tied = [r.bucket for r in by_time if r.tied and not r.changed]
    if tied:
        rest = both.where(F.col("i.bucket").isin(tied) & F.col("s.bucket").isin(tied) & newer(VERSION))
        changed |= {r.bucket for r in rest.select(F.col("i.bucket").alias("bucket")).distinct().collect()}
    return changed


def merge_export(raw: DataFrame, path: str, buckets: int = BUCKETS) -> int:
    """Merge raw review rows into the store at ``path`` and return how many buckets changed.

    The first merge makes the store and sets its number of buckets. The result
    doesn't depend on how rows are split into exports or on their order, and
    rows merged before change nothing.
    """
    spark = raw.sparkSession
    before = _published(spark, path)
    folder = uuid.uuid4().hex
    many = len(before) or buckets
    incoming = latest_versions(load_reviews(raw)).withColumn(
        "bucket", F.pmod(F.xxhash64("review_id"), F.lit(many)).cast("int"))
    filled = [b for b in before if b.folder]
    if filled:
        # Written once, since both the comparison and the merge read it.
        incoming.write.parquet(f"{path}/incoming/{folder}")
        incoming = spark.read.schema(incoming.schema).parquet(f"{path}/incoming/{folder}")
        changed = _changed_buckets(incoming, _read(spark, path, filled))
        if not changed:
            return 0
        touched = _read(spark, path, [b for b in filled if b.bucket in changed])
        versions = touched.unionByName(incoming.where(F.col("bucket").isin(changed)))
        # At most two versions of a review are left, so they can meet where their bucket is written.
        merged = latest_versions(versions.repartition("bucket"), within=("bucket",))
    else:
        merged = incoming.repartition("bucket")
    merged.write.partitionBy("bucket").parquet(f"{path}/rows/merge={folder}")
    files = spark.read.schema(f"{_SCHEMA}, bucket int").parquet(f"{path}/rows/merge={folder}").inputFiles()
    written = {int(f.rpartition("/bucket=")[2].partition("/")[0]) for f in files}
    if before and not written:
        return 0

    old = {b.bucket: b.folder for b in before}
    listed = [(before[0].merge + 1 if before else 1, k, folder if k in written else old.get(k))
              for k in range(many)]
    spark.createDataFrame(listed, _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/merges")
    return len(written)
