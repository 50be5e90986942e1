"""Reviewers' bursts of activity, kept up to date while reviews arrive in any order.

A reviewer's sessions lie further apart than the gap, so their number is
bounded by the time they span and not by the number of reviews. They are the
stream's state for that reviewer. Late rows may start, extend or join sessions at
any time, so no session is ever final and none expires.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlens.operators import ingest, sentiment
from revlens.sources.raw import REVIEWS_SCHEMA
from revlens.streaming import io

FIELDS = ["first", "last", "n", "total"]
PART_SCHEMA = "user_id string, first long, last long, n long, total long"
STATE_SCHEMA = "first array<long>, last array<long>, n array<long>, total array<long>"
RESULT_SCHEMA = f"user_id string, {STATE_SCHEMA}"


def join_sessions(parts: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Join sessions of the same user that are at most ``gap`` microseconds apart.

    A single review is a session too. Sessions found in parts of the rows, in
    whatever order, join to the sessions of all rows.
    """
    parts = parts.sort_values(["user_id", "first"], ignore_index=True)
    reached = parts.groupby("user_id")["last"].cummax().shift(fill_value=0)
    opens = (parts["user_id"] != parts["user_id"].shift()) | (parts["first"] - reached > gap)
    return parts.groupby(opens.cumsum()).agg(
        {"user_id": "first", "first": "min", "last": "max", "n": "sum", "total": "sum"})


def run_reviewer_sessions(spark: SparkSession, source_dir: str, pattern: str, lexicon: DataFrame,
                          stopwords: DataFrame, result_path: str, checkpoint: str,
                          gap_days: float = 7.0, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Keep the sessions of every reviewer in ``result_path`` (see :func:`read_reviewer_sessions`).

    Rows are joined to sessions within each task first, so a reviewer with very
    many reviews sends few rows to the task that holds their state.
    """
    gap = int(gap_days * 86_400_000_000)
    reviews = ingest.load_reviews(io.read_stream(spark, source_dir, REVIEWS_SCHEMA, pattern, max_files_per_trigger))
    scored = sentiment.review_polarity(reviews.where("reviewed_at IS NOT NULL"), lexicon, stopwords,
                                       carry=("reviewed_at",))
    time = F.unix_micros("reviewed_at")
    rows = scored.select("user_id", time.alias("first"), time.alias("last"), F.lit(1).cast("long").alias("n"),
                         F.col("polarity").alias("total"))

    def join_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield join_sessions(batch, gap)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(dict(zip(FIELDS, state.get)) if state.exists else {f: [] for f in FIELDS}, dtype="int64")
        known.insert(0, "user_id", key[0])
        for batch in batches:
            known = join_sessions(pd.concat([known, batch]), gap)
        values = tuple(known[f].tolist() for f in FIELDS)
        state.update(values)
        yield pd.DataFrame([(key[0], *values)], columns=["user_id", *FIELDS])

    sessions = rows.mapInPandas(join_rows, PART_SCHEMA).groupBy("user_id").applyInPandasWithState(
        update, RESULT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    io.prepare_sink(spark, result_path)
    return io.start(sessions, "update", checkpoint, lambda df, bid: io.write_batch(df, bid, result_path), available_now)


def read_reviewer_sessions(spark: SparkSession, result_path: str) -> DataFrame:
    """``user_id, session_start, session_end, n_reviews, mean_polarity`` as of the last batch."""
    schema = spark.createDataFrame([], RESULT_SCHEMA).schema
    latest = io.read_upserted(spark, result_path, schema, ["user_id"])
    return latest.select("user_id", F.inline(F.arrays_zip(*FIELDS))).select(
        "user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        F.col("n").alias("n_reviews"), (F.col("total") / F.col("n")).alias("mean_polarity"))
