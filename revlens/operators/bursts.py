"""Spans in which a business gets far more reviews than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds
WEEK = 7 * DAY


def review_bursts(scored: DataFrame, min_reviews: int = 3, factor: float = 3) -> DataFrame:
    """``business_id, burst_start, burst_end, n_reviews, n_reviewers, mean_polarity``.

    ``scored`` has a row per review: ``business_id, user_id, reviewed_at, polarity``;
    rows without a time are left out. The week up to a review is busy when it
    holds at least ``min_reviews`` reviews of the business and ``factor`` times
    the weekly mean of the 52 weeks before it. Busy weeks that share a review
    form one burst.

    A business may hold a large part of all reviews, so they are counted in
    blocks of one business and day. A week back from a time begins at the same
    time of day seven days earlier: the reviews of that day take part in the
    block too, and whole days between come from a table of daily counts.
    """
    micros = F.unix_micros("reviewed_at")
    rows = scored.where("reviewed_at IS NOT NULL").select(
        "business_id", "user_id", "reviewed_at", "polarity", micros.alias("us"), F.floor(micros / F.lit(DAY)).alias("day"))
    times = rows.groupBy("business_id", "day", "us").agg(F.count(F.lit(1)).alias("n"))

    def shifted(days: int, kind: str):
        counts = [(F.col("n") if k == kind else F.lit(0).cast("long")).alias(k) for k in ("today", "week_ago", "year_ago")]
        return F.struct((F.col("day") + days).alias("day"), (F.col("us") + days * DAY).alias("us"), *counts)

    events = times.select("business_id", F.inline(F.array(
        shifted(0, "today"), shifted(7, "week_ago"), shifted(371, "year_ago"))))
    so_far = (Window.partitionBy("business_id", "day").orderBy("us")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    counted = events.select("business_id", "day", "us", "today", *[
        F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("today", "week_ago", "year_ago")]).where("today > 0")

    by_day = Window.partitionBy("business_id").orderBy("day")
    days = times.groupBy("business_id", "day").agg(F.sum("n").alias("n")).select(
        "business_id", "day",
        F.coalesce(F.sum("n").over(by_day.rangeBetween(-7, -1)), F.lit(0)).alias("last_days"),
        F.coalesce(F.sum("n").over(by_day.rangeBetween(-371, -8)), F.lit(0)).alias("days_before"))
    in_week = F.col("today_so_far") + F.col("last_days") - F.col("week_ago_so_far")
    before = F.col("week_ago_so_far") + F.col("days_before") - F.col("year_ago_so_far")
    busy = counted.join(days, ["business_id", "day"]).where((in_week >= min_reviews) & (in_week * 52 >= before * factor))

    # Busy weeks that end on one day share a review, so each day is one step.
    steps = busy.groupBy("business_id", "day").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    apart = F.col("first") - F.lag("last").over(by_day) >= WEEK
    bursts = (steps.withColumn("burst", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(
                  by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy("business_id", "burst").agg((F.min("first") - WEEK).alias("after"), F.max("last").alias("until")))
    covered = bursts.withColumn("day", F.explode(F.sequence(
        F.floor(F.col("after") / F.lit(DAY)), F.floor(F.col("until") / F.lit(DAY)))))
    return (rows.join(covered, ["business_id", "day"]).where("us > after AND us <= until")
            .groupBy("business_id", "burst").agg(
                F.min("reviewed_at").alias("burst_start"), F.max("reviewed_at").alias("burst_end"),
                F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("user_id").alias("n_reviewers"),
                F.avg("polarity").alias("mean_polarity"))
            .drop("burst"))
