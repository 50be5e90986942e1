"""Approximate heavy hitters over review tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_terms(tokens: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """``token, est_occurrences``: the k most frequent tokens, estimated.

    Each task keeps a frequent-items sketch of at most ``max_items_tracked``
    counters and the sketches merge; the counting error is at most a
    ``1/max_items_tracked`` share of all tokens, whatever the vocabulary size,
    and no per-token table is shuffled.
    """
    if k <= 0:
        return tokens.limit(0).select(F.col("token"), F.lit(0).cast("long").alias("est_occurrences"))
    top = tokens.agg(F.expr(f"approx_top_k(token, {int(k)}, {max(int(k), int(max_items_tracked))})")
                     .alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("token"), F.col("count").cast("long").alias("est_occurrences")))
