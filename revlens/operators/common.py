"""Helpers shared by the operators: size-checked broadcast, row identity, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped whole to every task. Word
# lists hold hundreds of entries; a table past this bound is joined by a
# shuffle instead, and adaptive execution may still broadcast it if it turns
# out small at run time.
BROADCAST_MAX_ROWS = 2_000_000

ROW_ID = "_row"


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows. Reads at most bound + 1 rows."""
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for a broadcast join if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def collect_words(words: DataFrame, column: str) -> list[str]:
    """The distinct words of a word list, in order. Word lists are written by
    hand; each distinct word reaches the driver once."""
    return [r[0] for r in words.select(column).dropna().distinct().orderBy(column).collect()]


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each row with a unique id so repeated rows stay distinct through an
    explode and re-aggregation. The id derives from the partition index and the
    row position, so a recomputed partition gets the same ids."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank, 1 to k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those meet in one place, so no full sort or skewed partition.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, with their rank.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    group limit before the shuffle, so a very large group sends at most k rows
    per task to its partition.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
