"""Reviews whose text largely repeats that of an earlier review."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks that a review shows, and the smallest hashes that make up one mark. Of two
#: reviews with half of their phrases in common, 1.4 % have no mark in common, while
#: reviews with only a few common phrases hardly ever have one.
MARKS, HASHES = 32, 3


def _phrases(tokens: Column) -> Column:
    """Hashes of the distinct runs of three tokens."""
    starts = F.sequence(F.lit(1), F.size(tokens) - 2)
    run = lambda at: F.xxhash64(F.get(tokens, at - 1), F.get(tokens, at), F.get(tokens, at + 1))
    return F.when(F.size(tokens) >= 3, F.array_distinct(F.transform(starts, run)))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _marks(phrases: pd.Series) -> pd.Series:
    """``MARKS`` min-hash marks of each set of phrases; null has none."""
    marked = phrases.copy()
    phrases = phrases.dropna()
    if phrases.empty:
        return marked
    factors = np.random.default_rng(1).integers(0, 2**63, (MARKS, HASHES, 3), dtype=np.uint64) * 2 + 1
    flat = np.concatenate(phrases.to_list()).astype(np.int64).view(np.uint64)
    starts = np.cumsum([0, *phrases.map(len)])[:-1]
    marks = np.empty((len(phrases), MARKS), np.uint64)
    for k in range(MARKS):
        marks[:, k] = k
        for times, plus, mix in factors[k]:
            marks[:, k] = (marks[:, k] ^ np.minimum.reduceat(flat * times + plus, starts)) * mix
    marked[phrases.index] = pd.Series(list(marks.view(np.int64)), phrases.index)
    return marked


def copied_reviews(tokenized: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """``review_id, source_review_id, similarity`` for reviews that copy an earlier one.

    ``tokenized`` has ``review_id, reviewed_at, tokens``. Similarity is the share
    of phrases (runs of three tokens) that two reviews have in common. Similar
    reviews nearly always share one of their marks, and a review is compared with
    the earliest reviews that show the same mark, so no two copies of a popular
    text are ever paired. Every pair is then compared by all phrases, so each
    result is true. Texts cross the network only if they are in a pair.
    """
    rows = (tokenized.where("reviewed_at IS NOT NULL").select("review_id", "reviewed_at", _phrases(F.col("tokens")).alias("phrases"))
            .withColumn("row", F.xxhash64("review_id", "reviewed_at", "phrases")))
    shown = rows.select("row", "reviewed_at", (F.xxhash64("review_id") % 2 == 0).alias("even"), F.explode(_marks("phrases")).alias("mark"))
    # Two sources for each mark, from either half of the ids: a review that was
    # itself the first with a mark can still be a later copy in another version.
    before = Window.partitionBy("mark").orderBy("reviewed_at", "row").rowsBetween(Window.unboundedPreceding, 0)
    first = [F.first(F.when(half, F.col("row")), ignorenulls=True).over(before) for half in (F.col("even"), ~F.col("even"))]
    pairs = (shown.select("row", F.array(*first).alias("sources")).select("row", F.explode("sources").alias("source"))
             .where("source <> row").distinct().checkpoint())

    paired = pairs.select(F.explode(F.array("row", "source")).alias("row")).distinct()
    texts = rows.join(paired, "row", "left_semi").dropDuplicates(["row"])
    sources = texts.select(F.col("row").alias("source"), F.struct("review_id", "reviewed_at", "phrases").alias("earlier"))
    compared = (pairs.join(texts, "row").join(sources, "source")
                .where("earlier.reviewed_at < reviewed_at AND earlier.review_id <> review_id")
                .withColumn("both", F.size(F.array_intersect("phrases", "earlier.phrases")))
                .withColumn("similarity", F.col("both") / (F.size("phrases") + F.size("earlier.phrases") - F.col("both"))))
    return (compared.where(F.col("similarity") >= min_similarity).groupBy("review_id")
            .agg(F.max(F.struct("similarity", F.col("earlier.review_id").alias("source_review_id"))).alias("best"))
            .select("review_id", "best.source_review_id", "best.similarity"))
