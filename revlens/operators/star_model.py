"""Star ratings predicted from review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ingest import distinct_businesses

#: Words are told apart by this many places, so every task can hold all weights.
PLACES = 2048
#: Businesses are divided into parts; each part is rated by what the others teach.
PARTS = 5
#: Keeps the weights of words that hardly vary between businesses small.
STEADY = 0.02
LEAST, MOST, MIDDLE = 1.0, 5.0, 3.0


def predict_business_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``business_id, stars, predicted_stars`` for every business with reviews.

    For each word place, the model knows the share of a business's reviews that
    use it. Its weight is how that share goes along with ratings, and a straight
    line turns a business's weighted sum into stars. A business is rated by a
    model that saw no rating of its own part, so its listed stars never reach its
    prediction. Without any word it gets the others' mean rating, and without any
    other rating the middle of the scale.
    """
    each = range(PARTS)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))
    places = F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PLACES)).cast("int")))
    # The place -1 stands in every review and so counts them.
    used = reviews.select("business_id", F.explode(F.concat(F.array(F.lit(-1)), F.coalesce(places, F.array().cast("array<int>")))).alias("place"))
    counts = used.groupBy("business_id", "place").agg(F.count(F.lit(1)).alias("n"))
    n_reviews = counts.where("place = -1").select("business_id", F.col("n").alias("n_reviews"))
    rated = distinct_businesses(businesses, ("business_id", "stars"))
    known = n_reviews.join(rated, "business_id", "left").withColumn("part", F.pmod(F.xxhash64("business_id"), F.lit(PARTS)))
    shares = counts.where("place >= 0").join(known, "business_id").withColumn("share", F.col("n") / F.col("n_reviews"))

    def of_others(value, k):
        return F.coalesce(F.sum(F.when((F.col("part") != k) & F.col("stars").isNotNull(), value)), F.lit(0.0))

    totals = known.agg(*[of_others(F.lit(1.0), k).alias(f"n{k}") for k in each], *[of_others(F.col("stars"), k).alias(f"y{k}") for k in each])
    sums = shares.groupBy("place").agg(*[of_others(value, k).alias(f"{name}{k}") for k in each for name, value in (
        ("x", F.col("share")), ("xx", F.col("share") ** 2), ("xy", F.col("share") * F.col("stars")))])

    def weight(k):
        x, xx, xy, n, y = (F.col(f"{c}{k}") for c in ("x", "xx", "xy", "n", "y"))
        spread = F.sqrt(F.greatest(xx / n - (x / n) ** 2, F.lit(0.0)))
        return F.when(n > 0, (xy / n - x / n * y / n) / (spread + STEADY)).otherwise(0.0).alias(f"w{k}")

    # At most PLACES rows, and one row of totals.
    weights = sums.crossJoin(F.broadcast(totals)).select("place", *map(weight, each))
    scored = shares.join(F.broadcast(weights), "place").groupBy("business_id").agg(
        *[F.sum(F.col("share") * F.col(f"w{k}")).alias(f"s{k}") for k in each])
    scored = known.join(scored, "business_id", "left")

    def fitted(k):
        others = lambda c: F.when((F.col("part") != k) & F.col("stars").isNotNull() & F.col(f"s{k}").isNotNull(), F.col(c))
        x, y = others(f"s{k}"), others("stars")
        slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
        return [slope.alias(f"slope{k}"), F.avg(x).alias(f"x{k}"), F.avg(y).alias(f"mid{k}"),
                F.avg(F.when(F.col("part") != k, F.col("stars"))).alias(f"mean{k}")]

    lines = scored.agg(*[c for k in each for c in fitted(k)])
    mine = lambda name: F.coalesce(*[F.when(F.col("part") == k, F.col(f"{name}{k}")) for k in each])
    line = mine("mid") + mine("slope") * (mine("s") - mine("x"))
    guess = F.coalesce(F.when(~F.isnan(line), line), mine("mean"), F.lit(MIDDLE))
    return scored.crossJoin(F.broadcast(lines)).select(
        "business_id", "stars", F.least(F.greatest(guess, F.lit(LEAST)), F.lit(MOST)).alias("predicted_stars"))
