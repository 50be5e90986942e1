"""City summaries: ratings per city and review measures joined to cities.

Review rows meet businesses through business_id. Review-side measures are
first reduced to one row per business (or per business and year) by partial
aggregation, and only that reduced table is joined to the businesses, so the
join moves one row per business rather than one per review and a business
holding a large share of the reviews causes no skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.stats import ols_fit
from revlens.functions.text import city_key, nfc
from revlens.functions.timefmt import utc_year
from revlens.operators.common import top_k_per_group
from revlens.operators.ingest import distinct_businesses

def _rows():
    """Row count aggregate."""
    return F.count(F.lit(1))


def business_cities(businesses: DataFrame) -> DataFrame:
    """``business_id, city`` once per business, named cities only."""
    return (distinct_businesses(businesses, ("business_id", "city"))
            .filter(F.col("city").isNotNull() & (F.col("city") != "")))


def mean_rating_by_city(businesses: DataFrame) -> DataFrame:
    """``city, avg_stars``: unweighted mean rating per exact city text, every
    business row counted (repeats included)."""
    named = businesses.filter(F.col("city").isNotNull() & (F.col("city") != ""))
    return named.groupBy("city").agg(F.avg("stars").alias("avg_stars"))


def mean_rating_by_normalized_city(businesses: DataFrame) -> DataFrame:
    """``city_key, n_businesses, avg_stars`` with case, edge white space and
    Unicode composition ignored. Each business counts once.

    Composition (NFC) needs Python, so businesses are first summed per exact
    city text and only those few rows are composed and merged.
    """
    once = distinct_businesses(businesses).filter(F.col("city").isNotNull())
    exact = once.groupBy("city").agg(_rows().alias("n"), F.sum("stars").alias("stars"),
                                     F.count("stars").alias("n_rated"))
    keyed = exact.withColumn("city_key", city_key(nfc(F.col("city")))).filter(F.col("city_key") != "")
    return keyed.groupBy("city_key").agg(F.sum("n").alias("n_businesses"),
                                         F.try_divide(F.sum("stars"), F.sum("n_rated")).alias("avg_stars"))


def city_sentiment(polarity: DataFrame, businesses: DataFrame) -> DataFrame:
    """``city, n_reviews, n_businesses, total_polarity, mean_polarity`` over
    review rows of listed businesses with a named city."""
    per_business = polarity.groupBy("business_id").agg(_rows().alias("n"), F.sum("polarity").alias("p"))
    joined = per_business.join(business_cities(businesses), "business_id")
    return joined.groupBy("city").agg(
        F.sum("n").alias("n_reviews"), _rows().alias("n_businesses"),
        F.sum("p").alias("total_polarity"), (F.sum("p") / F.sum("n")).alias("mean_polarity"))


def top_businesses_by_sentiment_per_city(scores: DataFrame, businesses: DataFrame,
                                         k: int = 10) -> DataFrame:
    """``city, business_id, score, rank`` from per-business scores."""
    joined = scores.join(business_cities(businesses), "business_id")
    ranked = top_k_per_group(joined, ["city"], k, [F.desc("score"), F.asc("business_id")])
    return ranked.select("city", "business_id", "score", "rank")


def most_reviewed_businesses_per_city(reviews: DataFrame, businesses: DataFrame,
                                      k: int = 10) -> DataFrame:
    """``city, business_id, n_reviews, rank``: the k most reviewed businesses of each city."""
    counts = reviews.groupBy("business_id").agg(_rows().alias("n_reviews"))
    joined = counts.join(business_cities(businesses), "business_id")
    ranked = top_k_per_group(joined, ["city"], k, [F.desc("n_reviews"), F.asc("business_id")])
    return ranked.select("city", "business_id", "n_reviews", "rank")


def reviews_per_year_by_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``city, year, n_reviews`` over dated review rows of named cities."""
    dated = reviews.filter(F.col("reviewed_at").isNotNull())
    per_business = (dated.groupBy("business_id", utc_year(F.col("reviewed_at")).alias("year"))
                    .agg(_rows().alias("n")))
    joined = per_business.join(business_cities(businesses), "business_id")
    return joined.groupBy("city", "year").agg(F.sum("n").alias("n_reviews"))


def business_mean_polarity(polarity: DataFrame, businesses: DataFrame) -> DataFrame:
    """``business_id, stars, mean_polarity`` for listed businesses with a
    rating and at least one review row."""
    per_business = polarity.groupBy("business_id").agg(F.avg("polarity").alias("mean_polarity"))
    rated = distinct_businesses(businesses, ("business_id", "stars")) \
        .filter(F.col("stars").isNotNull())
    return per_business.join(rated, "business_id")


def city_rating_gap(polarity: DataFrame, businesses: DataFrame) -> DataFrame:
    """``city, n_businesses, avg_stars, implied_stars, gap``: where listings are
    better (gap above 0) or worse than the reviews imply.

    One line of rating against mean review polarity is fitted over all rated
    businesses with reviews; it turns a city's mean polarity into a rating.
    Without a line (see :func:`ols_fit`) the last two columns are NULL.
    """
    rated = business_mean_polarity(polarity, businesses)
    line = rated.agg(*ols_fit("mean_polarity", "stars")).select(F.struct("slope", "intercept")).scalar()
    per_city = (rated.join(business_cities(businesses), "business_id").groupBy("city")
                .agg(_rows().alias("n_businesses"), F.avg("stars").alias("avg_stars"),
                     F.avg("mean_polarity").alias("p")).withColumn("line", line))
    implied = F.col("line.intercept") + F.col("line.slope") * F.col("p")
    return per_city.select("city", "n_businesses", "avg_stars", implied.alias("implied_stars"),
                           (F.col("avg_stars") - implied).alias("gap"))


def business_categories(raw_businesses: DataFrame) -> DataFrame:
    """``business_id, category`` once per listed business and category: the
    comma-separated ``categories`` split, trimmed of white space, empty pieces
    and repeats dropped."""
    from revlens.sources.raw import BUSINESS_COLUMNS, drop_header_rows
    rows = drop_header_rows(raw_businesses, BUSINESS_COLUMNS) \
        .select("business_id", "categories").distinct()
    pieces = rows.select("business_id", F.explode(F.split("categories", ",")).alias("category"))
    trimmed = pieces.select("business_id",
                            F.regexp_replace("category", r"^\s+|\s+$", "").alias("category"))
    return trimmed.filter(F.col("category") != "").distinct()


def category_sentiment(polarity: DataFrame, raw_businesses: DataFrame) -> DataFrame:
    """``category, n_businesses, n_reviews, total_polarity, mean_polarity``:
    review sentiment per business category. Reviews are first reduced to one
    row per business, so the category explosion multiplies businesses, not
    reviews."""
    per_business = polarity.groupBy("business_id").agg(_rows().alias("n"),
                                                      F.sum("polarity").alias("p"))
    joined = per_business.join(business_categories(raw_businesses), "business_id")
    return joined.groupBy("category").agg(
        _rows().alias("n_businesses"), F.sum("n").alias("n_reviews"),
        F.sum("p").alias("total_polarity"), (F.sum("p") / F.sum("n")).alias("mean_polarity"))


MICROS_PER_YEAR = 365.25 * 86_400_000_000


def business_rating_drift(polarity: DataFrame, businesses: DataFrame) -> DataFrame:
    """``business_id, stars, n_reviews, polarity_slope``: for listed businesses
    with a rating, the least-squares slope of review polarity against review
    time in years (365.25 days) over their dated review rows; NULL when fewer
    than two rows or all at one time. Per-business sums are partial in each
    task, so a business with many reviews sends one row per task."""
    years = F.unix_micros("reviewed_at") / F.lit(MICROS_PER_YEAR)
    dated = polarity.filter(F.col("reviewed_at").isNotNull()) \
        .select("business_id", years.alias("x"), F.col("polarity").cast("double").alias("y"))
    per_business = dated.groupBy("business_id").agg(
        _rows().alias("n_reviews"), F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"))
    slope = F.when((F.col("n_reviews") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    rated = distinct_businesses(businesses, ("business_id", "stars")) \
        .filter(F.col("stars").isNotNull())
    return per_business.join(rated, "business_id").select(
        "business_id", "stars", "n_reviews", slope.alias("polarity_slope"))
