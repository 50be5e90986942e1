"""Named jobs: each reads a folder of raw tables and returns one result.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
table per raw export (``reviews``, ``businesses``, ``friendships``,
``lexicon``, ``stopwords``, and the shared ``documents`` text table), and
returns a lazy DataFrame; parameters such as ``k`` are keyword arguments.
Saving is the caller's choice: see :mod:`revlens.__main__` for the command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    approx, bursts, cities, communities, copies, graph, ingest, lines, phrases, quality, recommend, reviews,
    sentiment, star_model,
)
from revlens.plans.tables import Tables
from revlens.session import scratch_path
from revlens.sources.raw import BUSINESS_COLUMNS, data_rows_without, drop_header_rows, table_path

# Text options of the legacy tokenization, kept for comparison with earlier
# results: ASCII-only lower-casing and stop-word removal that skips the word
# after each removal.
LEGACY_TEXT = {"ascii_lower": True, "skip_after_stopword": True}


# --- ingest --------------------------------------------------------------------------

def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean review rows: decoded text and parsed review time."""
    return Tables(spark, base_dir).reviews


def load_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean business rows: id and city as written, numeric rating."""
    return Tables(spark, base_dir).businesses


def load_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friendship edges, every directed edge row as written."""
    return Tables(spark, base_dir).friendships


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon terms with their scores, the later line winning."""
    return Tables(spark, base_dir).lexicon


def load_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of stop words."""
    return Tables(spark, base_dir).stopwords


def source_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of the three exports, header rows excluded."""
    t = Tables(spark, base_dir)
    return reviews.table_row_counts(
        reviews=data_rows_without(t.raw("reviews"), "review_text"),
        businesses=drop_header_rows(t.raw("businesses")),
        friendships=drop_header_rows(t.raw("friendships")))


# --- data quality --------------------------------------------------------------------

def review_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of header rows, bad bodies and dates, repeats and unlisted businesses."""
    t = Tables(spark, base_dir)
    return quality.review_quality_report(t.raw("reviews"), t.raw("businesses"), BUSINESS_COLUMNS)


def quarantine_bad_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows with an undecodable body or unusable date, with the reason."""
    return quality.quarantine_split(Tables(spark, base_dir).raw("reviews"))[1]


def duplicate_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids used by more than one row, with row and version counts."""
    return quality.duplicate_reviews(Tables(spark, base_dir).raw("reviews"))


# --- review statistics ---------------------------------------------------------------

def distinct_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct reviewers."""
    return reviews.distinct_reviewers(Tables(spark, base_dir).review_facts)


def approx_distinct_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers (HyperLogLog++)."""
    return reviews.approx_distinct_reviewers(Tables(spark, base_dir).review_facts)


def mean_review_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean decoded review length in characters."""
    return reviews.mean_review_length(Tables(spark, base_dir).reviews)


def approx_review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length."""
    return reviews.approx_length_quantiles(Tables(spark, base_dir).reviews)


def reviews_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per UTC calendar year, ascending."""
    return reviews.reviews_per_year(Tables(spark, base_dir).review_facts)


def reviews_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and reviewers per UTC calendar month."""
    return reviews.reviews_per_month(Tables(spark, base_dir).review_facts)


def review_length_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review length per UTC calendar year."""
    return reviews.review_length_by_year(Tables(spark, base_dir).reviews)


def review_time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times of the first and the last review."""
    return reviews.review_time_span(Tables(spark, base_dir).review_facts)


def reviewer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review length and review count per reviewer, by mean length."""
    return reviews.reviewer_profiles(Tables(spark, base_dir).reviews)


def reviewer_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last review, review and business counts per reviewer."""
    return reviews.reviewer_activity_span(Tables(spark, base_dir).review_facts)


def length_activity_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation over reviewers of mean review length and review count."""
    return reviews.length_activity_correlation(Tables(spark, base_dir).reviews)


def late_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows older than a row that comes before them in the export."""
    t = Tables(spark, base_dir)
    positioned = t.raw("reviews").select("*", "_metadata.file_path", "_metadata.row_index")
    ordered = ingest.load_review_facts(positioned, carry=("file_path", "row_index"))
    return reviews.late_reviews(ordered)


def most_reviewed_businesses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the most review rows."""
    return reviews.most_reviewed_businesses(Tables(spark, base_dir).review_facts, k)


def top_reviewers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most review rows."""
    return reviews.top_reviewers(Tables(spark, base_dir).review_facts, k)


# --- cities --------------------------------------------------------------------------

def mean_rating_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean business rating per exact city text."""
    return cities.mean_rating_by_city(Tables(spark, base_dir).businesses)


def mean_rating_by_normalized_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean business rating per city with spelling variants merged."""
    return cities.mean_rating_by_normalized_city(Tables(spark, base_dir).businesses)


def most_reviewed_businesses_per_city(spark: SparkSession, base_dir: str,
                                      k: int = 10) -> DataFrame:
    """The k most reviewed businesses of each city."""
    t = Tables(spark, base_dir)
    return cities.most_reviewed_businesses_per_city(t.review_facts, t.businesses, k)


def reviews_per_year_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per city and UTC calendar year."""
    t = Tables(spark, base_dir)
    return cities.reviews_per_year_by_city(t.review_facts, t.businesses)


# --- sentiment -----------------------------------------------------------------------

def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every review row after stop-word removal."""
    t = Tables(spark, base_dir)
    return sentiment.review_tokens(t.reviews, t.stopwords)


def review_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity, token and match counts of every review row."""
    t = Tables(spark, base_dir)
    return sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords)


def top_businesses_by_sentiment(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the highest summed review polarity."""
    t = Tables(spark, base_dir)
    return sentiment.top_businesses_by_sentiment(t.reviews, t.lexicon, t.stopwords, k)


def top_businesses_by_sentiment_legacy(spark: SparkSession, base_dir: str,
                                       k: int = 10) -> DataFrame:
    """The sentiment top k with ASCII-only lower-casing and skipping stop-word removal."""
    t = Tables(spark, base_dir)
    return sentiment.top_businesses_by_sentiment(t.reviews, t.lexicon, t.stopwords, k,
                                                 **LEGACY_TEXT)


def business_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count, summed and mean polarity, positive and negative counts per business."""
    t = Tables(spark, base_dir)
    return sentiment.business_sentiment_scores(
        sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords))


def user_sentiment_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count, summed and mean polarity, business count per reviewer."""
    t = Tables(spark, base_dir)
    return sentiment.user_sentiment_profiles(
        sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords))


def polarity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of review rows per polarity value."""
    t = Tables(spark, base_dir)
    return sentiment.polarity_histogram(
        sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords))


def sentiment_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count, summed and mean polarity per UTC calendar year."""
    from revlens.functions.timefmt import utc_year
    t = Tables(spark, base_dir)
    pol = sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords, carry=("reviewed_at",))
    return (pol.groupBy(utc_year(F.col("reviewed_at")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("polarity").alias("total_polarity"),
                 (F.sum("polarity") / F.count(F.lit(1))).alias("mean_polarity")))


def city_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count, business count, summed and mean polarity per city."""
    t = Tables(spark, base_dir)
    return cities.city_sentiment(sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords),
                                 t.businesses)


def city_rating_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean listed rating per city against the rating that its reviews imply."""
    t = Tables(spark, base_dir)
    return cities.city_rating_gap(sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords),
                                  t.businesses)


def category_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count, business count, summed and mean polarity per business category."""
    t = Tables(spark, base_dir)
    return cities.category_sentiment(sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords),
                                     t.raw("businesses"))


def top_businesses_by_sentiment_per_city(spark: SparkSession, base_dir: str,
                                         k: int = 10) -> DataFrame:
    """The k businesses with the highest summed polarity in each city."""
    t = Tables(spark, base_dir)
    scores = sentiment.business_scores(t.reviews, t.lexicon, t.stopwords)
    return cities.top_businesses_by_sentiment_per_city(scores, t.businesses, k)


def business_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of review polarity over time for each rated business."""
    t = Tables(spark, base_dir)
    pol = sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords, carry=("reviewed_at",))
    return cities.business_rating_drift(pol, t.businesses)


def stars_sentiment_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation over listed businesses of rating and mean review polarity."""
    from revlens.functions.stats import pearson
    t = Tables(spark, base_dir)
    pol = sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords)
    joined = cities.business_mean_polarity(pol, t.businesses)
    return joined.agg(F.count(F.lit(1)).alias("n_businesses"),
                      pearson("stars", "mean_polarity").alias("pearson_r"))


def business_star_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of rating against mean review polarity."""
    from revlens.functions.stats import ols_fit
    t = Tables(spark, base_dir)
    pol = sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords)
    joined = cities.business_mean_polarity(pol, t.businesses)
    return joined.agg(F.count(F.lit(1)).alias("n_businesses"), *ols_fit("mean_polarity", "stars"))


def top_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent review tokens."""
    t = Tables(spark, base_dir)
    return sentiment.top_terms(sentiment.term_counts(t.reviews, t.lexicon, t.stopwords), k)


def top_unscored_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent review tokens that match no lexicon term."""
    t = Tables(spark, base_dir)
    return sentiment.top_terms(sentiment.term_counts(t.reviews, t.lexicon, t.stopwords), k,
                               unscored_only=True)


def business_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k words that set each business's reviews apart from the others'."""
    t = Tables(spark, base_dir)
    return sentiment.business_keywords(sentiment.review_tokens(t.reviews, t.stopwords), k)


def approx_top_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent review tokens, estimated with a frequent-items sketch."""
    t = Tables(spark, base_dir)
    tokens = sentiment.scored_tokens(t.reviews, t.lexicon, t.stopwords, keep=()) \
        .filter("is_token").select("token")
    return approx.approx_top_terms(tokens, k)


def reviewer_sessions(spark: SparkSession, base_dir: str, gap_days: float = 7.0) -> DataFrame:
    """Bursts of reviews per reviewer, split at gaps longer than gap_days."""
    t = Tables(spark, base_dir)
    pol = sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords, carry=("reviewed_at",))
    return sentiment.reviewer_sessions(pol, gap_days)


def review_bursts(spark: SparkSession, base_dir: str, min_reviews: int = 3, factor: float = 3) -> DataFrame:
    """Spans in which a business gets far more reviews than usual; repeated rows count once."""
    t = Tables(spark, base_dir)
    marked = t.reviews.withColumn("text_md5", F.md5("text"))
    scored = sentiment.review_polarity(marked, t.lexicon, t.stopwords, carry=("reviewed_at", "text_md5"))
    return bursts.review_bursts(scored.drop("n_tokens", "n_matched").distinct(), min_reviews, factor)


def phrase_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity of every review row by lexicon terms of one or more words."""
    t = Tables(spark, base_dir)
    return phrases.phrase_sentiment(t.reviews, t.lexicon, t.stopwords)


def edited_review_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity of the first and the last version of reviews edited later."""
    t = Tables(spark, base_dir)
    return sentiment.edited_review_changes(t.reviews, t.lexicon, t.stopwords)


def lexicon_term_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, matching reviews and total score of each lexicon term."""
    t = Tables(spark, base_dir)
    return sentiment.lexicon_term_contributions(t.reviews, t.lexicon, t.stopwords)


# --- friendship graph ----------------------------------------------------------------

def out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing edge rows per user."""
    return graph.out_degrees(Tables(spark, base_dir).friendships)


def in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming edge rows per user."""
    return graph.in_degrees(Tables(spark, base_dir).friendships)


def friend_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users with many friendships inside and few to other groups."""
    return communities.friend_communities(Tables(spark, base_dir).friendships)


def top_degree_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k users with the highest out-degree and the k with the highest in-degree."""
    return graph.top_degree_users(Tables(spark, base_dir).friendships, k)


def degree_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and exact median degree per direction."""
    return graph.degree_stats(Tables(spark, base_dir).friendships)


def degree_stats_floored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median degree per direction under integer division."""
    return graph.degree_stats(Tables(spark, base_dir).friendships, integer_division=True)


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per degree value and direction."""
    return graph.degree_histogram(Tables(spark, base_dir).friendships)


def approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile degree per direction."""
    return graph.approx_degree_quantiles(Tables(spark, base_dir).friendships)


def reciprocal_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of users that list each other."""
    return graph.reciprocal_friendships(Tables(spark, base_dir).friendships)


def degree_activity_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation over reviewers of out-degree and review count."""
    from revlens.functions.stats import pearson
    t = Tables(spark, base_dir)
    per_user = t.review_facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    joined = per_user.join(graph.out_degrees(t.friendships), "user_id", "left") \
        .select("n_reviews", F.coalesce("degree", F.lit(0)).alias("out_degree"))
    return joined.agg(F.count(F.lit(1)).alias("n_users"),
                      pearson(F.col("out_degree").cast("double"),
                              F.col("n_reviews").cast("double")).alias("pearson_r"))


def friend_sentiment_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of reviewers' mean polarity with their listed friends'."""
    t = Tables(spark, base_dir)
    return graph.friend_sentiment_agreement(
        sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords), t.friendships)


def friend_co_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend pairs that both reviewed each business."""
    t = Tables(spark, base_dir)
    return graph.friend_co_reviews(t.review_facts, t.friendships)


def friend_suggestions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every user, the users who share most friends with them and aren't friends yet."""
    return recommend.friend_suggestions(Tables(spark, base_dir).friendships, k)


def business_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every user, the businesses that their friends reviewed most positively, saved as a table."""
    t = Tables(spark, base_dir)
    polarity = sentiment.review_polarity(t.reviews, t.lexicon, t.stopwords)
    path = scratch_path(spark, "business-recommendations")
    recommend.business_recommendations(polarity, t.friendships, k).write.parquet(path)
    return spark.read.parquet(path)


def predict_business_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed stars of every reviewed business next to those that its review texts suggest."""
    t = Tables(spark, base_dir)
    return star_model.predict_business_stars(t.reviews, t.businesses)


def copied_reviews(spark: SparkSession, base_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Reviews that largely repeat an earlier review's text, with that review."""
    t = Tables(spark, base_dir)
    tokens = sentiment.review_tokens(t.reviews, t.stopwords, keep=("review_id", "reviewed_at"))
    return copies.copied_reviews(tokens, min_similarity)


def friendship_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the undirected friendship graph."""
    return graph.connected_components(spark, Tables(spark, base_dir).friendships)


def friendship_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through each user of the simple undirected graph."""
    return graph.triangle_counts(Tables(spark, base_dir).friendships)


def friendship_pagerank(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every user of the directed friendship graph."""
    return graph.pagerank(spark, Tables(spark, base_dir).friendships, damping)


# --- shared text table ---------------------------------------------------------------

def count_lines_containing(spark: SparkSession, base_dir: str,
                           needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Lines of the documents table containing each needle."""
    docs = spark.read.schema("doc_id bigint, text string").parquet(table_path(base_dir, "documents"))
    return lines.count_lines_containing(docs, needles)


__all__ = [name for name, value in list(globals().items())
           if callable(value) and getattr(value, "__module__", None) == __name__]
