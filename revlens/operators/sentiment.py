"""Lexicon sentiment: tokens, per-review polarity and business rankings.

A review's polarity is the sum of the lexicon scores of its tokens after
stop-word removal; unknown tokens add 0. Scoring explodes tokens and joins them
with a word table (stop words and lexicon terms together) broadcast to every
task, so the per-token work is one hash probe inside generated code. Sums are
partially aggregated in each task before any shuffle, which also absorbs
businesses and users with very many reviews.

Two options reproduce the legacy tokenization, for comparison with earlier results:
``ascii_lower`` folds only A-Z, and ``skip_after_stopword`` removes only the
1st, 3rd, 5th... token of each run of consecutive stop words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import STRIP_CHARS, tokenize
from revlens.operators.common import (
    ROW_ID, broadcast_if_small, collect_words, top_k, top_k_per_group, with_row_id,
)
from revlens.session import scratch_path

IDS = ("review_id", "user_id", "business_id")


def _skip_stopwords(tokens: Column, words: Sequence[str]) -> Column:
    """Tokens without the 1st, 3rd, 5th... of each run of stop words.

    Stop words are looked up in a hash set and marked with a tab, which no token
    holds. A marked token and the token after it are then replaced by the latter,
    so that the search goes on behind it.
    """
    marked = F.transform(tokens, lambda t: F.when(t.isin(*words), F.concat(F.lit("\t"), t)).otherwise(t))
    left = F.regexp_replace(F.array_join(marked, " "), "\t[^ ]+( [^ ]+)?", "$1")
    return F.filter(F.split(F.translate(left, "\t", ""), " "), lambda t: t != "")


def tokenize_reviews(reviews: DataFrame, strip_chars: str = STRIP_CHARS,
                     ascii_lower: bool = False) -> DataFrame:
    """Add ``tokens``: the text lower-cased, ``strip_chars`` deleted, split at
    ASCII white space (stop words not yet removed)."""
    return reviews.withColumn("tokens", tokenize(F.col("text"), strip_chars, ascii_lower))


def remove_stopwords(tokenized: DataFrame, stopwords: DataFrame,
                     skip_after_stopword: bool = False) -> DataFrame:
    """Replace ``tokens`` with the tokens that are not stop words, in order
    and with repeats; ``skip_after_stopword`` keeps the 2nd, 4th... of each run
    of consecutive stop words instead."""
    words = collect_words(stopwords, "word")
    tokens = F.col("tokens")
    if words and skip_after_stopword:
        tokens = _skip_stopwords(tokens, words)
    elif words:
        tokens = F.filter(tokens, lambda t: ~t.isin(*words))
    return tokenized.withColumn("tokens", tokens)


def review_tokens(reviews: DataFrame, stopwords: DataFrame, strip_chars: str = STRIP_CHARS,
                  ascii_lower: bool = False, skip_after_stopword: bool = False,
                  keep: Sequence[str] = IDS) -> DataFrame:
    """One row per review row with ``tokens``, stop words removed.

    The stop-word list is a small fixed table; it is inlined as a hash set
    (``IN`` over literals becomes ``InSet``), so removal needs no join and
    token order is kept.
    """
    tokenized = tokenize_reviews(reviews.select(*keep, "text"), strip_chars, ascii_lower)
    return remove_stopwords(tokenized, stopwords, skip_after_stopword).select(*keep, "tokens")


def word_table(lexicon: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """``token, is_stop, score`` for every stop word and lexicon term.

    A token that is a stop word is removed before scoring, even if it is also
    a lexicon term.
    """
    lex = lexicon.select(F.col("term").alias("token"), F.lit(None).cast("boolean").alias("is_stop"),
                         F.col("score"))
    if stopwords is None:
        return lex
    stop = stopwords.select(F.col("word").alias("token"), F.lit(True).alias("is_stop"),
                            F.lit(None).cast("int").alias("score"))
    return (lex.unionByName(stop).groupBy("token")
            .agg(F.max("is_stop").alias("is_stop"), F.max("score").alias("score")))


def scored_tokens(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                  strip_chars: str = STRIP_CHARS, ascii_lower: bool = False,
                  skip_after_stopword: bool = False, keep: Sequence[str] = IDS) -> DataFrame:
    """One row per token of every review row, and one row for a review row
    without tokens, so no review is lost. Columns: ``keep``, ``token``,
    ``points`` (its score, 0 when unmatched or removed), ``is_token`` (kept
    after stop-word removal) and ``is_match`` (kept and equal to a term)."""
    if skip_after_stopword:
        # Stop words are removed inside the array, where run positions are known.
        tokenized = review_tokens(reviews, stopwords, strip_chars, ascii_lower, True, keep)
        words = word_table(lexicon, None)
    else:
        tokenized = reviews.select(*keep, tokenize(F.col("text"), strip_chars, ascii_lower)
                                   .alias("tokens"))
        words = word_table(lexicon, stopwords)
    exploded = tokenized.select(*keep, F.explode_outer("tokens").alias("token"))
    joined = exploded.join(broadcast_if_small(words), "token", "left")
    kept = F.col("token").isNotNull() & F.col("is_stop").isNull()
    return joined.select(
        *keep, "token",
        F.when(kept, F.coalesce(F.col("score"), F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("points"),
        kept.alias("is_token"),
        (kept & F.col("score").isNotNull()).alias("is_match"),
    )


def review_polarity(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                    carry: Sequence[str] = (), **text_options) -> DataFrame:
    """One row per review row: ids, ``polarity``, ``n_tokens``, ``n_matched``,
    plus the ``carry`` columns of the review row.

    Tokens are scored inside their row, so no review crosses a shuffle and
    repeated review rows stay separate.
    """
    tokens = review_tokens(reviews, stopwords, keep=(*IDS, *carry), **text_options)
    return score_tokens(tokens, lexicon)


def sql_words(words: Sequence[str]) -> str:
    """Words as SQL strings; ``IN`` over many of them is a hash set."""
    return ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)


def score_tokens(tokenized: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``polarity``, ``n_tokens`` and ``n_matched`` without
    aggregation, which also suits streams. Only tokens that are terms are looked
    up further, in one set of terms for each score."""
    terms: dict[int, list[str]] = {}
    for row in lexicon.orderBy("term").collect():
        terms.setdefault(row["score"], []).append(row["term"])
    every, points = "''", "0"
    if terms:
        every = sql_words([t for same in terms.values() for t in same])
        points = "CASE " + " ".join(f"WHEN t IN ({sql_words(same)}) THEN {n}" for n, same in terms.items()) + " END"
    found = tokenized.withColumn("_found", F.expr(f"filter(tokens, t -> t IN ({every}))"))
    scored = F.expr(f"aggregate(_found, 0L, (total, t) -> total + CAST({points} AS BIGINT))")
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("long")
    return found.select(*[c for c in tokenized.columns if c != "tokens"],
                        F.coalesce(scored, F.lit(0).cast("long")).alias("polarity"),
                        size("tokens").alias("n_tokens"), size("_found").alias("n_matched"))


def business_scores(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                    **text_options) -> DataFrame:
    """``business_id, score``: summed polarity of every review row of a business.

    Token scores are summed straight to the business, skipping a per-review
    stage: one shuffle of one partial row per business per task.
    """
    tokens = scored_tokens(reviews, lexicon, stopwords, keep=("business_id",), **text_options)
    return tokens.groupBy("business_id").agg(F.sum("points").alias("score"))


def top_businesses_by_sentiment(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                                k: int = 10, **text_options) -> DataFrame:
    """The ``k`` businesses with the highest summed review polarity:
    ``business_id, score, rank``; ties by business_id."""
    scores = business_scores(reviews, lexicon, stopwords, **text_options)
    return top_k(scores, k, [F.desc("score"), F.asc("business_id")])


def business_sentiment_scores(polarity: DataFrame) -> DataFrame:
    """Per business from per-review polarity: ``n_reviews, score,
    mean_polarity, n_positive, n_negative``."""
    return polarity.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("polarity").alias("score"),
        (F.sum("polarity") / F.count(F.lit(1))).alias("mean_polarity"),
        F.count_if(F.col("polarity") > 0).alias("n_positive"),
        F.count_if(F.col("polarity") < 0).alias("n_negative"),
    )


def user_sentiment_profiles(polarity: DataFrame) -> DataFrame:
    """Per reviewer: ``n_reviews, total_polarity, mean_polarity, n_businesses``."""
    return polarity.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("polarity").alias("total_polarity"),
        (F.sum("polarity") / F.count(F.lit(1))).alias("mean_polarity"),
        F.count_distinct("business_id").alias("n_businesses"),
    )


def polarity_histogram(polarity: DataFrame) -> DataFrame:
    """``polarity, n_reviews``: how many review rows have each polarity value."""
    return polarity.groupBy("polarity").agg(F.count(F.lit(1)).alias("n_reviews"))


def term_counts(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                **text_options) -> DataFrame:
    """``token, n_occurrences, is_match`` over all kept tokens of all review rows."""
    tokens = scored_tokens(reviews, lexicon, stopwords, keep=(), **text_options)
    return (tokens.filter("is_token").groupBy("token")
            .agg(F.count(F.lit(1)).alias("n_occurrences"), F.max("is_match").alias("is_match")))


def top_terms(counts: DataFrame, k: int = 10, unscored_only: bool = False) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token: ``token, n_occurrences, rank``."""
    if unscored_only:
        counts = counts.filter(~F.col("is_match"))
    return top_k(counts.select("token", "n_occurrences"), k,
                 [F.desc("n_occurrences"), F.asc("token")])


def business_keywords(tokenized: DataFrame, k: int = 10) -> DataFrame:
    """``business_id, token, n_uses, n_businesses, weight, rank``: the ``k``
    tokens of each business with the highest weight, ties by token.

    The weight is the token's uses times the logarithm of the share of
    businesses (those with tokens) that use it, inverted; tokens that all of
    them use have none and are left out. The uses are stored, so that texts are
    read once, and words that nearly every business uses are looked up in place.
    One more pass over the uses counts each token's businesses and lists all
    businesses; both are stored too, as they are read several times.
    """
    spark = tokenized.sparkSession
    folder = scratch_path(spark, "business-words")
    # A plain explode would first tokenize every text just to see if it has tokens.
    (tokenized.select("business_id", F.explode_outer("tokens").alias("token")).where("token IS NOT NULL")
     .groupBy("business_id", "token").agg(F.count(F.lit(1)).alias("n_uses")).write.parquet(f"{folder}/uses"))
    uses = spark.read.parquet(f"{folder}/uses")
    # A row for each token, without business_id, and one for each business, without token.
    (uses.groupingSets([["token"], ["business_id"]], "token", "business_id")
     .agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    spread = counts.where("token IS NOT NULL").select("token", F.col("n").alias("n_businesses"))
    total = counts.agg(F.count("business_id").alias("n")).scalar()
    weighed = uses.join(broadcast_if_small(spread), "token").withColumn("total", total).withColumn(
        "weight", F.round(F.col("n_uses") * F.log(F.col("total") / F.col("n_businesses")), 6))
    ranked = top_k_per_group(weighed.filter("weight > 0"), ["business_id"], k, [F.desc("weight"), F.asc("token")])
    return ranked.select("business_id", "token", "n_uses", "n_businesses", "weight", "rank")


def lexicon_term_contributions(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                               **text_options) -> DataFrame:
    """Per matched lexicon term: ``term, score, n_matches, n_reviews, total_score``."""
    keep = (ROW_ID,)
    tokens = scored_tokens(with_row_id(reviews), lexicon, stopwords, keep=keep, **text_options)
    matches = tokens.filter("is_match").select(F.col("token").alias("term"), ROW_ID, "points")
    per_review = matches.groupBy("term", ROW_ID).agg(F.count(F.lit(1)).alias("n"),
                                                     F.first("points").alias("score"))
    return per_review.groupBy("term").agg(
        F.first("score").cast("int").alias("score"),
        F.sum("n").alias("n_matches"),
        F.count(F.lit(1)).alias("n_reviews"),
        (F.sum("n") * F.first("score")).cast("long").alias("total_score"),
    )


def edited_review_changes(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                          **text_options) -> DataFrame:
    """Per review id used with more than one review time: ``review_id,
    n_rows, first_reviewed_at, last_reviewed_at, first_polarity,
    last_polarity, polarity_change``.

    Rows with a usable time count. The first version is the row with the
    earliest time (ties: lower polarity), the last the row with the latest
    time (ties: higher polarity). Reused ids are found on the narrow id
    column first, so only their rows are tokenized and scored.
    """
    dated = reviews.filter(F.col("reviewed_at").isNotNull())
    reused = (dated.groupBy("review_id")
              .agg(F.min("reviewed_at").alias("t0"), F.max("reviewed_at").alias("t1"))
              .filter(F.col("t0") < F.col("t1")).select("review_id"))
    scored = review_polarity(dated.join(reused, "review_id", "left_semi"), lexicon, stopwords,
                             carry=("reviewed_at",), **text_options)
    version = F.struct("reviewed_at", "polarity")
    per_id = scored.groupBy("review_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.min(version).alias("first"),
                                             F.max(version).alias("last"))
    return per_id.select(
        "review_id", "n_rows",
        F.col("first.reviewed_at").alias("first_reviewed_at"),
        F.col("last.reviewed_at").alias("last_reviewed_at"),
        F.col("first.polarity").alias("first_polarity"),
        F.col("last.polarity").alias("last_polarity"),
        (F.col("last.polarity") - F.col("first.polarity")).alias("polarity_change"))


def reviewer_sessions(polarity: DataFrame, gap_days: float = 7.0) -> DataFrame:
    """Bursts of reviewing: ``user_id, session_start, session_end, n_reviews,
    mean_polarity``. A reviewer's dated review rows, in time order, start a
    new session whenever the time since the previous row exceeds
    ``gap_days``.

    ``polarity`` is :func:`review_polarity` with ``reviewed_at`` carried.
    A per-user window would hold a very active reviewer in one task, so rows
    are blocked by user and UTC day. One window inside each (user, day)
    block finds the gaps after a block's first row and counts them as it
    goes; one window over a user's day blocks (at most one per day of the
    time span) decides whether each block's first row starts a session and
    how many sessions started before the block; a join adds the two.
    """
    gap = int(gap_days * 86_400_000_000)
    day = F.floor(F.unix_micros("reviewed_at") / F.lit(86_400_000_000))
    rows = (polarity.filter(F.col("reviewed_at").isNotNull())
            .select("user_id", "reviewed_at", "polarity", day.alias("day")))
    in_block = Window.partitionBy("user_id", "day").orderBy("reviewed_at")
    step = F.unix_micros("reviewed_at") - F.unix_micros(F.lag("reviewed_at").over(in_block))
    gaps = rows.withColumn("gap_start", F.coalesce((step > gap).cast("int"), F.lit(0)))
    gaps = gaps.withColumn("gaps_so_far", F.sum("gap_start").over(
        in_block.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = gaps.groupBy("user_id", "day").agg(F.min("reviewed_at").alias("first_t"),
                                                F.max("reviewed_at").alias("last_t"),
                                                F.sum("gap_start").alias("inner_starts"))
    by_user = Window.partitionBy("user_id").orderBy("day")
    prev_t = F.lag("last_t").over(by_user)
    blocks = blocks.withColumn(
        "opens", (prev_t.isNull()
                  | (F.unix_micros("first_t") - F.unix_micros(prev_t) > gap)).cast("int"))
    blocks = blocks.withColumn("starts_before", F.coalesce(F.sum(
        F.col("opens") + F.col("inner_starts")).over(
            by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = gaps.join(blocks.select("user_id", "day", "opens", "starts_before"),
                         ["user_id", "day"])
    session = F.col("starts_before") + F.col("opens") + F.col("gaps_so_far")
    return (numbered.groupBy("user_id", session.alias("session")).agg(
        F.min("reviewed_at").alias("session_start"), F.max("reviewed_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_reviews"), F.avg("polarity").alias("mean_polarity"))
        .drop("session"))
