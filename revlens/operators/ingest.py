"""Ingest: raw export rows to clean, typed tables.

Each loader drops header rows (every column equal to its own name, wherever
they appear), keeps every other row including exact repeats, and types the
columns the analyses need. The loaders are narrow transformations: no shuffle,
so they pipeline into whatever query consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_base64, decode_clean_base64
from revlens.functions.timefmt import parse_epoch_seconds
from revlens.sources.raw import (
    BUSINESS_COLUMNS, FRIENDSHIP_COLUMNS, REVIEW_COLUMNS, data_rows_without, drop_header_rows,
)


def load_reviews(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean review rows: ``review_id, user_id, business_id, text, reviewed_at``.

    ``text`` is the decoded body (NULL when undecodable, empty for an empty
    body); ``reviewed_at`` the parsed epoch-second date (NULL when unusable).
    ``carry`` names extra input columns to keep (such as row positions).
    """
    rows = drop_header_rows(raw, REVIEW_COLUMNS)
    # The cleaned body gets its own projection so its regular expression is
    # evaluated once per row; Catalyst keeps the two projections apart because
    # merging them would repeat that expression.
    staged = rows.select("review_id", "user_id", "business_id", "review_text", "review_date",
                         *carry, clean_base64(F.col("review_text")).alias("_b64"))
    return staged.select(
        "review_id", "user_id", "business_id", *carry,
        decode_clean_base64(F.col("review_text"), F.col("_b64")).alias("text"),
        parse_epoch_seconds(F.col("review_date")).alias("reviewed_at"),
    )


def load_review_facts(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`load_reviews` without ``text``, read without the bodies."""
    return data_rows_without(raw, "review_text").select(
        "review_id", "user_id", "business_id", *carry,
        parse_epoch_seconds(F.col("review_date")).alias("reviewed_at"))


def decode_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``text``, the decoded ``review_text`` (see :func:`load_reviews`)."""
    staged = reviews.withColumn("_b64", clean_base64(F.col("review_text")))
    return staged.withColumn("text", decode_clean_base64(F.col("review_text"), F.col("_b64"))) \
        .drop("_b64")


def with_review_time(reviews: DataFrame) -> DataFrame:
    """Add ``reviewed_at``, the parsed ``review_date`` (see :func:`load_reviews`)."""
    return reviews.withColumn("reviewed_at", parse_epoch_seconds(F.col("review_date")))


def parse_stars(raw: F.Column) -> F.Column:
    """Rating text to a double; NULL when null, empty or not a number."""
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    # The cast alone would also accept type suffixes (4d) and hexadecimal.
    return F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def load_businesses(raw: DataFrame) -> DataFrame:
    """Clean business rows: ``business_id, city, stars``.

    Id and city are kept exactly as written; exact repeats stay (they are
    copies, so joins take each business_id once, see :func:`distinct_businesses`).
    """
    rows = drop_header_rows(raw, BUSINESS_COLUMNS)
    stars = parse_stars(F.col("stars"))
    # try_cast accepts 'NaN' and 'Infinity'; they are not ratings.
    stars = F.when(~F.isnan(stars) & (F.abs(stars) != float("inf")), stars)
    return rows.select("business_id", "city", stars.alias("stars"))


def distinct_businesses(businesses: DataFrame, columns: tuple[str, ...] = ("business_id", "city",
                                                                          "stars")) -> DataFrame:
    """One row per business_id with ``columns``. Rows sharing a business_id
    are exact copies, so a plain ``distinct`` on the needed columns gives one
    row each and stays a hash aggregation over narrow keys."""
    return businesses.select(*columns).distinct()


def load_friendships(raw: DataFrame) -> DataFrame:
    """Directed edges ``src_user_id, dst_user_id``, every edge row as written."""
    return drop_header_rows(raw, FRIENDSHIP_COLUMNS).select(*FRIENDSHIP_COLUMNS)


def load_lexicon(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` lexicon lines into one ``(term, score)`` per term.

    A line splits at runs of ASCII white space; its last piece must be an
    integer and is the score, the pieces before it joined by single spaces are
    the term, kept as written. The line with the largest ``line_no`` wins for a
    repeated term. Lines without a term and a score are ignored.
    """
    pieces = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+", -1)
    parsed = lines.select(
        "line_no",
        F.array_join(F.slice(pieces, 1, F.size(pieces) - 1), " ").alias("term"),
        F.element_at(pieces, -1).alias("score_text"),
        F.size(pieces).alias("n_pieces"),
    )
    valid = parsed.filter((F.col("n_pieces") >= 2)
                          & F.col("score_text").rlike(r"^[+-]?[0-9]+\z")
                          & F.col("score_text").try_cast("int").isNotNull())
    return (valid.groupBy("term")
            .agg(F.max_by(F.col("score_text").cast("int"), F.col("line_no")).alias("score")))


def load_stopwords(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` stop-word lines into distinct ``word`` rows.

    A line loses one trailing carriage return and nothing else; lines that are
    then empty are ignored.
    """
    word = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(F.col("line"))
    return lines.select(word.alias("word")).filter(F.col("word") != "").distinct()
