"""Data-quality checks on the raw review export.

Repeated rows and reused review ids are found without shuffling review bodies
for the whole table: an exact repeat shares its review_id, so ids are counted
first on the narrow id column, and only rows of ids seen more than once are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_base64, decode_clean_base64
from revlens.functions.timefmt import parse_epoch_seconds
from revlens.sources.raw import REVIEW_COLUMNS, is_header_row


def _rows():
    """Row count aggregate."""
    return F.count(F.lit(1))


BODY_COLUMNS = ("user_id", "business_id", "review_text", "review_date")


def _cleaned(raw: DataFrame) -> DataFrame:
    staged = raw.select(*REVIEW_COLUMNS, clean_base64(F.col("review_text")).alias("_b64"))
    return staged.select(*REVIEW_COLUMNS,
                         decode_clean_base64(F.col("review_text"), F.col("_b64")).alias("text"),
                         parse_epoch_seconds(F.col("review_date")).alias("reviewed_at"))


def repeated_ids(rows: DataFrame) -> DataFrame:
    """``review_id, n_rows`` for ids on more than one row."""
    return rows.groupBy("review_id").agg(_rows().alias("n_rows")).filter("n_rows > 1")


def duplicate_reviews(raw: DataFrame) -> DataFrame:
    """``review_id, n_rows, n_versions`` for review ids on more than one
    non-header row; versions compare the other four raw columns exactly, NULL
    equal to NULL."""
    rows = raw.filter(~is_header_row(REVIEW_COLUMNS))
    ids = repeated_ids(rows)
    candidates = rows.join(ids.select("review_id"), "review_id", "left_semi")
    versions = (candidates.select("review_id", *BODY_COLUMNS).dropDuplicates()
                .groupBy("review_id").agg(_rows().alias("n_versions")))
    return ids.join(versions, "review_id").select("review_id", "n_rows", "n_versions")


def review_quality_report(raw: DataFrame, raw_businesses: DataFrame,
                          business_header_columns: tuple[str, ...]) -> DataFrame:
    """One row of counts: non-header rows, header rows, empty or undecodable
    bodies, unusable dates, repeated rows, reused ids, unlisted businesses."""
    header = is_header_row(REVIEW_COLUMNS)
    flagged = _cleaned(raw).withColumn("is_header", header)
    counts = flagged.agg(
        F.count_if(~F.col("is_header")).alias("n_rows"),
        F.count_if("is_header").alias("n_header_rows"),
        F.count_if(~F.col("is_header") & (F.col("review_text").isNull()
                                          | (F.col("review_text") == ""))).alias("n_empty_body"),
        F.count_if(~F.col("is_header") & F.col("text").isNull()).alias("n_undecodable"),
        F.count_if(~F.col("is_header") & F.col("reviewed_at").isNull()).alias("n_bad_time"),
    )
    rows = raw.filter(~header)
    ids = repeated_ids(rows)
    candidates = rows.join(ids.select("review_id"), "review_id", "left_semi")
    repeats = (candidates.groupBy(*REVIEW_COLUMNS).agg(_rows().alias("c"))
               .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("n_repeated_rows")))
    n_ids = ids.agg(_rows().alias("n_repeated_ids"))
    listed = (raw_businesses.filter(~is_header_row(business_header_columns))
              .select("business_id").distinct())
    # Rows are counted per business before the anti-join, so the join moves
    # one row per business and a business with a large share of the reviews
    # does not make one oversized join partition.
    per_business = rows.groupBy("business_id").agg(_rows().alias("c"))
    unlisted = (per_business.join(listed, "business_id", "left_anti")
                .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_unlisted_business")))
    return counts.crossJoin(repeats).crossJoin(n_ids).crossJoin(unlisted)


def checked_reviews(raw: DataFrame) -> DataFrame:
    """Every non-header review row, cleaned, with the ``reason`` to quarantine it:
    'body', 'date', 'body,date' or, for a clean row, none (empty).

    Clean rows hold no raw body and date and quarantined rows no cleaned ones, so
    rows that are stored for :func:`quarantine_split` take no more room than raw ones.
    """
    reason = F.concat_ws(",", F.when(F.col("text").isNull(), F.lit("body")),
                         F.when(F.col("reviewed_at").isNull(), F.lit("date")))
    checked = _cleaned(raw.filter(~is_header_row(REVIEW_COLUMNS))).withColumn("reason", reason)
    is_clean = F.col("reason") == ""
    return checked.select("review_id", "user_id", "business_id", "reason",
                          *[F.when(~is_clean, F.col(c)).alias(c) for c in ("review_text", "review_date")],
                          *[F.when(is_clean, F.col(c)).alias(c) for c in ("text", "reviewed_at")])


def quarantine_split(raw: DataFrame, checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split non-header review rows into ``(clean, quarantined)``.

    A row is quarantined when its body is undecodable or its date unusable;
    it keeps its five raw columns and gets ``reason`` ('body', 'date' or
    'body,date'). Every other row goes to the clean table, cleaned. Each table
    decodes all bodies, unless ``checked`` are the stored :func:`checked_reviews` of ``raw``.
    """
    rows = checked_reviews(raw) if checked is None else checked
    clean = rows.filter("reason = ''").select("review_id", "user_id", "business_id", "text", "reviewed_at")
    return clean, rows.filter("reason != ''").select(*REVIEW_COLUMNS, "reason")
