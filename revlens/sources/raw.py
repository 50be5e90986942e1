"""Explicit-schema readers of the raw exports.

Every export arrives as rows of strings, exactly as the delimited source files
hold them: header lines repeat inside the data and nothing is cleaned. The
readers accept either Parquet copies of those rows or the delimited text files
themselves, and always apply an explicit schema, so no inference job runs and a
missing column fails at analysis time rather than halfway through a job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "review_text", "review_date")
BUSINESS_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code",
                    "latitude", "longitude", "stars", "review_count", "categories")
FRIENDSHIP_COLUMNS = ("src_user_id", "dst_user_id")

REVIEWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])
BUSINESSES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS])
FRIENDSHIPS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FRIENDSHIP_COLUMNS])
WORD_LINES_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                                  T.StructField("line", T.StringType())])

# Field separator of each delimited export: reviews and businesses are
# tab-separated, the friendship edge list is comma-separated.
DELIMITERS = {"reviews": "\t", "businesses": "\t", "friendships": ","}
# What the delimited export of each table is called inside a folder of exports.
EXPORT_FILES = {"reviews": "reviews.tsv", "businesses": "businesses.tsv", "friendships": "friendships.csv",
                "lexicon": "lexicon.txt", "stopwords": "stopwords.txt"}
SCHEMAS = {"reviews": REVIEWS_SCHEMA, "businesses": BUSINESSES_SCHEMA,
           "friendships": FRIENDSHIPS_SCHEMA, "lexicon": WORD_LINES_SCHEMA,
           "stopwords": WORD_LINES_SCHEMA}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str,
                   quote: str = '"') -> DataFrame:
    """Read a delimited export with a fixed schema of strings.

    Header lines stay in the data, wherever they are, and are removed by value
    (:func:`drop_header_rows`), so a file without one loses no row. Short rows are padded with NULL
    and extra fields ignored. ``quote=""`` keeps quote characters as data.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false").option("quote", quote)
            .option("mode", "PERMISSIVE").option("multiLine", "false")
            .csv(path))


def read_word_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-entry-per-line word file into ``(line_no, line)``.

    ``wholetext`` keeps each file in one row, so line numbers follow the file
    order exactly; word files are small by nature.
    """
    text = spark.read.option("wholetext", "true").text(path)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (reviews, businesses, friendships, lexicon or
    stopwords) from a folder, with its explicit schema: the Parquet table, or
    the delimited export (see ``EXPORT_FILES``) where there is none."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_raw_delimited(spark, f"{base_dir.rstrip('/')}/{EXPORT_FILES[name]}", name)


def read_raw_delimited(spark: SparkSession, path: str, name: str, quote: str = '"') -> DataFrame:
    """Read raw table ``name`` from its original delimited text export."""
    if name in ("lexicon", "stopwords"):
        return read_word_lines(spark, path)
    return read_delimited(spark, path, SCHEMAS[name], DELIMITERS[name], quote)


def is_header_row(columns: tuple[str, ...] | list[str]) -> Column:
    """True for a row whose every column equals its own column name."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in columns])


def drop_header_rows(df: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Drop every header row, including copies of the header inside the data."""
    return df.filter(~is_header_row(tuple(columns or df.columns)))


def data_rows_without(df: DataFrame, wide: str) -> DataFrame:
    """The rows that are no header rows, without the column ``wide``.

    Nearly all rows differ from the header in another column, so they are read
    without it; only rows that don't are read again with it, and the statistics
    of Parquet files let Spark skip the parts that hold none.
    """
    narrow = [c for c in df.columns if c != wide]
    names = [c for c in narrow if c in REVIEW_COLUMNS]
    alike = df.filter(is_header_row(names)).filter(~is_header_row([wide]))
    return df.filter(~is_header_row(names)).select(*narrow).unionByName(alike.select(*narrow))


def _read_export(spark: SparkSession, path: str, name: str, quote: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_raw_delimited(spark, path, name, quote)


def read_reviews(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Raw review rows (five strings) from a tab-separated export or a Parquet copy."""
    return _read_export(spark, path, "reviews", quote)


def read_businesses(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Raw business rows (eleven strings) from a tab-separated export or a Parquet copy."""
    return _read_export(spark, path, "businesses", quote)


def read_friendships(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Raw edge rows (two strings) from a comma-separated export or a Parquet copy."""
    return _read_export(spark, path, "friendships", quote)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Raw lexicon lines ``(line_no, line)`` from a text file or a Parquet copy."""
    return _read_export(spark, path, "lexicon", "")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Raw stop-word lines ``(line_no, line)`` from a text file or a Parquet copy."""
    return _read_export(spark, path, "stopwords", "")
