"""Readers of the raw exports and writers of results."""

from revlens.sources.raw import (
    BUSINESS_COLUMNS, FRIENDSHIP_COLUMNS, REVIEW_COLUMNS, drop_header_rows, is_header_row,
    read_businesses, read_delimited, read_friendships, read_lexicon, read_raw, read_raw_delimited,
    read_reviews, read_stopwords, read_word_lines, table_path,
)
from revlens.sources.sinks import write_result, write_table

__all__ = [
    "BUSINESS_COLUMNS", "FRIENDSHIP_COLUMNS", "REVIEW_COLUMNS", "drop_header_rows",
    "is_header_row", "read_businesses", "read_delimited", "read_friendships", "read_lexicon",
    "read_reviews", "read_stopwords", "read_raw", "read_raw_delimited", "read_word_lines",
    "table_path", "write_result", "write_table",
]
