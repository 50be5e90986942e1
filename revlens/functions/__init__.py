"""Column expressions shared by the operators."""

from revlens.functions.stats import ols_fit, pearson
from revlens.functions.text import (
    STRIP_CHARS, city_key, decode_base64_body, lower_text, nfc, tokenize,
)
from revlens.functions.timefmt import parse_epoch_seconds, utc_date, utc_month_start, utc_year

__all__ = [
    "STRIP_CHARS", "city_key", "decode_base64_body", "lower_text", "nfc", "ols_fit",
    "parse_epoch_seconds", "pearson", "tokenize", "utc_date", "utc_month_start", "utc_year",
]
