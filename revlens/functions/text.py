"""Column expressions for review bodies, tokens and city names.

Apart from :func:`nfc`, all of them are Spark built-ins evaluated in the JVM
inside whole-stage code generation.
"""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters deleted from lower-cased text before splitting into tokens; they
# are removed without inserting a space, so "good/bad" becomes "goodbad".
STRIP_CHARS = "?.!/;:"

# ASCII white space separates tokens: space, tab, LF, VT, FF and CR. Java's \s
# is exactly this set, so \S+ extracts the tokens.
TOKEN_PATTERN = r"\S+"

# Unicode white space (Python's str.isspace set) for trimming city names.
_UNICODE_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def clean_base64(body: Column) -> Column:
    """The body with every character outside the base64 alphabet removed.

    Most bodies are already clean; a match test is far cheaper than a
    replacement, so only the others pay for ``regexp_replace``.
    """
    return (F.when(body.rlike(r"^[A-Za-z0-9+/=]*\z"), body)
            .otherwise(F.regexp_replace(body, r"[^A-Za-z0-9+/=]+", "")))


def decode_clean_base64(body: Column, cleaned: Column) -> Column:
    """Decode a review body from its :func:`clean_base64` form.

    A NULL or empty body gives the empty string. The cleaned form must be
    padded base64 (a length that is a multiple of 4, ``=`` only as one or two
    final characters) whose bytes are valid UTF-8; otherwise NULL. ``cleaned``
    is referenced several times, so callers project it into its own column
    first and the regular expression runs once per row.
    """
    first_pad = F.instr(cleaned, "=")
    padding_ok = (first_pad == 0) | F.substring(cleaned, first_pad, 3).isin("=", "==")
    well_formed = (F.length(cleaned) % 4 == 0) & padding_ok
    decoded = F.try_validate_utf8(F.try_to_binary(cleaned, F.lit("base64")).cast("string"))
    return (F.when(body.isNull() | (body == ""), F.lit(""))
            .when(well_formed, decoded)
            .otherwise(F.lit(None).cast("string")))


def decode_base64_body(body: Column) -> Column:
    """Decode a base64 review body to text in one expression (see
    :func:`decode_clean_base64`); prefer the two-step form on large tables."""
    return decode_clean_base64(body, clean_base64(body))


def lower_text(text: Column, ascii_only: bool = False) -> Column:
    """Lower-case by the Unicode default mapping, or fold only A-Z."""
    if ascii_only:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.lower(text)


def tokenize(text: Column, strip_chars: str = STRIP_CHARS, ascii_lower: bool = False) -> Column:
    """Split text into tokens: lower-case, delete ``strip_chars``, split at
    runs of ASCII white space. NULL text gives an empty array; tokens are never
    empty and keep their order."""
    lowered = lower_text(text, ascii_lower)
    stripped = F.translate(lowered, strip_chars, "") if strip_chars else lowered
    tokens = F.regexp_extract_all(stripped, F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition. Spark has no built-in for it, so callers apply
    it to distinct values only (a few thousand city names), never per row of a
    fact table."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def city_key(composed_city: Column) -> Column:
    """Key under which spellings of a city meet, from an NFC-composed name:
    surrounding Unicode white space stripped, then lower-cased."""
    pattern = f"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"
    return F.lower(F.regexp_replace(composed_city, pattern, ""))
