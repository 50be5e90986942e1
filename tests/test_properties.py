"""Column rules against plain-Python statements of the same rules, on generated
inputs. All generated bodies, texts and dates are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.text import clean_base64, decode_clean_base64, tokenize
from revlens.functions.timefmt import parse_epoch_seconds

ASCII_WS = " \t\n\x0b\x0c\r"


def python_decode(body):
    if body is None or body == "":
        return ""
    cleaned = re.sub(r"[^A-Za-z0-9+/=]+", "", body)
    if len(cleaned) % 4:
        return None
    pad = cleaned.find("=")
    if pad >= 0 and cleaned[pad:] not in ("=", "=="):
        return None
    try:
        return base64.b64decode(cleaned, validate=True).decode("utf-8")
    except (ValueError, UnicodeDecodeError):
        return None


def python_tokens(text):
    if text is None:
        return []
    lowered = text.lower().translate({ord(c): None for c in "?.!/;:"})
    return [t for t in re.split(f"[{re.escape(ASCII_WS)}]+", lowered) if t]


EPOCH = dt.datetime(1970, 1, 1)


def python_epoch(raw):
    if raw is None:
        return None
    text = raw.strip(ASCII_WS)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    try:
        seconds = Decimal(text)
    except InvalidOperation:
        return None
    micros = int(seconds * 1_000_000)
    if not -62135596800 * 10**6 <= micros <= 253402300800 * 10**6 - 1:
        return None
    return EPOCH + dt.timedelta(microseconds=micros)


utf8_texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)),
                     max_size=40)
bodies = st.one_of(
    utf8_texts.map(lambda t: base64.b64encode(t.encode()).decode()),
    utf8_texts.map(lambda t: '"' + base64.b64encode(t.encode()).decode() + '"'),
    st.binary(max_size=30).map(lambda b: base64.b64encode(b).decode()),
    st.text(alphabet="ABCDabcd0189+/=\r\n\" -_", max_size=24),
    st.none(), st.just(""))


@settings(max_examples=6, deadline=None)
@given(st.lists(bodies, min_size=1, max_size=60))
def test_decode_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "body string")
    got = df.select(decode_clean_base64(F.col("body"), clean_base64(F.col("body")))).collect()
    assert [r[0] for r in got] == [python_decode(v) for v in values]


review_texts = st.text(
    alphabet=st.sampled_from(list("aBcÉéÇß İZzΣΑ?.!/;:,'-") + list(ASCII_WS)
                             + [" ", "​", "\U0001F600"]),
    max_size=50)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(review_texts, st.none()), min_size=1, max_size=60))
def test_tokenize_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    got = df.select(tokenize(F.col("text"))).collect()
    assert [r[0] for r in got] == [python_tokens(v) for v in values]


dates = st.one_of(
    st.integers(min_value=0, max_value=2_000_000_000).map(str),
    st.decimals(min_value=0, max_value=2_000_000_000, places=3, allow_nan=False).map(str),
    st.integers(min_value=0, max_value=2_000_000_000).map(lambda i: f"  {i}.25 "),
    st.sampled_from(["abc", "n/a", "1e30", "", "1e9", "-1.5", ".5", "5.", "1E+3", "\t12\r"]),
    st.none())


@settings(max_examples=6, deadline=None)
@given(st.lists(dates, min_size=1, max_size=60))
def test_epoch_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = df.select(parse_epoch_seconds(F.col("d"))).collect()
    assert [r[0] for r in got] == [python_epoch(v) for v in values]


def python_lexicon(lines):
    table = {}
    for line in lines:
        pieces = re.split(f"[{re.escape(ASCII_WS)}]+", line.strip(ASCII_WS))
        if len(pieces) < 2 or not re.fullmatch(r"[+-]?[0-9]+", pieces[-1]):
            continue
        score = int(pieces[-1])
        if not -2**31 <= score < 2**31:
            continue
        table[" ".join(pieces[:-1])] = score
    return sorted(table.items())


lexicon_lines = st.lists(
    st.tuples(st.sampled_from(["good", "Bad", "not good", "café", "👍", ":(", "x y z", ""]),
              st.sampled_from([" ", "\t", "  \t", ""]),
              st.sampled_from(["3", "-2", "+4", "07", "x", "", "99999999999", "1.5"]),
              st.sampled_from(["", "\r", "  ", "\t"]))
    .map(lambda p: p[0] + p[1] + p[2] + p[3]),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(lexicon_lines)
def test_lexicon_matches_python(spark, lines):
    from revlens.operators.ingest import load_lexicon
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                               "line_no bigint, line string")
    got = sorted(tuple(r) for r in load_lexicon(df).collect())
    assert got == python_lexicon(lines)


def python_skip_stopwords(tokens, stops):
    kept, last_word = [], 0
    for pos, token in enumerate(tokens, start=1):
        if token not in stops:
            last_word = pos
            kept.append(token)
        elif (pos - last_word) % 2 == 0:
            kept.append(token)
    return kept


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["the", "a", "no", "not", "good", "bad", "a.b", "x+",
                                          "(no)", "é"]), max_size=12),
                min_size=1, max_size=30))
def test_legacy_stopword_skipping_matches_position_rule(spark, token_lists):
    from revlens.operators.sentiment import remove_stopwords
    stops = ["the", "a", "no", "not", "x+", "(no)"]
    words = spark.createDataFrame([(w,) for w in stops], "word string")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(token_lists)],
                               "i int, tokens array<string>")
    got = {r["i"]: r["tokens"] for r in
           remove_stopwords(df, words, skip_after_stopword=True).collect()}
    assert [got[i] for i in range(len(token_lists))] == \
        [python_skip_stopwords(t, set(stops)) for t in token_lists]
