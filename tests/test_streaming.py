"""Streams restart from their checkpoint without losing or double counting rows."""

from __future__ import annotations

import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import fixtures as fx
from compare import normalize
from revlens.operators import ingest, sentiment
from revlens.sources.raw import REVIEW_COLUMNS
from revlens.streaming import sessions


def _write_file(rows, columns, path):
    """Write rows as one Parquet file, as an export drop would arrive."""
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(columns)},
                     schema=pa.schema([(c, pa.string()) for c in columns]))
    pq.write_table(table, path)


def _write_parts(df, folder, parts):
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        _write_file(rows[i * size:(i + 1) * size], df.columns, f"{folder}/part{i}.parquet")


def test_reviewer_sessions_with_late_rows_and_restarts(spark):
    rng = random.Random(4)
    day = 86_400
    # Invented rows in random order, some exactly seven days apart; the last file joins earlier sessions.
    rows = [(f"r{i}", f"u{i % 3}", "b", rng.choice(["good", "bad day", ""]), str(day * 7 * rng.randrange(60) + rng.randrange(3)))
            for i in range(150)] + [("x", "u0", "b", "good", "never")]
    raw = fx.raw_reviews(spark, rows, header_at=(0, 70))
    lex = ingest.load_lexicon(fx.word_lines(spark, fx.LEXICON))
    stop = ingest.load_stopwords(fx.word_lines(spark, fx.STOPWORDS))
    src = tempfile.mkdtemp(prefix="revlens-src-")
    out = tempfile.mkdtemp(prefix="revlens-out-")
    rows = raw.collect()
    for i in range(3):
        _write_file(rows[i::3], raw.columns, f"{src}/{i}.parquet")
        sessions.run_reviewer_sessions(spark, src, "*.parquet", lex, stop, f"{out}/s", f"{out}/cp")
        seen = spark.createDataFrame([r for k in range(i + 1) for r in rows[k::3]], raw.schema)
        pol = sentiment.review_polarity(ingest.load_reviews(seen), lex, stop, carry=("reviewed_at",))
        want = normalize(sentiment.reviewer_sessions(pol).collect())
        assert normalize(sessions.read_reviewer_sessions(spark, f"{out}/s").collect()) == want
