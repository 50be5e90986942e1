"""Delimited readers and sinks, by file round trip."""

from __future__ import annotations

import os
import tempfile

import pytest

import fixtures as fx
from revlens.operators import ingest
from revlens.sources import read_raw_delimited, write_result


def test_review_tsv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="revlens-io-")
    path = os.path.join(folder, "reviews.tsv")
    lines = ["review_id\tuser_id\tbusiness_id\treview_text\treview_date",
             f"r1\tu1\tb1\t{fx.b64('Good food')}\t1262304000",
             "review_id\tuser_id\tbusiness_id\treview_text\treview_date",
             f'r2\tu2\tb2\t"{fx.b64("bad")}"\t1293840000.5',
             "r3\tu3\tb3\t\t1293839999",
             "r4\tu4"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = ingest.load_reviews(read_raw_delimited(spark, path, "reviews"))
    rows = {r["review_id"]: (r["text"], r["reviewed_at"] is not None) for r in got.collect()}
    assert rows == {"r1": ("Good food", True), "r2": ("bad", True), "r3": ("", True),
                    "r4": ("", False)}


def test_word_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="revlens-io-")
    path = os.path.join(folder, "lexicon.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("good\t2\r\nbad -3\n\nnot good\t-2\ngood 3\n")
    lex = ingest.load_lexicon(read_raw_delimited(spark, path, "lexicon"))
    assert sorted(tuple(r) for r in lex.collect()) == [("bad", -3), ("good", 3), ("not good", -2)]


def test_write_result_single_file_and_no_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="revlens-io-")
    out = os.path.join(folder, "result")
    df = spark.createDataFrame([("b1", 3), ("b2", 1)], "business_id string, score long")
    write_result(df, out)
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["business_id,score", "b1,3", "b2,1"]
    with pytest.raises(Exception):
        write_result(df, out)
