"""The command line saves reports and tables and refuses to overwrite them."""

from __future__ import annotations

import os
import tempfile

import pytest

import fixtures as fx
from compare import data_dir
from revlens.__main__ import main
from revlens.sources.raw import REVIEW_COLUMNS


def test_cli_top_k_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="revlens-cli-"), "top")
    main(["top_businesses_by_sentiment", "--input", data_dir("sf0.001"), "--output", out,
          "--k", "3", "--format", "csv"])
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "business_id,score,rank" and len(lines) == 4
    with pytest.raises(Exception):
        main(["top_businesses_by_sentiment", "--input", data_dir("sf0.001"), "--output", out])


def test_cli_quarantine_tables(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="revlens-cli-"), "q")
    main(["quarantine_bad_reviews", "--input", data_dir("odd"), "--output", out])
    clean = spark.read.parquet(f"{out}/clean").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    raw = spark.read.parquet(f"{data_dir('odd')}/reviews.parquet")
    headers = raw.filter("review_id = 'review_id' and user_id = 'user_id'").count()
    assert clean + bad == raw.count() - headers and bad > 0


def test_cli_reads_delimited_exports(spark):
    folder = tempfile.mkdtemp(prefix="revlens-cli-")
    # Made-up reviews in two files; only the first has a header line.
    os.mkdir(f"{folder}/reviews.tsv")
    body = [f"{i}\t{u}\t{b}\t{fx.b64(text)}\t{date}" for i, u, b, text, date in fx.REVIEWS]
    files = {"reviews.tsv/part-0": ["\t".join(REVIEW_COLUMNS), *body[:3]], "reviews.tsv/part-1": body[3:],
             "lexicon.txt": fx.LEXICON, "stopwords.txt": fx.STOPWORDS}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    main(["top_businesses_by_sentiment", "--input", folder, "--output", f"{folder}/top"])
    main(["review_tokens", "--input", folder, "--output", f"{folder}/tokens"])
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/top").orderBy("rank").collect()] == [
        ("b1", 6, 1), ("b4", 2, 2), ("b3", 0, 3), ("b2", -3, 4)]
    assert spark.read.parquet(f"{folder}/tokens").count() == 6
