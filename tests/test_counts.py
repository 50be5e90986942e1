"""Ranked degrees and line counts against values worked out by hand."""

from __future__ import annotations

from revlens.operators.graph import top_degree_users
from revlens.operators.lines import count_lines_containing


def test_top_degree_users_with_ties_and_repeated_edges(spark):
    edges = [("b", "x"), ("b", "x"), ("a", "x"), ("a", "y"), ("c", "c"), ("d", "y"), ("d", "b"), ("d", "a")]
    df = spark.createDataFrame(edges, "src_user_id string, dst_user_id string")
    assert [tuple(r) for r in top_degree_users(df, 3).collect()] == [
        ("out", "d", 3, 1), ("out", "a", 2, 2), ("out", "b", 2, 3),
        ("in", "x", 3, 1), ("in", "y", 2, 2), ("in", "a", 1, 3)]


def test_lines_with_null_and_empty_texts(spark):
    df = spark.createDataFrame([("a b\nB\n",), (None,), ("",), ("aa\r\nab",), ("a b\nB\n",)], "text string")
    got = {r["needle"]: (r["n_lines"], r["total_lines"]) for r in count_lines_containing(df, ["a", "b", "B", "."]).collect()}
    assert got == {"a": (4, 9), "b": (3, 9), "B": (2, 9), ".": (0, 9)}
