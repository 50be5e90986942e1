"""Run a named job and its reference SQL on the same tables and compare them."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from revlens.plans import jobs, reference_sql

TABLES = ("reviews", "businesses", "friendships", "lexicon", "stopwords", "documents")


def data_dir(name: str) -> str:
    """A table folder under the test data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def reference_names() -> list[str]:
    return [n for n in jobs.__all__ if hasattr(reference_sql, n.upper())]


def compare(spark, name: str, base_dir: str) -> tuple[list, list, list[str], list[str]]:
    """Rows of the job and of its SQL, normalized, plus both column lists."""
    df = getattr(jobs, name)(spark, base_dir)
    ours = normalize(df.collect())
    rel = duck(base_dir).sql(getattr(reference_sql, name.upper()))
    theirs = normalize(rel.fetchall())
    return ours, theirs, df.columns, rel.columns
