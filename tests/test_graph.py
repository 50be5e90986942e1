"""Graph algorithms against direct computations on the same edges."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

import fixtures as fx
from compare import data_dir
from revlens.operators import graph, ingest
from revlens.plans import jobs


def brute_pagerank(edges, d=0.85):
    verts = sorted({u for e in edges for u in e})
    idx = {v: i for i, v in enumerate(verts)}
    links = {(s, t) for s, t in edges if s != t}
    n = len(verts)
    m = np.zeros((n, n))
    out = {}
    for s, t in links:
        out[s] = out.get(s, 0) + 1
    for s, t in links:
        m[idx[t], idx[s]] += 1.0 / out[s]
    dangling = np.array([1.0 if v not in out else 0.0 for v in verts])
    # Solve (I - d M - d/N * 1 dangling^T) r = (1-d)/N 1 exactly.
    a = np.eye(n) - d * m - d / n * np.outer(np.ones(n), dangling)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(verts, r))


def test_pagerank_small(spark):
    edges = fx.EDGES + [("u5", "u6"), ("u6", "u5"), ("u7", "u1")]
    df = ingest.load_friendships(fx.raw_edges(spark, edges))
    got = {r[0]: r[1] for r in graph.pagerank(spark, df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - want[v]) <= 1e-4 * want[v] for v in want)


def test_pagerank_given_graph(spark):
    base = data_dir("sf0.001")
    edges = [tuple(r) for r in jobs.load_friendships(spark, base).collect()]
    want = brute_pagerank(edges)
    got = {r[0]: r[1] for r in jobs.friendship_pagerank(spark, base).collect()}
    assert all(abs(got[v] - want[v]) <= 1e-4 * want[v] for v in want)


def test_components_small(spark):
    edges = [("a", "b"), ("c", "b"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "i"), ("i", "j")]
    df = ingest.load_friendships(fx.raw_edges(spark, edges))
    got = sorted(tuple(r) for r in graph.connected_components(spark, df).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2),
                   ("f", "f", 1), ("g", "g", 4), ("h", "g", 4), ("i", "g", 4), ("j", "g", 4)]


def test_long_chain_components(spark):
    edges = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    df = ingest.load_friendships(fx.raw_edges(spark, edges))
    got = graph.connected_components(spark, df).collect()
    assert {r[1] for r in got} == {"v000"} and {r[2] for r in got} == {61}


def test_triangles_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "a"), ("a", "a"),
             ("b", "a"), ("d", "e")]
    df = ingest.load_friendships(fx.raw_edges(spark, edges))
    got = dict(tuple(r) for r in graph.triangle_counts(df).collect())
    adj = {frozenset(e) for e in edges if e[0] != e[1]}
    verts = sorted({u for e in edges for u in e})
    want = {}
    for x, y, z in itertools.combinations(verts, 3):
        if {frozenset((x, y)), frozenset((y, z)), frozenset((x, z))} <= adj:
            for v in (x, y, z):
                want[v] = want.get(v, 0) + 1
    assert got == want


@pytest.mark.parametrize("name", ["friend_co_reviews", "reciprocal_friendships"])
def test_structural_jobs_run_on_odd_rows(spark, name):
    assert getattr(jobs, name)(spark, data_dir("odd")).count() > 0
