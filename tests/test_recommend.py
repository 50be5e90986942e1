"""Suggestions with hubs, against plain counting on a made-up graph."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from revlens.operators.recommend import business_recommendations, friend_suggestions


@pytest.fixture(scope="module")
def graph():
    """Two users know nearly everyone; the others know a few. Some edges repeat or turn back."""
    rng = random.Random(6)
    users = [f"u{k:03}" for k in range(120)]
    edges = [(hub, u) for hub in ("hub1", "hub2") for u in users if rng.random() < 0.8]
    edges += [tuple(rng.sample(users, 2)) for _ in range(150)] + [("hub1", "hub1"), ("u001", "u001")]
    edges += [(b, a) for a, b in edges[::7]] + edges[::9]
    friends = defaultdict(set)
    for a, b in edges:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    return edges, friends


def _first(counts, k):
    return sorted(counts, key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("hub_friends", [5, 50, 1000])
def test_friend_suggestions(spark, graph, hub_friends):
    edges, friends = graph
    df = spark.createDataFrame(edges, "src_user_id string, dst_user_id string").repartition(3)
    got = defaultdict(list)
    for r in sorted(friend_suggestions(df, 4, hub_friends).collect(), key=lambda r: r["rank"]):
        got[r.user_id].append((r.suggested_user_id, r.n_common_friends))
    for user, known in friends.items():
        common = Counter(x for f in known for x in friends[f] if x != user and x not in known)
        assert got[user] == _first(common.items(), 4), user


@pytest.mark.parametrize("friends_per_task", [7, 10_000])
def test_business_recommendations(spark, graph, friends_per_task):
    edges, friends = graph
    rng = random.Random(7)
    reviews = [(rng.choice(sorted(friends)), f"b{rng.randrange(30)}", rng.randrange(-3, 5)) for _ in range(400)]
    reviews += [("hub1", f"b{k}", 2) for k in range(0, 40, 2)] + reviews[:20] + [("stranger", "b1", 9)]
    visited, score = defaultdict(set), defaultdict(Counter)
    for user, business, polarity in reviews:
        visited[user].add(business)
        score[user][business] += polarity
    polarity = spark.createDataFrame(reviews, "user_id string, business_id string, polarity long").repartition(3)
    df = spark.createDataFrame(edges, "src_user_id string, dst_user_id string")
    got = defaultdict(list)
    for r in sorted(business_recommendations(polarity, df, 3, friends_per_task).collect(), key=lambda r: r["rank"]):
        got[r.user_id].append((r.business_id, r.score))
        assert r.n_friends == sum(r.business_id in visited[f] for f in friends[r.user_id])
    for user, known in friends.items():
        total = Counter()
        for f in known:
            for business, n in score[f].items():
                total[business] += n
        assert got[user] == _first([(b, n) for b, n in total.items() if n > 0 and b not in visited[user]], 3), user


def test_no_edges(spark):
    none = spark.createDataFrame([], "src_user_id string, dst_user_id string")
    polarity = spark.createDataFrame([("u", "b", 1)], "user_id string, business_id string, polarity long")
    assert friend_suggestions(none).collect() == business_recommendations(polarity, none).collect() == []


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_recommended_businesses_are_summed_within_tasks(spark, capsys):
    """What every friend reviewed, row by row, is never sent between tasks."""
    polarity = spark.createDataFrame([("v", "b", 1)], "user_id string, business_id string, polarity long")
    df = spark.createDataFrame([("u", "v")], "src_user_id string, dst_user_id string")
    assert "FlatMapCoGroups" in _plan(business_recommendations(polarity, df), capsys)


def test_common_friends_are_counted_within_tasks(spark, capsys):
    """Pairs of users with a common friend, one for each such friend, are never sent between tasks."""
    df = spark.createDataFrame([("u", "v"), ("v", "w")], "src_user_id string, dst_user_id string")
    assert "FlatMapCoGroups" in _plan(friend_suggestions(df), capsys)
