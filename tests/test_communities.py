"""Communities: planted groups are found, and modularity compares with moving users one by one."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from compare import data_dir
from revlens.operators.communities import friend_communities
from revlens.plans import jobs


def _friends(edges):
    friends = defaultdict(set)
    for a, b in edges:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    return friends


def _modularity(friends, group):
    total = sum(map(len, friends.values()))
    size = Counter()
    for user, known in friends.items():
        size[group[user]] += len(known)
    inside = sum(group[user] == group[f] for user, known in friends.items() for f in known)
    return inside / total - sum((n / total) ** 2 for n in size.values())


def _one_by_one(friends):
    """Each user in turn joins the community that raises modularity most, until none moves."""
    total = sum(map(len, friends.values()))
    group = {u: u for u in friends}
    size = Counter({u: len(known) for u, known in friends.items()})
    moved = True
    while moved:
        moved = False
        for user in sorted(friends):
            own, degree = group[user], len(friends[user])
            size[own] -= degree
            links = Counter(group[f] for f in friends[user])
            gain = lambda c: links[c] * total - degree * size[c]
            best = max(sorted(links), key=gain)
            if gain(best) > gain(own):
                group[user], moved = best, True
            size[group[user]] += degree
    return group


@pytest.mark.parametrize("groups,members", [(2, 10), (20, 10)])
def test_planted_groups(spark, groups, members):
    rng = random.Random(groups)
    names = [f"u{i:03}" for i in range(groups * members)]
    rng.shuffle(names)
    teams = [names[i::groups] for i in range(groups)]
    edges = [pair for team in teams for pair in itertools.combinations(team, 2)]
    edges += [(rng.choice(a), rng.choice(b)) for a, b in itertools.combinations(teams, 2)]
    edges += edges[:5] + [("alone", "alone"), (names[0], names[0])]
    want = sorted([(u, min(team), members) for team in teams for u in team] + [("alone", "alone", 1)])
    rng.shuffle(edges)
    df = spark.createDataFrame(edges, "src_user_id string, dst_user_id string")
    assert sorted(map(tuple, friend_communities(df).collect())) == want


def test_given_friendships(spark):
    base = data_dir("sf0.001")
    friends = _friends(map(tuple, jobs.load_friendships(spark, base).collect()))
    group = {r["user_id"]: r["community_id"] for r in jobs.friend_communities(spark, base).collect()}
    assert _modularity(friends, group) >= 0.85 * _modularity(friends, _one_by_one(friends))


def test_no_friendships(spark):
    loops = spark.createDataFrame([("a", "a")], "src_user_id string, dst_user_id string")
    assert [tuple(r) for r in friend_communities(loops).collect()] == [("a", "a", 1)]
    assert friend_communities(loops.limit(0)).collect() == []
