"""Suggestions from the friendship graph: new friends, and businesses that friends liked."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.common import top_k_per_group
from revlens.session import ensure_checkpoint_dir

#: Rows of a table for each task that combines it. Users and items are both divided,
#: so the number of parts of either grows with the root of the rows only.
ROWS_PER_TASK = 200_000
#: Parts at least into which users, and what is offered, are divided.
MIN_PARTS = 4


def friends_of(edges: DataFrame) -> DataFrame:
    """``user_id, friend_id``: every pair of distinct users joined by an edge, both ways round."""
    ends = edges.where("src_user_id <> dst_user_id").select(F.inline(F.array(
        F.struct(F.col("src_user_id").alias("user_id"), F.col("dst_user_id").alias("friend_id")),
        F.struct(F.col("dst_user_id").alias("user_id"), F.col("src_user_id").alias("friend_id")))))
    return ends.distinct()


def _numbered(ids: DataFrame, number: str) -> DataFrame:
    """The distinct values of the only column of ``ids``, each with a number; numbers sort as the values do."""
    return ids.distinct().orderBy(ids.columns[0]).withColumn(number, F.monotonically_increasing_id()).checkpoint()


def _best_of_part(asking: pd.DataFrame, offers: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best items of each user, of the users and items of one part."""
    offers = offers.sort_values("friend", kind="stable")
    owners, values = offers["friend"].to_numpy(), offers["value"].to_numpy()
    items, item = np.unique(offers["item"].to_numpy(), return_inverse=True)
    asking = asking.sort_values("user", kind="stable")
    users, starts = np.unique(asking["user"].to_numpy(), return_index=True)
    friends = asking["friend"].to_numpy()
    first, last = np.searchsorted(owners, friends), np.searchsorted(owners, friends, "right")
    own = np.searchsorted(owners, users), np.searchsorted(owners, users, "right")
    best = []
    for user, start, end, own_first, own_last in zip(users, starts, [*starts[1:], len(friends)], *own):
        sizes = last[start:end] - first[start:end]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(first[start:end] - ends + sizes, sizes)
        # Few offers are counted by the items among them, many by all items.
        found, at = np.unique(item[rows], return_inverse=True) if 8 * len(rows) < len(items) else (np.arange(len(items)), item[rows])
        total = np.bincount(at, values[rows], len(found)).astype(np.int64)
        if own_first < own_last:
            total[np.isin(found, item[own_first:own_last])] = 0
        good = np.flatnonzero(total > 0)
        if len(good) > k:
            good = good[total[good] >= np.partition(total[good], -k)[-k]]
        good = good[np.argsort(-total[good], kind="stable")[:k]]
        if len(good):
            n = np.bincount(at, minlength=len(found))[good]
            best.append((np.full(len(good), user), items[found[good]], total[good], n))
    columns = zip(*best) if best else [[np.empty(0, np.int64)]] * 4
    return pd.DataFrame(dict(zip(("user", "item", "score", "n_friends"), map(np.concatenate, columns))))


def _best_offers(friends: DataFrame, offers: DataFrame, k: int, rows_per_task: int) -> DataFrame:
    """``user, item, score, n_friends, rank``: the ``k`` items with the highest
    positive sum of ``value`` over a user's friends, ties by item, without items
    that the user offers too.

    ``friends`` has ``user, friend`` and ``offers`` has ``friend, item, value``,
    each pair once, all whole numbers. Their join has a row for every offer of
    every friend, far more than both tables, so it is never written. Instead,
    users and items are divided into parts; a task gets all rows for one part
    of each, sums them user by user and returns the best only.
    """
    if k <= 0:
        rank = "user long, item long, score long, n_friends long, rank int"
        return friends.sparkSession.createDataFrame([], rank)
    friends, offers = friends.checkpoint(), offers.checkpoint()
    of_users, of_items = (max(MIN_PARTS, math.ceil(math.sqrt(df.count() / rows_per_task))) for df in (friends, offers))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).alias(f"{column}s")
    every = lambda column, n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(f"{column}s")
    asking = friends.select("*", part("user", of_users), every("item", of_items)).groupBy("users", "items")
    offered = offers.select("*", part("item", of_items), every("user", of_users)).groupBy("users", "items")
    best = asking.cogroup(offered).applyInPandas(
        lambda a, b: _best_of_part(a, b, k), "user long, item long, score long, n_friends long")
    return top_k_per_group(best, ["user"], k, [F.desc("score"), F.col("item")])


def friend_suggestions(edges: DataFrame, k: int = 10, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``user_id, suggested_user_id, n_common_friends, rank``: the ``k`` users
    that share most friends with a user and aren't friends yet, ties by id."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = friends_of(edges)
    users = _numbered(pairs.select("user_id"), "user")
    friends = _friends_by_number(pairs, users)
    # Users offer their friends, and themselves, so that nobody is suggested to themselves.
    offers = (friends.select(F.col("user").alias("friend"), F.col("friend").alias("item"))
              .unionByName(users.select(F.col("user").alias("friend"), F.col("user").alias("item"))).withColumn("value", F.lit(1).cast("long")))
    suggested = users.select(F.col("user_id").alias("suggested_user_id"), F.col("user").alias("item"))
    return (_best_offers(friends, offers, k, rows_per_task).join(users, "user").join(suggested, "item")
            .select("user_id", "suggested_user_id", F.col("score").alias("n_common_friends"), "rank"))


def _friends_by_number(pairs: DataFrame, users: DataFrame) -> DataFrame:
    friend = users.select(F.col("user_id").alias("friend_id"), F.col("user").alias("friend"))
    return pairs.join(users, "user_id").join(friend, "friend_id").select("user", "friend")


def business_recommendations(polarity: DataFrame, edges: DataFrame, k: int = 10,
                             rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``user_id, business_id, score, n_friends, rank``: the ``k`` businesses with
    the highest summed polarity over the reviews of a user's friends, ties by id.

    ``polarity`` has a row per review (``user_id, business_id, polarity``).
    Businesses that the user reviewed, or whose score isn't positive, are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = friends_of(edges)
    users = _numbered(pairs.select("user_id"), "user")
    tastes = polarity.groupBy("user_id", "business_id").agg(F.sum("polarity").alias("value")).checkpoint()
    businesses = _numbered(tastes.select("business_id"), "item")
    offers = (tastes.join(users, "user_id").join(businesses, "business_id")
              .select(F.col("user").alias("friend"), "item", "value"))
    return (_best_offers(_friends_by_number(pairs, users), offers, k, rows_per_task).join(users, "user").join(businesses, "item")
            .select("user_id", "business_id", "score", "n_friends", "rank"))
