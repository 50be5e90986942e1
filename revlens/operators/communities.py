"""Groups of users with many friendships inside and few to other groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revlens.operators.recommend import friends_of
from revlens.session import ensure_checkpoint_dir

#: Rounds go on while modularity rises by more than this.
LEAST_RISE = 1e-6
#: Rounds without such a rise after which moves end.
PATIENCE = 3


def _settle(arcs: DataFrame, nodes: DataFrame, total: int) -> tuple[DataFrame, float, float]:
    """Move nodes between communities until modularity stops rising.

    ``arcs`` has ``u, v, w`` both ways round, ``nodes`` has ``u``, its ``weight``
    and the part of it that is ``inside``. Every round, each node finds the
    community that raises modularity most, and about half of those that would
    gain go there: if all went at once, neighbours would swap places forever.
    Returns ``u, community`` at the highest modularity seen, that value, and
    the one at the start.
    """
    current = nodes.withColumn("own", F.col("u"))
    arcs = arcs.join(nodes.select("u", "weight"), "u").checkpoint()
    best, highest, first, idle, turn = current, None, None, 0, 0
    while True:
        # Each node's own community is an option too, also without friends there.
        home = F.struct("weight", "inside", "own")
        links = arcs.join(current.select(F.col("u").alias("v"), F.col("own").alias("c")), "v").select(
            "u", "c", "w", F.col("weight"), F.lit(None).alias("home"))
        stay = current.select("u", F.col("own").alias("c"), F.lit(0).cast("long").alias("w"), "weight", home.alias("home"))
        options = links.unionByName(stay).groupBy("u", "c").agg(
            F.sum("w").alias("w"), F.max("weight").alias("weight"), F.max("home").alias("home"))
        sizes = current.groupBy(F.col("own").alias("c")).agg(F.sum("weight").alias("size"))
        others = F.col("size") - F.when(F.col("home").isNotNull(), F.col("weight")).otherwise(0)
        gain = F.col("w") * F.lit(float(total)) - F.col("weight").cast("double") * others
        chosen = (options.join(sizes, "c").withColumn("gain", gain).groupBy("u").agg(
                      F.min(F.struct((-F.col("gain")).alias("loss"), "c")).alias("to"),
                      F.max(F.when(F.col("home").isNotNull(), F.struct("gain", "w", "size", "home.weight", "home.inside", "home.own"))).alias("home"))
                  .select("u", "to", "home", "home.weight", "home.inside", "home.own",
                          (-F.col("to.loss") > F.col("home.gain")).alias("gains")))
        seen = Observation()
        step = chosen.observe(
            seen, F.count_if("gains").alias("movers"), F.sum(F.col("home.w") + F.col("inside")).alias("inside"),
            F.sum(F.col("weight") / F.lit(float(total)) * F.col("home.size") / F.lit(float(total))).alias("expected"),
        ).checkpoint()
        modularity = seen.get["inside"] / total - seen.get["expected"]
        first = modularity if first is None else first
        if highest is None or modularity > highest + LEAST_RISE:
            best, highest, idle = current, modularity, 0
        else:
            idle += 1
        if not seen.get["movers"] or idle == PATIENCE:
            return best.select("u", F.col("own").alias("community")), highest, first
        goes = F.col("gains") & (F.pmod(F.xxhash64("u", F.lit(turn)), F.lit(2)) == 0)
        current = step.select("u", "weight", "inside", F.when(goes, F.col("to.c")).otherwise(F.col("own")).alias("own"))
        turn += 1


def friend_communities(edges: DataFrame) -> DataFrame:
    """``user_id, community_id, community_size`` for every user at an edge.

    ``community_id`` is the smallest user_id of the community. Users move to the
    community that raises modularity most; then each community becomes one
    node, and these move in the same way, until nothing is gained. Directions,
    repeated edges and self-loops don't matter; users without friends are alone.
    The result depends on the set of friendships only.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    users = edges.select(F.explode(F.array("src_user_id", "dst_user_id")).alias("user_id")).distinct()
    arcs = friends_of(edges).select(F.col("user_id").alias("u"), F.col("friend_id").alias("v"),
                                    F.lit(1).cast("long").alias("w")).checkpoint()
    total = arcs.count()
    nodes = arcs.groupBy("u").agg(F.sum("w").alias("weight")).withColumn("inside", F.lit(0).cast("long")).checkpoint()
    member = nodes.select(F.col("u").alias("user_id"), F.col("u").alias("community"))
    while total:
        moved, after, before = _settle(arcs, nodes, total)
        if after <= before:
            break
        member = (member.withColumnRenamed("community", "u").join(moved, "u").drop("u")).checkpoint()
        between = (arcs.join(moved.select("u", F.col("community").alias("cu")), "u")
                   .join(moved.select(F.col("u").alias("v"), F.col("community").alias("cv")), "v")
                   .groupBy(F.col("cu").alias("u"), F.col("cv").alias("v")).agg(F.sum("w").alias("w")).checkpoint())
        kept = nodes.join(moved, "u").groupBy(F.col("community").alias("u")).agg(
            F.sum("weight").alias("weight"), F.sum("inside").alias("inside"))
        loops = between.where("u = v").select("u", "w")
        nodes = kept.join(loops, "u", "left").select(
            "u", "weight", (F.col("inside") + F.coalesce("w", F.lit(0))).alias("inside")).checkpoint()
        arcs = between.where("u <> v")
    named = member.groupBy("community").agg(F.min("user_id").alias("community_id"),
                                            F.count(F.lit(1)).alias("community_size"))
    placed = member.join(named, "community").drop("community")
    return users.join(placed, "user_id", "left").select(
        "user_id", F.coalesce("community_id", "user_id").alias("community_id"),
        F.coalesce("community_size", F.lit(1)).cast("long").alias("community_size"))
