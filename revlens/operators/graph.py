"""Friendship graph measures.

The edge table is a directed multigraph: one row per listed friendship,
repeats and self-loops included. Degree measures count edge rows as they are.
Structural measures (components, triangles, PageRank, co-reviews) first reduce
it to distinct pairs.

Iterative algorithms keep their state in DataFrames and cut the lineage every
round with ``checkpoint()`` into the cluster's checkpoint folder, so a lost
executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens.operators.common import top_k_per_group
from revlens.operators.components import component_labels
from revlens.session import ensure_checkpoint_dir

def _rows():
    """Row count aggregate."""
    return F.count(F.lit(1))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree``: edge rows leaving each user that has one."""
    return edges.groupBy(F.col("src_user_id").alias("user_id")).agg(_rows().alias("degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree``: edge rows entering each user that has one."""
    return edges.groupBy(F.col("dst_user_id").alias("user_id")).agg(_rows().alias("degree"))


def directed_degrees(edges: DataFrame) -> DataFrame:
    """``direction, user_id, degree`` for both directions in one aggregation:
    each edge row is read once and emits its two endpoints."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("src_user_id").alias("user_id")),
        F.struct(F.lit("in").alias("direction"), F.col("dst_user_id").alias("user_id")))))
    return ends.groupBy("direction", "user_id").agg(_rows().alias("degree"))


def top_degree_users(edges: DataFrame, k: int = 10) -> DataFrame:
    """``direction, user_id, degree, rank``: the k users with the highest
    out-degree and the k with the highest in-degree; ties by user_id."""
    ranked = top_k_per_group(directed_degrees(edges), ["direction"], k,
                             [F.desc("degree"), F.asc("user_id")])
    return ranked.orderBy(F.desc("direction"), "rank")


def degree_histogram(edges: DataFrame) -> DataFrame:
    """``direction, degree, n_users``: users per degree value and direction.
    A graph with E edge rows has at most about sqrt(2E) distinct degrees per
    direction, so this table stays small."""
    return directed_degrees(edges).groupBy("direction", "degree").agg(_rows().alias("n_users"))


def degree_stats(edges: DataFrame, integer_division: bool = False) -> DataFrame:
    """``direction, n_users, mean_degree, median_degree`` over users with an
    edge in each direction. The exact median comes from the degree histogram
    weighted by user counts; an even count averages the two middle degrees.
    ``integer_division`` floors both measures, as integer arithmetic would."""
    hist = degree_histogram(edges)
    stats = hist.groupBy("direction").agg(
        F.sum("n_users").alias("n_users"),
        F.sum(F.col("degree") * F.col("n_users")).alias("n_edges"),
        F.percentile(F.col("degree"), F.lit(0.5), F.col("n_users")).alias("median_degree"))
    if integer_division:
        mean = F.expr("n_edges div n_users")
        median = F.floor("median_degree").cast("long")
    else:
        mean = F.col("n_edges") / F.col("n_users")
        median = F.col("median_degree").cast("double")
    return (stats.select("direction", "n_users", mean.alias("mean_degree"),
                         median.alias("median_degree"))
            .orderBy(F.desc("direction")))


def approx_degree_quantiles(edges: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """``direction, quantile, degree``: approximate degree quantiles, each a
    degree that occurs, within ``1/accuracy`` of its rank."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = (directed_degrees(edges).groupBy("direction")
              .agg(F.percentile_approx("degree", qs, accuracy).alias("values")))
    return approx.select("direction", F.inline(F.arrays_zip(qs.alias("quantile"),
                                                            F.col("values").alias("degree"))))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """``a, b`` with a < b: distinct unordered pairs of distinct users joined by an edge."""
    s, d = F.col("src_user_id"), F.col("dst_user_id")
    return (edges.filter(s != d)
            .select(F.least(s, d).alias("a"), F.greatest(s, d).alias("b")).distinct())


def reciprocal_friendships(edges: DataFrame) -> DataFrame:
    """``user_a, user_b``: distinct users that list each other, user_a < user_b.

    Each directed pair is counted once per orientation; a pair seen in both
    orientations is reciprocal. One aggregation, no self-join.
    """
    s, d = F.col("src_user_id"), F.col("dst_user_id")
    oriented = (edges.filter(s != d)
                .select(F.least(s, d).alias("user_a"), F.greatest(s, d).alias("user_b"),
                        (s < d).alias("forward")))
    both = oriented.groupBy("user_a", "user_b").agg(F.max("forward").alias("seen_forward"),
                                                    F.min("forward").alias("only_forward"))
    return both.filter(F.col("seen_forward") & ~F.col("only_forward")).select("user_a", "user_b")


def vertices(edges: DataFrame) -> DataFrame:
    """``user_id`` of every user at either end of an edge row."""
    return (edges.select(F.explode(F.array("src_user_id", "dst_user_id")).alias("user_id"))
            .distinct())


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size`` of the undirected graph;
    the component id is its smallest user id."""
    labels = component_labels(undirected_pairs(edges)).select(F.col("id").alias("user_id"), "label")
    # Users whose only edges are self-loops form components of one.
    loners = vertices(edges).join(labels, "user_id", "left_anti") \
        .select("user_id", F.col("user_id").alias("label"))
    all_labels = labels.unionByName(loners).withColumnRenamed("label", "component_id")
    sizes = all_labels.groupBy("component_id").agg(_rows().alias("component_size"))
    return all_labels.join(sizes, "component_id").select("user_id", "component_id",
                                                         "component_size")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``user_id, n_triangles`` for users in at least one triangle of the
    simple undirected graph.

    Each pair is oriented from the endpoint of lower degree to the higher
    (ties by id), which caps every out-neighbourhood at about sqrt(2E)
    vertices and sends a hub's edges into it. A triangle has exactly one edge
    (u, v) whose third vertex w is an out-neighbour of both, so intersecting
    the two sorted out-neighbour lists finds each triangle once.
    """
    pairs = undirected_pairs(edges)
    degree = (pairs.select(F.explode(F.array("a", "b")).alias("user_id"))
              .groupBy("user_id").agg(_rows().alias("deg")))
    da = degree.select(F.col("user_id").alias("a"), F.col("deg").alias("da"))
    db = degree.select(F.col("user_id").alias("b"), F.col("deg").alias("db"))
    ranked = pairs.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    out_lists = oriented.groupBy("u").agg(F.array_sort(F.collect_list("v")).alias("nbrs"))
    lu = out_lists.select(F.col("u"), F.col("nbrs").alias("nu"))
    lv = out_lists.select(F.col("u").alias("v"), F.col("nbrs").alias("nv"))
    closing = (oriented.join(lu, "u").join(lv, "v")
               .select("u", "v", F.array_intersect("nu", "nv").alias("w")))
    closing = closing.filter(F.size("w") > 0)
    credits = closing.select(F.inline(F.concat(
        F.array(F.struct(F.col("u").alias("user_id"), F.size("w").cast("long").alias("n")),
                F.struct(F.col("v").alias("user_id"), F.size("w").cast("long").alias("n"))),
        F.transform("w", lambda x: F.struct(x.alias("user_id"), F.lit(1).cast("long").alias("n")))
    )))
    return credits.groupBy("user_id").agg(F.sum("n").alias("n_triangles"))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
             relative_error: float = 1e-4, max_rounds: int = 100_000) -> DataFrame:
    """``user_id, rank``: PageRank of the directed graph of distinct non-loop
    edges, summing to 1, with the rank of vertices without out-edges spread
    evenly over all vertices.

    Power iteration. Each round joins ranks to edges (weighted by
    1/out-degree), sums per target, and adds the teleport share and the
    dangling share. Iteration is a contraction by ``damping`` in L1, so when a
    round changes the ranks by ``delta`` in L1 the distance to the fixed point
    is at most ``delta * d / (1 - d)``, and every rank is at least
    ``(1 - d) / N``; stopping once that bound is below ``relative_error``
    times the smallest possible rank guarantees every rank is within
    ``relative_error`` of its exact value, relative.

    Edges are hash-partitioned by source and ranks by user with one partition
    count, so joining them needs no shuffle and the per-target sums come back
    partitioned like the ranks: each round shuffles only those sums. Ranks
    are checkpointed every round; the round's change and the next dangling
    mass are observed on that same job.
    """
    ensure_checkpoint_dir(spark)
    saved = {key: spark.conf.get(key) for key in
             ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    # Adaptive re-partitioning would undo the co-partitioning the rounds rely
    # on; the shuffle partition count is set per graph inside.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _pagerank(spark, edges, damping, relative_error, max_rounds)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


EDGES_PER_PARTITION = 1_000_000


def _pagerank(spark: SparkSession, edges: DataFrame, damping: float, relative_error: float,
              max_rounds: int) -> DataFrame:
    s, d = F.col("src_user_id"), F.col("dst_user_id")
    links = _checkpointed(edges.filter(s != d).select(s.alias("src"), d.alias("dst")).distinct())
    # Partitions sized to the graph (about EDGES_PER_PARTITION edges each, at
    # least one per core), since adaptive coalescing is off during the rounds.
    parts = max(spark.sparkContext.defaultParallelism,
                -(-links.count() // EDGES_PER_PARTITION))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    out_deg = links.groupBy("src").agg(_rows().alias("outdeg"))
    weighted = _checkpointed(links.join(out_deg, "src")
                             .select("src", "dst", (1.0 / F.col("outdeg")).alias("w"))
                             .repartition(parts, "src"))
    verts = vertices(edges).join(out_deg.withColumnRenamed("src", "user_id"), "user_id", "left") \
        .select("user_id", F.col("outdeg").isNull().alias("dangling"))
    n = verts.count()
    if n == 0:
        return verts.select("user_id", F.lit(None).cast("double").alias("rank"))
    threshold = relative_error * (1.0 - damping) ** 2 / (damping * n)
    ranks = _checkpointed(verts.repartition(parts, "user_id")
                          .select("user_id", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_rounds):
        # Hash joins on the co-partitioned sides: no broadcast per round and
        # no re-sort of the static edge table.
        flow = (weighted.join(ranks.select(F.col("user_id").alias("src"), "rank")
                              .hint("shuffle_hash"), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(flow.withColumnRenamed("dst", "user_id").hint("shuffle_hash"),
                          "user_id", "left")
               .select("user_id", "dangling", F.col("rank").alias("old"),
                       (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        # The round's change and the next dangling mass are observed while the
        # checkpoint is written, so each round is a single job.
        metrics = Observation()
        new = _checkpointed(new.observe(
            metrics, F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")))
        change, dangling_mass = metrics.get["change"], metrics.get["dm"]
        ranks = new.drop("old")
        if change <= threshold:
            return ranks.select("user_id", "rank")
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def friend_co_reviews(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """``business_id, n_reviewers, n_friend_pairs``: per business, unordered
    friend pairs that both reviewed it, for businesses with at least one.

    Each friend pair is expanded from the friend with fewer reviewed
    businesses, and each of that friend's businesses is checked against the
    other friend's. The work is the sum over friend pairs of the smaller
    review set; no pairs are formed inside a business's reviewer set.
    """
    reviewed = reviews.select("user_id", "business_id").distinct()
    breadth = reviewed.groupBy("user_id").agg(_rows().alias("nb"))
    pairs = undirected_pairs(edges)
    ba = breadth.select(F.col("user_id").alias("a"), F.col("nb").alias("na"))
    bb = breadth.select(F.col("user_id").alias("b"), F.col("nb").alias("nbb"))
    ranked = pairs.join(ba, "a").join(bb, "b")
    a_first = (F.col("na") < F.col("nbb")) | ((F.col("na") == F.col("nbb")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"))
    expanded = oriented.join(reviewed.withColumnRenamed("user_id", "x"), "x")
    shared = expanded.join(reviewed.withColumnRenamed("user_id", "y"), ["y", "business_id"])
    counts = shared.groupBy("business_id").agg(_rows().alias("n_friend_pairs"))
    reviewers = reviewed.groupBy("business_id").agg(_rows().alias("n_reviewers"))
    return counts.join(reviewers, "business_id").select("business_id", "n_reviewers",
                                                        "n_friend_pairs")


def friend_sentiment_agreement(polarity: DataFrame, edges: DataFrame) -> DataFrame:
    """``n_users, pearson_r``: correlation, over reviewers, between a
    reviewer's mean review polarity and the unweighted mean of the mean
    polarities of the distinct friends they list (self-loops ignored; only
    friends with reviews count; reviewers with no such friend are left out).

    Polarity is reduced to one row per user before it meets the edges, and
    friend means are partially aggregated per lister, so a much-listed user
    only repeats its single mean value.
    """
    from revlens.functions.stats import pearson
    user_mean = polarity.groupBy("user_id").agg(F.avg("polarity").alias("mean_polarity"))
    s, d = F.col("src_user_id"), F.col("dst_user_id")
    listed = edges.filter(s != d).select(s.alias("user_id"), d.alias("friend_id")).distinct()
    friend_means = (listed.join(user_mean.select(F.col("user_id").alias("friend_id"),
                                                 F.col("mean_polarity").alias("fm")), "friend_id")
                    .groupBy("user_id").agg(F.avg("fm").alias("friends_mean")))
    both = user_mean.join(friend_means, "user_id")
    return both.agg(_rows().alias("n_users"),
                    pearson("mean_polarity", "friends_mean").alias("pearson_r"))
