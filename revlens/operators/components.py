"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, label`` for every vertex at an edge; label is its component's smallest vertex.

    Each round a vertex learns the smallest label among its neighbours and
    passes it to the vertex that its own label names, so whole trees of labels
    join at once; then every label is replaced by that label's label. Long
    paths in any order settle in a number of rounds that grows with the
    logarithm of their length. Labels only fall, so the rounds end by
    themselves. Edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    arcs = (pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .distinct().checkpoint())
    labels = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")).checkpoint()
    while True:
        heard = (arcs.join(labels.withColumnRenamed("u", "v"), "v")
                 .groupBy("u").agg(F.min("label").alias("heard")))
        known = labels.join(heard, "u").withColumn("heard", F.least("heard", "label"))
        offers = known.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("heard").alias("label")),
            F.struct(F.col("label").alias("u"), F.col("heard").alias("label")))).alias("x"))
        merged = offers.select("x.*").groupBy("u").agg(F.min("label").alias("label"))
        # Each distinct label is looked up once, so a settled component is not
        # one hot join key on the side of the lookup.
        above = merged.select("label").distinct().join(
            merged.select(F.col("u").alias("label"), F.col("label").alias("above")), "label")
        moved = (merged.join(above, "label").select("u", F.least("label", "above").alias("new"))
                 .join(labels, "u"))
        changes = Observation()
        step = moved.observe(changes, F.count_if(F.col("new") != F.col("label")).alias("n")).checkpoint()
        labels = step.select("u", F.col("new").alias("label"))
        if not changes.get["n"]:
            return labels.withColumnRenamed("u", "id")
