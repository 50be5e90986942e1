"""Result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_result(df: DataFrame, path: str, single_file: bool = True,
                 order_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Save a result as CSV with a header; by default fail if ``path`` exists.

    ``single_file`` writes one part file, which suits the small reports the
    queries produce (rankings, counts, statistics). The rows are computed in
    parallel and keep their order; ``order_by`` sorts the rows inside each
    output file.
    """
    out = df
    if single_file:
        placed = df.withColumn("_place", F.monotonically_increasing_id())
        out = placed.repartition(1).sortWithinPartitions("_place").drop("_place")
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode(mode).option("header", "true").csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: tuple[str, ...] = ()) -> None:
    """Save a result as a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
