"""Line counts over text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_lines_containing(texts: DataFrame, needles: Sequence[str] = ("a", "b"),
                           text_col: str = "text") -> DataFrame:
    """``needle, n_lines, total_lines``: lines containing each needle,
    case-sensitively, over all texts.

    Lines are the pieces between line feeds, empty ones included; a NULL text
    has none. All needles are counted in one pass over the lines.
    """
    distinct = list(dict.fromkeys(needles))
    lines = texts.select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))
    counts = lines.agg(F.count(F.lit(1)).alias("total_lines"),
                       *[F.count_if(F.col("line").contains(F.lit(n))).alias(f"n{i}")
                         for i, n in enumerate(distinct)])
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines"))
                      for i, n in enumerate(distinct)])
    return counts.select(F.inline(pairs), "total_lines")
