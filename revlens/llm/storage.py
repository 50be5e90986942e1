"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import scratch_path

#: Ids that are sent whole to every task; a longer list is joined by a shuffle.
MAX_SENT_IDS = 1_000_000


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost. The tables stay until the folder is cleaned.
    """
    path = scratch_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi", on: str | None = None) -> DataFrame:
    """Join a wide table with a narrow list of ids by an equally named column.

    ``left_semi`` keeps the rows in the list, ``left_anti`` the others, ``left``
    adds the list's few other columns. A counted short list goes to the rows,
    so that the wide table isn't shuffled.
    """
    few = ids.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS
    return df.join(F.broadcast(ids) if few else ids, on or ids.columns[0], how)
