"""Delimited text exports that keep every value.

Each row is one line, so large files can be read in parts. Separators, line
breaks and backslashes inside values are written as escapes and a null as ``\\N``;
quotes have no meaning. Header rows are rows like any other and are dropped by
value when a table is loaded. Word lists are plain lines in their order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.raw import DELIMITERS, SCHEMAS, read_word_lines

NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", ",": r"\c"}


def _replace(value: Column, what: str, by: str) -> Column:
    return F.replace(value, F.lit(what), F.lit(by))


def escaped(value: Column) -> Column:
    """A value without separators and line breaks, which :func:`unescaped` turns back."""
    text = _replace(value, "\\", "\\\\")
    return F.coalesce(reduce(lambda x, e: _replace(x, *e), ESCAPES.items(), text), F.lit(NULL))


def unescaped(text: Column) -> Column:
    # Doubled backslashes are cut out first, so that those left all begin an escape.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: reduce(
        lambda x, e: _replace(x, e[1], e[0]), ESCAPES.items(), part))
    return F.when(text != NULL, F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text))


def write_export(raw: DataFrame, path: str, name: str) -> None:
    """Write raw table ``name`` to the folder ``path``, which must not exist.

    Delimited tables get a file for each partition. Word lists are short; they
    get one file in the order of ``line_no``.
    """
    if name in DELIMITERS:
        columns = SCHEMAS[name].fieldNames()
        lines = raw.select(F.concat_ws(DELIMITERS[name], *[escaped(F.col(c)) for c in columns]))
    else:
        lines = raw.repartition(1).sortWithinPartitions("line_no").select("line")
    lines.write.option("lineSep", "\n").text(path)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read raw table ``name`` as :func:`write_export` wrote it. Missing values at a line's end are null."""
    if name not in DELIMITERS:
        return read_word_lines(spark, path)
    lines = spark.read.option("lineSep", "\n").text(path)
    values = F.split(F.col("value"), DELIMITERS[name], -1)
    return lines.select(values.alias("v")).select(
        *[unescaped(F.get("v", F.lit(k))).alias(c) for k, c in enumerate(SCHEMAS[name].fieldNames())])
