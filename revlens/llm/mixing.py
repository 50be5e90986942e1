"""Choose how often to use each document so that a corpus mix meets target weights.

A document may belong to several domains at once, like a text that quotes
another language. A classifier learned from a labelled table gives each document
a probability for each domain, and its words count towards the domains in these
proportions. Projected gradient steps then fit one nonnegative rate per document
by least squares, so that the expected words of each domain meet their target.
Everything is built from Spark's own functions; each step is one aggregation of a
narrow table, and only sums by domain reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved

#: Characters whose frequencies tell the domains apart.
LETTERS = "eaoinshducwkyzqéèêçóíñäöüß"
#: The letters of a text depend on each other, so it counts as no more than this many.
EVIDENCE = 60.0


def letter_counts(text: Column) -> Column:
    """How often each of LETTERS occurs in the whole text."""
    text = F.coalesce(text, F.lit(""))
    return F.array(*[(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))) / len(c.encode())
                     for c in LETTERS])


def describe_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``letters``, what the functions below need to know of each text."""
    trimmed = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    return docs.withColumns({"n_words": words.cast("long"), "letters": letter_counts(F.col(text_col))})


def learn_domains(labelled: DataFrame, domains: list[str],
                  label_col: str = "lang") -> tuple[list[float], list[list[float]]]:
    """For each domain its share of the labelled texts and the log frequency of each letter, from all of them."""
    rows = {r.domain: r for r in labelled.where(F.col(label_col).isin(domains))
            .groupBy(F.col(label_col).alias("domain")).agg(
                F.count(F.lit(1)).alias("texts"),
                *[F.sum(F.col("letters")[k]).alias(f"n{k}") for k in range(len(LETTERS))]).collect()}
    texts = [rows[d].texts if d in rows else 0 for d in domains]
    letters = [[(rows[d][f"n{k}"] if d in rows else 0) + 1.0 for k in range(len(LETTERS))] for d in domains]
    return ([(n + 1) / (sum(texts) + len(domains)) for n in texts],
            [[math.log(n / sum(row)) for n in row] for row in letters])


def domain_chances(letters: Column, learned: tuple[list[float], list[list[float]]]) -> Column:
    """The probability of each domain, as an array; a text without letters has the domains' shares."""
    shares, frequencies = learned

    def chances(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)
        weight = F.least(F.lit(1.0), F.lit(EVIDENCE) / F.greatest(total, F.lit(1.0)))
        odds = F.array(*[F.log(F.lit(share)) + weight * F.aggregate(
            F.zip_with(counts, F.lit(row), lambda n, p: n * p), F.lit(0.0), lambda s, x: s + x)
            for share, row in zip(shares, frequencies)])
        return F.transform(F.array(odds), lambda o: F.transform(o, lambda x: F.exp(x - F.array_max(o))))[0]

    raw = F.transform(F.array(letters), chances)[0]
    return F.transform(F.array(raw), lambda r: F.transform(
        r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda s, y: s + y)))[0]


def fit_rates(members: DataFrame, weights: list[float], least_rate: float = 0.0,
              tolerance: float = 1e-5) -> tuple[Column, list[float]]:
    """A rate for each row of ``n_words, chances`` as a function of ``chances``, and the targets in words.

    The targets are in proportion to ``weights``, and just large enough that no
    domain has to give up words. All rates start at 1. Each step moves them
    against the gradient of the squared misfit, scaled by its curvature, and
    back to ``least_rate`` where they fall below; a step that doesn't help is halved.
    """
    many = range(len(weights))
    chance = [F.col("chances")[k] for k in many]

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected words by domain, and how they respond to a change of the free rates."""
        words = F.col("n_words") * F.col("_rate")
        free = F.when(F.col("_rate") > least_rate, F.col("n_words")).otherwise(0)
        row = members.withColumn("_rate", rate).agg(
            *[F.sum(words * chance[k]) for k in many],
            *[F.sum(free * chance[k] * chance[j]) for k in many for j in many]).first()
        values = np.array([float(x or 0) for x in row])
        return values[:len(weights)], values[len(weights):].reshape(len(weights), -1)

    rate: Column = F.lit(1.0)
    have, curve = sums(rate)
    share = np.array(weights, float) / sum(weights)
    target = share * max((h / s for h, s in zip(have, share) if s > 0), default=0.0)
    size, step = max(np.linalg.norm(target), 1.0), 1.0
    while np.linalg.norm(target - have) > tolerance * size and step > 1e-3:
        move = step * np.linalg.lstsq(curve + 1e-9 * size * np.eye(len(weights)), target - have, rcond=None)[0]
        tried = F.greatest(F.lit(least_rate), rate + reduce(lambda a, b: a + b, [chance[k] * float(move[k]) for k in many]))
        have_then, curve_then = sums(tried)
        if np.linalg.norm(target - have_then) < (1 - 1e-3) * np.linalg.norm(target - have):
            rate, have, curve = tried, have_then, curve_then
        else:
            step /= 2
    return rate, target.tolist()


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                   label_col: str = "lang", least_rate: float = 0.0) -> DataFrame:
    """Add ``chances, rate, copies`` to documents that ``describe_texts`` has described.

    ``targets`` gives the weight of each domain, named as in ``label_col`` of the
    labelled table, which is described too; rows with other labels or none don't
    teach anything. ``chances`` follow the domains' names in order. ``copies`` is
    the rate rounded up or down by a hash, so that its mean is the rate. Null and
    empty texts have no words, share the domains' chances and don't affect the fit.
    """
    domains = sorted(targets)
    told = docs.withColumn("chances", domain_chances(F.col("letters"), learn_domains(labelled, domains, label_col)))
    members = saved(told.select("n_words", "chances"), "mixing")
    rate, _ = fit_rates(members, [targets[d] for d in domains], least_rate)
    chance = F.pmod(F.xxhash64(id_col, "letters"), F.lit(1_000_000)) / 1_000_000
    return told.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance))
