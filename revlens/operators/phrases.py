"""Sentiment by lexicon terms of one or more words, so that "not good" is blame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.common import collect_words
from revlens.operators.sentiment import IDS, sql_words, tokenize_reviews


def phrase_sentiment(reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per review row: ids, ``polarity``, ``n_matched``, ``n_phrases``,
    plus the ``carry`` columns.

    A text is read from its first word on. Where terms match, the one with most
    words counts and reading goes on after it. Stop words count inside longer
    terms but are no terms by themselves. NULL and empty texts score 0.

    Rows are scored in place, without a shuffle. The lexicon is a list written
    by hand: its terms become part of the expressions. Only words that begin a
    term are looked at further.
    """
    stops = set(collect_words(stopwords, "word"))
    terms = {r["term"]: r["score"] for r in lexicon.orderBy("term").collect() if r["term"] not in stops}
    words = tokenize_reviews(reviews.select(*IDS, *carry, "text"))
    if not terms:
        zero = F.lit(0).cast("long")
        return words.select(*IDS, zero.alias("polarity"), zero.alias("n_matched"), zero.alias("n_phrases"), *carry)
    same_score: dict[int, list[str]] = {}
    for term, score in terms.items():
        same_score.setdefault(score, []).append(term)
    points = "CASE " + " ".join(f"WHEN m.term IN ({sql_words(same)}) THEN {score}L"
                                for score, same in same_score.items()) + " END"
    lengths = sorted({len(t.split(" ")) for t in terms}, reverse=True)
    # Near the end of a text a slice is shorter than asked for; it then equals a
    # shorter term or none, so the first slice found is still the longest term.
    starts = words.withColumn("_starts", F.expr(
        f"filter(transform(tokens, (t, i) -> IF(t IN ({sql_words(sorted({t.split(' ')[0] for t in terms}))}), i + 1, 0)),"
        " i -> i > 0)"))
    found = starts.withColumn("_found", F.expr(
        "filter(transform(_starts, i -> named_struct('at', i, 'term', get(filter("
        f"transform(array({', '.join(map(str, lengths))}), n -> array_join(slice(tokens, i, n), ' ')),"
        f" t -> t IN ({sql_words(list(terms))})), 0))), m -> m.term IS NOT NULL)"))
    # ``next`` is the first word that no match has taken yet.
    read = found.withColumn("_read", F.expr(
        "aggregate(transform(_found, m -> named_struct('at', m.at, 'n', size(split(m.term, ' ')),"
        f" 'points', {points})),"
        " named_struct('next', 1, 'polarity', 0L, 'n_matched', 0L, 'n_phrases', 0L),"
        " (s, m) -> IF(m.at < s.next, s, named_struct('next', m.at + m.n, 'polarity', s.polarity + m.points,"
        " 'n_matched', s.n_matched + 1L, 'n_phrases', s.n_phrases + IF(m.n > 1, 1L, 0L))))"))
    return read.select(*IDS, "_read.polarity", "_read.n_matched", "_read.n_phrases", *carry)
