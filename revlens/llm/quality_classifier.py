"""Tell good texts from bad ones without labelled examples.

Heuristic labellers vote on each document: good, bad, or nothing. They overlap
and err, so expectation-maximisation estimates how often each one votes what on
good and on bad texts, which gives every pattern of votes a probability of being
good. Those soft labels train a linear scorer on hashed features of the whole
text, which then judges every document, also where the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.quality_rules import measure
from revlens.llm.storage import saved, with_ids
from revlens.llm.words import SPACE, Words, mixed, texts_in

#: Documents that the linear scorer is trained on, at most.
MAX_TRAINING = 10_000
FEATURES = 1024
#: Texts whose features are computed at once: bytes of text, and number of texts.
CHUNK = {"chunk_bytes": 1 << 18, "chunk_rows": 500}
VOTERS = ("symbols", "capitals", "repeats", "stutter", "lines", "variety", "prose")

_UPPER, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = _LETTER[65:91] = _LETTER[97:123] = True
# Letters, digits and other alphabets are classes; punctuation and symbols stand for themselves.
_CLASS = np.arange(256)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 4
_CLASS[SPACE] = 5


def _same_before(names: np.ndarray, w: Words) -> np.ndarray:
    """Whether each word equals the one before it in its text."""
    same = np.zeros(len(names), bool)
    same[1:] = names[1:] == names[:-1]
    same[w.word_at[:-1][w.counts > 0]] = False
    return same


def votes(w: Words) -> np.ndarray:
    """One row per text and one column per labeller: 1 good, -1 bad, 0 nothing."""
    n_words, _, symbols, dup_lines, repeats = measure(w)
    names, n = w.names(), np.maximum(n_words, 1)
    letters = w.per_text(_LETTER[w.data], w.text_at)
    capitals = w.per_text(_UPPER[w.data], w.text_at) / np.maximum(letters, 1)
    stutter = w.per_text(_same_before(names, w), w.word_at) / n
    different = np.bincount(w.text_of[np.unique(names ^ mixed(w.text_of.astype(np.uint64), 91), return_index=True)[1]],
                            minlength=len(w.rows)) / n

    bad = [(symbols / n > 0.3) & (n_words >= 3), (capitals > 0.7) & (letters >= 10), repeats / n > 0.3,
           (stutter > 0.2) & (n_words >= 5), dup_lines > 2, (different < 0.25) & (n_words >= 20) & (n_words <= 2000)]
    prose = (symbols / n < 0.05) & (capitals < 0.3) & (stutter < 0.05) & (n_words >= 3)
    return np.stack([*(-b.astype(np.int8) for b in bad), prose.astype(np.int8)], axis=1)


def features(w: Words) -> np.ndarray:
    """Hashed frequencies of character-class trigrams, repeated words and repeated runs of words."""
    n = len(w.rows)
    kinds = _CLASS[w.data]
    text = np.repeat(np.arange(n), np.diff(w.text_at))
    out = np.zeros((n, FEATURES), np.float32)

    def add(owner: np.ndarray, values: np.ndarray, low: int, high: int, total: np.ndarray) -> None:
        places = low + (mixed(values.astype(np.uint64), 92) % np.uint64(high - low)).astype(np.int64)
        counts = np.bincount(owner * FEATURES + places, minlength=n * FEATURES).reshape(n, FEATURES)
        out[:] += np.sqrt(counts / np.maximum(total, 1)[:, None])

    three = kinds[:-2] * 65536 + kinds[1:-1] * 256 + kinds[2:] if len(kinds) > 2 else kinds[:0]
    inside = text[:len(three)] == text[len(text) - len(three):]
    add(text[:len(three)][inside], three[inside], 0, FEATURES - 64, np.diff(w.text_at))
    names, owner = w.names(), w.text_of
    for back in (1, 2, 3, 4, 8, 16):
        same = np.flatnonzero((names[back:] == names[:-back]) & (owner[back:] == owner[:-back]))
        add(owner[same], np.full(len(same), back), FEATURES - 64, FEATURES - 1, w.counts)
    out[:, -1] += np.sqrt(measure(w)[4] / np.maximum(w.counts, 1))
    return out


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of being good for each pattern of votes, by expectation-maximisation.

    Starts from "bad" where any labeller says so. Each labeller's votes are taken as
    independent of the others' given the truth; its share of each vote on good
    and on bad texts and the share of good texts are estimated in turns.
    """
    good = np.where((patterns < 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        log_odds = np.full(len(counts), np.log((good @ counts + 1) / ((1 - good) @ counts + 1)))
        for voter in patterns.T:
            for vote in (-1, 0, 1):
                says = voter == vote
                share = [((g * counts)[says].sum() + 0.1) / ((g * counts).sum() + 0.3) for g in (good, 1 - good)]
                log_odds[says] += np.log(share[0] / share[1])
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    if not len(x):
        return weights
    # Both classes weigh alike, however rare one is.
    balance = np.where(good > 0.5, 0.5 / max((good > 0.5).mean(), 1e-6), 0.5 / max((good <= 0.5).mean(), 1e-6))
    for _ in range(rounds):
        error = ((1 / (1 + np.exp(-(x @ weights))) - good) * balance).astype(np.float32)
        speed = 0.9 * speed - 0.5 * (error @ x / max(len(x), 1) + penalty * weights)
        weights = weights + speed
    return weights.astype(np.float32)


def classify_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_training: int = MAX_TRAINING, keep_from: float = 0.5) -> DataFrame:
    """Add ``quality`` (probability of being good, 0 to 1) and ``kept`` to each document.

    The scorer is trained on at most ``max_training`` documents, chosen by a
    hash of their ids; votes are counted over all documents. Null and empty
    texts get a score like any other text without features. Rows with null or
    repeated ids are judged like all others.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = texts.schema["_id"].dataType.simpleString()
    voters = [f"v{k}" for k in range(len(VOTERS))]

    def run_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in texts_in(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.rows.start, len(w.rows)), *map(pa.array, np.ascontiguousarray(votes(w).T))],
                    ["_id", *voters])

    def run_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in texts_in(batch.column(1), **CHUNK):
                rows = [x.tobytes() for x in features(w)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.rows.start, len(w.rows)), pa.array(rows, pa.binary())], ["_id", "x"])

    voted = saved(texts.mapInArrow(run_votes, f"_id {id_type}, " + ", ".join(v + " byte" for v in voters)), "votes")
    # At most 3 ** len(VOTERS) patterns.
    patterns = voted.groupBy(*voters).count().toPandas()
    good = fit_votes(patterns[voters].to_numpy(), patterns["count"].to_numpy(float)) if len(patterns) else []
    chance = dict(zip(map(tuple, patterns[voters].to_numpy().tolist()), good))

    chosen = voted.dropna(subset=["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_training).toPandas()
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen["_id"].tolist()], f"_id {id_type}").distinct()
    sample = with_ids(texts, ids).mapInArrow(run_features, f"_id {id_type}, x binary").toPandas()
    truth = dict(zip(chosen["_id"].tolist(), (chance[tuple(v)] for v in chosen[voters].to_numpy().tolist())))
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, FEATURES)
    weights = fit_scorer(x, np.array([truth[i] for i in sample["_id"].tolist()]))

    columns = docs.columns

    def run_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in texts_in(batch.column(columns.index(text_col)), **CHUNK):
                score = 1 / (1 + np.exp(-(features(w) @ weights[:-1] + weights[-1]).astype(float)))
                part = batch.slice(w.rows.start, len(w.rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array(score >= keep_from)],
                                                 [*columns, "quality", "kept"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run_scores, fields + "quality double, kept boolean")
