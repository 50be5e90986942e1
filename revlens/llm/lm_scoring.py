"""Score documents by how much more a target language model likes them than a background model.

Two bigram models, one of the target texts and one of all texts, share one
vocabulary and one smoothing. A document's score is the mean over its words of
the target model's loss minus the background model's loss: the lower, the more
it reads like the target texts and unlike the rest.

The models hold every word and bigram of the corpus, so they grow with it and no
task holds them whole. Texts are taken in chunks. A chunk asks for the counts of
its distinct words and bigrams, which are dealt out by name into groups; each
group adds up what all chunks have and answers each of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.llm.words import STEPS, mixed, texts_in

#: Words after which a chunk ends with the text at hand. Larger chunks ask less often for the same bigrams.
CHUNK_WORDS = 1 << 21
#: Words of the corpus per group of names: the number of groups grows with the corpus, not their size.
GROUP_WORDS = 1 << 20
#: Weight of the word's own frequency against its frequency after the word before.
SMOOTHING = 20.0


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, the lowest bytes of all first, so that small ones take little room."""
    return zlib.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.tobytes(), "<i8")


def _packed_keys(keys: np.ndarray) -> bytes:
    """Rising names as the steps between them, in as few bytes a step as the longest one takes."""
    steps = np.diff(keys, prepend=keys[:1])
    width = max(1, -(-int(steps.max()).bit_length() // 8))
    shown = np.ascontiguousarray(steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    return keys[:1].astype("<u8").tobytes() + bytes([width]) + shown.tobytes()


def _unpacked_keys(data: bytes) -> np.ndarray:
    shown = np.frombuffer(data, np.uint8, offset=9).reshape(-1, data[8])
    steps = np.zeros((len(shown), 8), np.uint8)
    steps[:, :data[8]] = shown
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64) + np.frombuffer(data, "<u8", 1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts into rows of many: their ids, marks and lengths, and their words as places in a list of names."""
    ids, targets, counts, names = [], [], [], []

    def row() -> pa.RecordBatch:
        found, words, many = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        # Frequent words come first: their places are small numbers.
        order = np.argsort(-many, kind="stable")
        place = np.empty(len(found), np.int64)
        place[order] = np.arange(len(found))
        lists = [pa.concat_arrays(ids), pa.concat_arrays(targets), np.concatenate(counts), found[order].view(np.int64)]
        for parts in (ids, targets, counts, names):
            parts.clear()
        return pa.RecordBatch.from_arrays([*map(_list, lists), pa.array([_packed(place[words])], pa.binary())],
                                          ["ids", "targets", "counts", "names", "words"])

    for batch in batches:
        for w in texts_in(batch.column(1)):
            ids.append(batch.column(0).slice(w.rows.start, len(w.rows)))
            targets.append(batch.column(2).slice(w.rows.start, len(w.rows)))
            counts.append(w.counts)
            names.append(w.names(lower=True))
            if sum(map(len, names)) >= CHUNK_WORDS:
                yield row()
    if ids:
        yield row()


@dataclass
class Terms:
    """The distinct words of a chunk, the start of a text, and the distinct bigrams, in this order.

    A bigram is a word and its context: the word before it, or the start of its text.
    """

    keys: np.ndarray    # 64-bit names
    order: np.ndarray   # sorts the keys
    group: np.ndarray   # the group of each key, in that order: a group holds a range of names
    before: np.ndarray  # for each bigram its context
    word: np.ndarray    # and its word
    bigram: np.ndarray  # the bigram that ends with each word of the chunk

    @classmethod
    def of(cls, names: np.ndarray, words: np.ndarray, counts: np.ndarray, groups: int) -> Terms:
        size = len(names) + 1
        before = np.concatenate(([size - 1], words)).astype(np.int64)[:-1]
        before[(np.cumsum(counts) - counts)[counts > 0]] = size - 1
        pairs, bigram = np.unique(before * size + words, return_inverse=True)
        before, word = np.divmod(pairs, size)
        alone = mixed(np.append(names.view(np.uint64), np.uint64(0)), 83)
        alone[-1] = mixed(np.zeros(1, np.uint64), 84)[0]
        keys = np.concatenate((alone, mixed(mixed(alone, 82)[before] + alone[word] * STEPS[0], 81)))
        order = np.argsort(keys)
        group = ((keys[order] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        return cls(keys, order, group, before, word, bigram)

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each term occurs in the chunk, or the sum of its words' weights; and how often it ends a text."""
        many = np.bincount(self.bigram, weights, len(self.word))
        n_contexts = len(self.keys) - len(self.word)
        words, contexts = (np.bincount(x, many, n_contexts) for x in (self.word, self.before))
        words[-1:] = contexts[-1:]
        return np.stack((np.append(words, many), np.append(words - contexts, np.zeros(len(many))))).astype(np.int64)

    def losses(self, n: np.ndarray, corpus_words: int, vocabulary: int) -> np.ndarray:
        """The loss of each word of the chunk, by a model with these totals of the chunk's terms."""
        words, both = np.split(n[0], [len(self.keys) - len(self.word)])
        contexts = words - n[1][:len(words)]
        alone = (words[self.word] + 1) / (corpus_words + vocabulary)
        return -np.log((both + SMOOTHING * alone) / (contexts[self.before] + SMOOTHING))[self.bigram]


def _answers(asked: pa.Table) -> pa.Table:
    """Add up the counts of one group of names over all chunks, and list them for each chunk as it asked."""
    keys = [_unpacked_keys(x.as_py()) for x in asked["keys"]]
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(x) for x in keys])[:-1]
    answers = []
    for column in ("n", "n_target"):
        counts = np.concatenate([_unpacked(x.as_py()).reshape(2, -1) for x in asked[column]], axis=1)
        totals = np.stack([np.bincount(at, x, len(found)) for x in counts]).astype(np.int64)
        answers.append(pa.array([_packed(x.ravel()) for x in np.split(totals[:, at], ends, axis=1)], pa.binary()))
    return pa.table([asked["chunk"], asked["group"], *answers], ["chunk", "group", "n", "n_target"])


def cross_entropy_difference(docs: DataFrame, target: str, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Losses per word of each document under both models, and their difference.

    ``target`` names a boolean column that marks the target texts; null is
    false. The vocabulary is all words of all texts, A-Z as a-z; words and
    bigrams are told apart by 64-bit names.
    Returns ``id, n_words, target_loss, background_loss, difference`` (in nats)
    with a row per input row. Null and empty texts have no words and losses of 0.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        F.coalesce(F.col(target), F.lit(False)).alias("_target"))
    id_type = texts.schema["_id"].dataType.simpleString()
    chunks = saved(texts.mapInArrow(
        _chunks, f"ids array<{id_type}>, targets array<boolean>, counts array<long>, names array<long>, words binary")
        .withColumn("chunk", F.monotonically_increasing_id()), "lm-chunks")

    per_text = chunks.select(F.explode(F.arrays_zip("counts", "targets")).alias("t"))
    n_words, n_target = (int(x or 0) for x in per_text.agg(
        F.sum("t.counts"), F.sum(F.when(F.col("t.targets"), F.col("t.counts")))).first())
    vocabulary = chunks.select(F.explode("names").alias("name")).distinct().count()
    groups = 1 + n_words // GROUP_WORDS

    def terms_of(chunk: pa.RecordBatch | pa.Table, k: int = 0) -> Terms:
        names, counts = (chunk[c][k].values.to_numpy() for c in ("names", "counts"))
        return Terms.of(names, _unpacked(chunk["words"][k].as_py()), counts, groups)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                terms = terms_of(batch, k)
                chosen = np.repeat(batch["targets"][k].values.to_numpy(zero_copy_only=False),
                                   batch["counts"][k].values.to_numpy())
                starts = np.flatnonzero(np.diff(terms.group, prepend=-1))
                keys = pa.array(map(_packed_keys, np.split(terms.keys[terms.order], starts[1:])), pa.binary())
                counts = [pa.array([_packed(x.ravel()) for x in np.split(n[:, terms.order], starts[1:], axis=1)], pa.binary())
                          for n in (terms.totals(), terms.totals(chosen))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), batch["chunk"][k].as_py())), pa.array(terms.group[starts]), keys, *counts],
                    ["chunk", "group", "keys", "n", "n_target"])

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        terms, counts = terms_of(chunk), chunk["counts"][0].values.to_numpy()
        answers, text_of, losses = answers.sort_by("group"), np.repeat(np.arange(len(counts)), counts), []
        for column, total in (("n_target", n_target), ("n", n_words)):
            n = np.empty((2, len(terms.keys)), np.int64)
            n[:, terms.order] = np.concatenate([_unpacked(x.as_py()).reshape(2, -1) for x in answers[column]], axis=1)
            losses.append(np.bincount(text_of, terms.losses(n, total, vocabulary), len(counts)) / np.maximum(counts, 1))
        return pa.table([chunk["ids"][0].values, counts, *losses, losses[0] - losses[1]],
                        [id_col, "n_words", "target_loss", "background_loss", "difference"])

    answers = (chunks.select("chunk", "targets", "counts", "words", "names")
               .mapInArrow(ask, "chunk long, group long, keys binary, n binary, n_target binary")
               .groupBy("group").applyInArrow(_answers, "chunk long, group long, n binary, n_target binary"))
    return chunks.drop("targets").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"`{id_col}` {id_type}, n_words long, target_loss double, background_loss double, difference double")
