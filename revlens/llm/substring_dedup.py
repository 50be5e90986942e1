"""Remove passages that an earlier document already holds.

Long repeats are found by recompression. Each round replaces neighbouring
symbols by one new symbol: first short runs of one word, then pairs whose left
symbol falls on one side of a global coin and whose right symbol on the other.
A symbol's name is computed from what it stands for, so all tasks name alike
without a shared dictionary, and a passage gets the same interior symbols
wherever it stands; only symbols near its ends depend on what lies around it.

After the rounds, names of neighbouring symbols are posted as anchors, thinned
out so that every window still has one (see ``Parse``). Documents with a shared
anchor name the windows around it, and equal windows decide, by 128-bit names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import saved, with_ids
from revlens.llm.words import STEPS, Words, mixed, span_names, texts_in

ROUNDS = 2
MAX_RUN = 2
_NONE = np.uint64(2**64 - 1)


class Parse:
    """How far anchors reach, for windows of ``size`` words.

    A symbol stands for at most MAX_RUN * 2**ROUNDS words. At either end of a
    repeated window, each step can spoil one symbol of the step before, so the
    symbols further inside than ``spoiled`` words are the same everywhere. An
    anchor spans at least ``least`` words. Posting the smallest of all anchors
    that start within ``spread`` words then posts one inside every window.
    """

    def __init__(self, size: int):
        longest = MAX_RUN * 2**ROUNDS
        spoiled = MAX_RUN + MAX_RUN * (2**ROUNDS - 1)
        free = size - 2 * spoiled - longest + 1
        if free < 4:
            raise ValueError("windows are too short for the number of rounds")
        self.size, self.least = size, free * 4 // 9
        self.spread = free - self.least

    def symbols(self, names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the name of each symbol after all rounds."""
        first = np.arange(len(names))
        same = np.zeros(len(names) + 1, bool)
        same[1:-1] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
        begins = np.flatnonzero(~same[:-1])
        length = np.diff(np.append(begins, len(names)))
        drop = np.zeros(len(names), bool)
        for k in range(2, MAX_RUN + 1):
            runs = begins[length == k]
            names = names.copy()
            names[runs] = mixed(names[runs], 40 + k)
            for j in range(1, k):
                drop[runs + j] = True
        first, names = first[~drop], names[~drop]
        for r in range(ROUNDS):
            right = (mixed(names, 50 + r) >> np.uint64(63)).astype(bool)
            joins = np.flatnonzero(~right[:-1] & right[1:] & (text[first[1:]] == text[first[:-1]]))
            names = names.copy()
            names[joins] = mixed(names[joins] * STEPS[0] + names[joins + 1] * STEPS[1], 60 + r)
            keep = np.ones(len(names), bool)
            keep[joins + 1] = False
            first, names = first[keep], names[keep]
        return first, names

    def anchors(self, w: Words, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The posted anchors: first word, word after the last, and name."""
        first, symbols = self.symbols(names, w.text_of)
        ends = np.append(first, len(names))
        stop = np.searchsorted(ends, first + self.least)
        last = np.minimum(stop, len(first))
        inside = (stop < len(ends)) & (ends[last] <= first + w.left()[first])
        begin = np.flatnonzero(inside)
        stop = stop[begin]
        first, end, name = first[begin], ends[stop], span_names(symbols, begin, stop)
        value = np.full(len(names) + 2 * self.spread, _NONE)
        value[first + self.spread] = np.minimum(name, _NONE - np.uint64(1))
        lowest = _sliding(np.minimum, value, self.spread)
        highest = _sliding(np.maximum, lowest, self.spread)
        # highest[i] covers the spans that start at i to i + spread - 1.
        posted = highest[first + 1] == value[first + self.spread]
        return first[posted], end[posted], name[posted]

    def windows(self, w: Words, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words begin a whole window, and the name of each window (0 where none begins)."""
        whole = w.left() >= self.size
        at = np.flatnonzero(whole)
        out = np.zeros(len(names), np.uint64)
        out[at] = span_names(names, at, at + self.size)
        return whole, out


def _sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum (or maximum) of each stretch of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


def _member(keys: np.ndarray, text: np.ndarray, lists: pa.Array, rows: range) -> np.ndarray:
    """Whether each key is in the list of its text."""
    part = lists.slice(rows.start, len(rows)).fill_null([]) if lists.null_count else lists.slice(rows.start, len(rows))
    at = part.offsets.to_numpy()
    values = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(at))
    listed = np.sort(values ^ mixed(owner, 71))
    if not len(listed):
        return np.zeros(len(keys), bool)
    wanted = keys ^ mixed(text.astype(np.uint64), 71)
    return listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted


def _postings(ids: np.ndarray, keys: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Rows ``_id, later, shared, spread, <keys>`` for keys found in some documents.

    Of the documents of a batch with an equal key, only the one with the
    smallest id has to meet the rest of the corpus under that key. The others
    are known to be ``later`` ones and get ``spread`` values, so that a key in
    very many documents doesn't bring all their rows to one task; the first of
    them is marked ``shared``.
    """
    order = np.lexsort((ids, *keys.values()))
    same = np.zeros(len(ids), bool)
    same[1:] = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys.values()])
    begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    ids = ids[order]
    later = ids > ids[begin]
    shared = np.zeros(len(ids), bool)
    shared[begin[later]] = True
    spread = np.where(later, 1 + (mixed(ids.astype(np.uint64), 75) >> np.uint64(54)).astype(np.int32), 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(later), pa.array(shared), pa.array(spread.astype(np.int32)),
         *[pa.array(k[order].view(np.int64)) for k in keys.values()]], ["_id", "later", "shared", "spread", *keys])


def _cover(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    steps = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _without(w: Words, gone: np.ndarray) -> pa.Array:
    """The texts without some words and the white space after each of them."""
    follows = np.append(w.start[1:], len(w.data))
    follows = np.minimum(follows, np.repeat(w.text_at[1:], w.counts))
    at = np.flatnonzero(gone)
    keep = ~_cover(w.start[at], follows[at], len(w.data))
    offsets = np.concatenate(([0], np.cumsum(keep)))[w.text_at].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(w.rows), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(w.data[keep]))])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """Cut each word inside a run of ``window`` words that a document with a smaller id also has.

    Returns the input's columns, the text without those words, and ``n_words``
    (before) and ``n_removed``. The white space after a word goes with it, the
    rest of the text stays as it is. All runs are judged on the input. Null
    texts stay null and have no words. Rows with the same id never cut one
    another; rows with a null id neither lose words nor count as earlier.
    """
    parse = Parse(window)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = texts.schema["_id"].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for w in texts_in(batch.column(1)):
                first, _, name = parse.anchors(w, w.names())
                text = w.text_of[first]
                _, once = np.unique(name ^ mixed(text.astype(np.uint64), 72), return_index=True)
                found.append((ids[text[once] + w.rows.start], name[once]))
            if found:
                owner, name = map(np.concatenate, zip(*found))
                yield _postings(owner, {"anchor": name})

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for w in texts_in(batch.column(1)):
                names, text = w.names(), w.text_of
                first, end, name = parse.anchors(w, names)
                hit = _member(name, text[first], batch.column(2), w.rows)
                first, end = first[hit], end[hit]
                whole, one = parse.windows(w, names)
                around = _cover(np.maximum(end - window, w.word_at[text[first]]), first + 1, len(names))
                at = np.flatnonzero(whole & around)
                _, once = np.unique(one[at] ^ mixed(text[at].astype(np.uint64), 73), return_index=True)
                at = at[once]
                two = span_names(mixed(names, 74), at, at + window)
                found.append((ids[text[at] + w.rows.start], one[at], two))
            if found:
                owner, one, two = map(np.concatenate, zip(*found))
                yield _postings(owner, {"one": one, "two": two})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, copies, lists = batch.columns[-3:]
            for w in texts_in(column):
                part = batch.slice(w.rows.start, len(w.rows))
                copied = copies.slice(w.rows.start, len(w.rows)).to_numpy(zero_copy_only=False)
                gone = np.repeat(copied & (w.counts >= window), w.counts)
                if lists.slice(w.rows.start, len(w.rows)).null_count < len(w.rows):
                    whole, one = parse.windows(w, w.names())
                    at = np.flatnonzero(whole)
                    at = at[_member(one[at], w.text_of[at], lists, w.rows)]
                    gone |= _cover(at, at + window, len(gone))
                text = part.column(part.num_columns - 3)
                if gone.any():
                    text = pa.compute.if_else(text.is_valid(), _without(w, gone), text)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-3], text, pa.array(w.counts), pa.array(w.per_text(gone, w.word_at))],
                    [*part.schema.names[:-3], "_text", "_words", "_removed"])

    # A copy of a whole text needs no search: all its windows come earlier.
    digests = saved(texts.where("_id IS NOT NULL AND _text IS NOT NULL").select("_id", F.md5("_text").alias("same")),
                    "digests")
    copies = digests.join(digests.groupBy("same").agg(F.min("_id").alias("low"), F.max("_id").alias("high"))
                          .where("low < high"), "same").where("_id > low").select("_id").distinct()
    once = digests.groupBy("_id").count().where("count = 1").select("_id")
    copies = saved(copies.join(once, "_id"), "copies")
    searched = with_ids(texts.where("_id IS NOT NULL"), copies, "left_anti")

    def meet(postings: DataFrame, *keys: str) -> DataFrame:
        """Add the smallest and largest id among the rows with equal keys."""
        group = Window.partitionBy(*keys, "spread")
        return postings.select("*", F.min("_id").over(group).alias("low"), F.max("_id").over(group).alias("high"))

    posting = f"_id {id_type}, later boolean, shared boolean, spread int"
    hints = saved(meet(searched.mapInArrow(post, f"{posting}, anchor long"), "anchor")
                  .where("later OR low < high OR shared")
                  .groupBy("_id").agg(F.collect_set("anchor").alias("anchors")), "hints")
    windows = with_ids(searched, hints.select("_id")).join(hints, "_id").select("_id", "_text", "anchors").mapInArrow(
        near, f"{posting}, one long, two long")
    known = saved(meet(windows, "one", "two").where("later OR _id > low")
                  .groupBy("_id").agg(F.collect_set("one").alias("_known"))
                  .select("_id", F.lit(False).alias("_copy"), "_known")
                  .unionByName(copies.select("_id", F.lit(True).alias("_copy")), allowMissingColumns=True), "known")

    others = [c for c in docs.columns if c != text_col]
    plain = docs.select(*[docs[c].alias(f"c{k}") for k, c in enumerate(others)],
                        docs[id_col].alias("_id"), docs[text_col].alias("_text"))
    columns = [f"c{k}" for k in range(len(others))] + ["_text", "_copy", "_known"]
    given = (with_ids(plain, known.select("_id")).join(known, "_id").select(*columns)
             .unionByName(with_ids(plain, known.select("_id"), "left_anti").select(
                 *columns[:-2], F.lit(False).alias("_copy"), F.lit(None).cast("array<long>").alias("_known"))))
    fields = ", ".join(f"c{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(others))
    done = given.mapInArrow(cut, f"{fields}, _text string, _words long, _removed long")
    back = {c: F.col(f"c{k}").alias(c) for k, c in enumerate(others)} | {text_col: F.col("_text").alias(text_col)}
    return done.select(*[back[c] for c in docs.columns], F.col("_words").alias("n_words"),
                       F.col("_removed").alias("n_removed"))
