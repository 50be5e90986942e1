"""Join documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact. Two sets of at most n shingles with similarity t differ in at
most H = 2n (1 - t) / (1 + t) shingles. Hashing spreads the universe of shingles
over H + 1 segments, so at least one segment holds the same subset in both sets,
and sets need to be compared only where they share a segment's subset. H depends
on the size, so sizes are divided into bands; a set also takes part in the next
band if it can match sets there.

Some subsets say little: an empty segment, or one with nothing but a passage that
many documents quote. Sets with an equal but costly segment z look at segment
z + 1 too, and meet only if that one is equal or differs by one shingle, which
both sides express by one-deletion neighbourhoods. No match is lost: if every
equal segment were costly and followed by one with two differences or more, the
sets would differ in H + 1 shingles at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import saved, with_ids
from revlens.llm.words import STEPS, Words, mixed, repeated, texts_in, window_names
from revlens.operators.components import component_labels

#: Sets that may share a segment's subset before it counts as costly. This
#: moves work between two exact ways to meet; results don't depend on it.
COSTLY_GROUP = 50
#: Text whose keys are made at once: a text has up to some hundred keys.
CHUNK_BYTES = 1 << 19
#: Members at which a set of similar groups meets in one turn.
PIVOTS = 4


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit names, and the text of each.

    A text with fewer words than ``size`` has one shingle, its whole sequence.
    """
    names, left, text = w.names(lower=True), w.left(), w.text_of
    runs = window_names(names, size)
    at = np.flatnonzero(left[:len(runs)] >= size)
    shingles, owner = runs[at], text[at]
    short = np.flatnonzero((w.counts > 0) & (w.counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = w.counts[short] > k
            whole[has] += names[w.word_at[short[has]] + k] * STEPS[k]
        shingles = np.concatenate((shingles, mixed(whole, 1)))
        owner = np.concatenate((owner, short))
    keys = shingles ^ mixed(owner.astype(np.uint64), 7)
    twice = np.flatnonzero(repeated(keys))
    if len(twice):
        _, first = np.unique(keys[twice], return_index=True)
        keep = np.ones(len(keys), bool)
        keep[twice] = False
        keep[twice[first]] = True
        shingles, owner = shingles[keep], owner[keep]
    return shingles, owner


def sums(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.uint64)
    np.add.at(out, at, values)
    return out


class Bands:
    """Size bands and the number of segments in each, for a similarity in percent."""

    def __init__(self, percent: int, growth: float = 1.6):
        edges = [1]
        while edges[-1] < 2**40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * growth)))
        self.percent = percent
        self.low = np.array(edges)
        self.segments = np.append(2 * (self.low[1:] - 1) * (100 - percent) // (100 + percent) + 1, 1)

    def keys(self, shingles: np.ndarray, owner: np.ndarray, n_sets: int,
             costly: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where each set can meet similar ones: keys, and the set of each key.

        Without ``costly``, a key for every segment with two shingles or more,
        and for emptier ones keys together with the next segment. With
        ``costly`` (keys found to be shared by many sets, and the set of each),
        only the keys of those segments together with their next ones. Keys for
        two segments are odd, others even: only the even ones can be refined.
        """
        sizes = np.bincount(owner, minlength=n_sets)
        own_band = np.searchsorted(self.low, np.maximum(sizes, 1), "right") - 1
        value, place = mixed(shingles, 11), mixed(shingles, 12)
        joint = lambda one, following: mixed(one + following * STEPS[0], 14) | np.uint64(1)
        found = []
        for ahead in (0, 1):
            band = own_band + ahead
            # One segment means that only equal sets can match.
            takes = (sizes > 0) & (self.segments[band] > 1) & (
                (ahead == 0) | (100 * sizes >= self.percent * self.low[band]))
            count = np.where(takes, self.segments[band], 0)
            base = np.cumsum(count) - count
            total = int(count.sum())
            if not total:
                continue
            use = np.flatnonzero(takes[owner])
            of = owner[use]
            slot = base[of] + (place[use] % count[of].astype(np.uint64)).astype(np.int64)
            content = sums(value[use], slot, total)
            holder = np.repeat(np.arange(n_sets), count)
            number = np.arange(total) - base[holder]
            label = mixed((band[holder] * 2**32 + number).astype(np.uint64), 13)
            key = mixed(content ^ label) & ~np.uint64(1)
            if costly is None:
                refine = np.bincount(slot, minlength=total) <= 1
                found.append((key[~refine], holder[~refine]))
            else:
                mark = lambda k, h: k ^ mixed(h.astype(np.uint64), 17)
                refine = np.isin(mark(key, holder), mark(*costly))
            before = np.where(number == 0, np.arange(total) + count[holder] - 1, np.arange(total) - 1)
            second = np.flatnonzero(refine[before])
            found.append((joint(key[before[second]], key[second]), holder[second]))
            less = np.flatnonzero(refine[before[slot]])
            at = slot[less]
            rest = mixed((content[at] - value[use[less]]) ^ label[at]) & ~np.uint64(1)
            found.append((joint(key[before[at]], rest), holder[at]))
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return np.concatenate([k for k, _ in found]), np.concatenate([h for _, h in found])


def _set_ids(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return mixed(sums(mixed(shingles, 21), owner, n)).view(np.int64)


def _sketches(shingles: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """Parity sketches of one to two bits a shingle, and 1024 bits at least.

    A bit tells whether an odd number of shingles falls on it, so sketches
    differ in at most as many bits as the sets differ in shingles.
    """
    sizes = np.maximum(np.bincount(owner, minlength=n), 1024)
    bits = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
    base = np.cumsum(bits) - bits
    at = base[owner] + (mixed(shingles, 22) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(bits.sum())) & 1
    longs = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(base, bits.sum()) // 64, pa.int32()), pa.array(longs))


def _sketch_distance(a: str, b: str) -> Column:
    """In how many bits two sketches differ, the longer one folded to the length of the other."""
    def folded(x: str, y: str) -> Column:
        half = F.size(y)
        return F.when(F.size(x) > half, F.zip_with(
            F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(x))
    bits = F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, one: total + one)


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    at = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n))))
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values[order].view(np.int64)))


def _per_group(df: DataFrame, key: str = "key") -> DataFrame:
    """Keep rows whose key has two or more different sets, with their number of rows."""
    w = Window.partitionBy(key)
    return (df.select("*", F.min("set_id").over(w).alias("_low"), F.max("set_id").over(w).alias("_high"),
                      F.count(F.lit(1)).over(w).alias("group_rows"))
            .where("_low <> _high").drop("_low", "_high"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 4, percent: int = 85,
                      costly_group: int = COSTLY_GROUP) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    Returns ``id, n_shingles, component_id`` with one row per input row;
    component_id is the smallest id that links reach. A-Z count as a-z. Null
    texts and texts without words have no shingles and stand alone. Rows with a
    null id are returned with a null component; rows that repeat an id are parts
    of one document and link what any of them links. Equal sets are one node, so
    copies never multiply.
    Shingles are compared by 64-bit names.
    """
    bands = Bands(percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in texts_in(batch.column(1)):
                n = len(w.rows)
                shingles, owner = shingle_sets(w, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.rows.start, n), pa.array(np.bincount(owner, minlength=n)),
                     pa.array(_set_ids(shingles, owner, n)), _sketches(shingles, owner, n)],
                    ["id", "n_shingles", "set_id", "sketch"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in texts_in(batch.column(0), CHUNK_BYTES):
                shingles, owner = shingle_sets(w, words)
                ids = _set_ids(shingles, owner, len(w.rows))
                # Copies that lie together place their set once.
                _, first = np.unique(ids, return_index=True)
                once = np.isin(owner, first)
                keys, holder = bands.keys(shingles[once], owner[once], len(w.rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[holder])], ["key", "set_id"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in texts_in(batch.column(1)):
                shingles, owner = shingle_sets(w, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.rows.start, len(w.rows)), _lists(shingles, owner, len(w.rows))],
                    ["id", "shingles"])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, costly = (batch.column(k) for k in range(3))
            n, lengths = len(batch), lambda x: np.diff(x.offsets.to_numpy())
            owner, holder = np.repeat(np.arange(n), lengths(sets)), np.repeat(np.arange(n), lengths(costly))
            values = lambda x: x.flatten().to_numpy().view(np.uint64)
            keys, of = bands.keys(values(sets), owner, n, (values(costly), holder))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), ids.take(pa.array(of))], ["key", "node"])

    def sets_of(ids: DataFrame) -> DataFrame:
        """``id, shingles`` of some documents; a repeated id may give several rows."""
        return with_ids(texts, ids).mapInArrow(collect, f"id {id_type}, shingles array<long>")

    nodes = saved(texts.mapInArrow(
        describe, f"id {id_type}, n_shingles long, set_id long, sketch array<long>"), "ngram-nodes")
    # Equal sets stand under the smallest id that has them.
    first = nodes.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("node"))
    keys = _per_group(texts.select("text").mapInArrow(place, "key long, set_id long"))
    members = saved(keys.dropDuplicates(["key", "set_id"]).join(first, "set_id")
                    .select("key", "node", "group_rows"), "ngram-keys")

    # Keys for two segments have no closer ones, so their groups stay at any size.
    refined = (F.col("group_rows") > costly_group) & (F.col("key").bitwiseAND(F.lit(1)) == 0)
    costly = (members.where(refined).groupBy(F.col("node").alias("id"))
              .agg(F.collect_list("key").alias("costly")))
    closer = sets_of(costly.select("id")).join(costly, "id").select("id", "shingles", "costly").mapInArrow(
        refine, f"key long, node {id_type}")
    groups = saved(members.where(~refined).select("key", "node")
                   .unionByName(closer.distinct()), "ngram-groups")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough: first by sketches, then by whole sets."""
        size = lambda x: F.col("n_" + x)
        one, two = (nodes.join(first, (F.col("id") == F.col("node")) & (nodes.set_id == first.set_id), "left_semi")
                    .select(F.col("id").alias(x), F.col("n_shingles").alias("n_" + x),
                            F.col("sketch").alias("sketch_" + x)) for x in "ab")
        total = size("a") + size("b")
        close = saved(pairs.distinct().join(one, "a").join(two, "b").where(
            (100 * F.least(size("a"), size("b")) >= percent * F.greatest(size("a"), size("b"))))
            .where((100 + percent) * _sketch_distance("sketch_a", "sketch_b") <= (100 - percent) * total)
            .select("a", "b"), "ngram-pairs")
        sets = saved(sets_of(close.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "ngram-sets")
        left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias("set_" + x)) for x in "ab")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return close.join(left, "a").join(right, "b").where(
            (100 + percent) * shared >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b")

    # Groups first meet at a few of their members. Each time, that joins most of
    # what is similar. Once a turn finds few links, what is still apart is compared
    # with the rest of its groups.
    sizes = nodes.dropna(subset=["id"]).join(first, "set_id").where("id = node").dropDuplicates(["node", "set_id"]).select(
        "node", F.col("n_shingles").alias("n"), "sketch")
    found, labels, most = None, None, 0
    for turn in count():
        placed = groups.withColumn("label", F.col("node")) if labels is None else groups.join(
            labels.withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))
        chance = F.xxhash64("node", F.pmod("key", F.lit(PIVOTS)), F.lit(turn))
        pivots = placed.groupBy("key").agg(F.min_by("node", chance).alias("pivot"), F.min_by("label", chance).alias("main"),
                                           F.min("label").alias("low"), F.max("label").alias("high"))
        open_groups = saved(placed.join(pivots.where("low < high").drop("low", "high"), "key"), "ngram-open")
        apart = F.col("label") != F.col("main")
        if most and 10 * n_links <= most:
            break
        more = saved(links(open_groups.where(apart).select(
            F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b"))), "ngram-links")
        n_links = more.count()
        most = max(most, n_links, 1)
        found = more if found is None else found.unionByName(more)
        labels = component_labels(found)

    rest = open_groups.join(sizes, "node").withColumn("apart", apart)
    total = F.col("x.n") + F.col("y.n")
    across = rest.where("apart").alias("x").join(
        rest.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
        & (~F.col("y.apart") | (F.col("x.node") < F.col("y.node")))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & ((100 + percent) * _sketch_distance("x.sketch", "y.sketch") <= (100 - percent) * total))
    more = links(across.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))
    labels = component_labels(found.unionByName(more))
    parts = first.join(labels.withColumnRenamed("id", "node"), "node", "left").select(
        "set_id", F.coalesce("label", "node").alias("label"))
    return nodes.join(parts, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("label")))
        .otherwise(F.col("id")).alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, with all its columns.

    Rows with a null id or without words stay. Rows that repeat an id are all
    kept or all dropped.
    """
    groups = similar_documents(docs, id_col, text_col, **options)
    extra = groups.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti")
