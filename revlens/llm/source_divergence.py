"""Find out how much the vocabularies of sources in one language differ, and in which terms.

A term is a run of letters, where A-Z count as a-z and every character beyond
ASCII is a letter. Tasks count terms by the bytes they consist of, without a
Python step per term: up to 8 bytes are packed into one 64-bit word and up to 16
into two, which a radix sort brings together; longer terms are sorted as bytes,
those of each length apart. Sorting is stable and texts lie ordered by source, so
one pass over the sorted terms counts occurrences and documents of every source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.llm.words import LOWER, texts_in

#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Occurrences that every kept term is given besides its own.
PRIOR = 5
#: Text that is sorted at once, and numbers in a block of shares that is compared at once.
CHUNK_BYTES = 1 << 22
BLOCK_NUMBERS = 1 << 17

_APART = np.ones(256, bool)
_APART[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, the first word weighing most.

    Goes through the digits of 16 bits from the last to the first; NumPy sorts
    such short digits by counting. Digits that all rows share are passed over.
    """
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Per bucket of lengths: its terms in sorted order, and the sorted values that tell them apart."""
    size = end - start
    packed = np.ndarray(len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))

    def word(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        unused = ((8 - length) * 8).astype(np.uint64)
        return packed[at].astype(np.uint64) >> unused << unused

    short = np.flatnonzero(size <= 8)
    middle = np.flatnonzero((size > 8) & (size <= 16))
    for terms, words in ((short, [word(start[short], size[short])]),
                         (middle, [packed[start[middle]].astype(np.uint64), word(start[middle] + 8, size[middle] - 8)])):
        order = radix_order(words)
        yield terms[order], [w[order] for w in words]
    long = np.flatnonzero(size > 16)
    by_size = long[np.argsort(size[long], kind="stable")]
    for terms in np.split(by_size, np.flatnonzero(np.diff(size[by_size])) + 1) if len(long) else ():
        length = int(size[terms[0]])
        rows = np.lib.stride_tricks.sliding_window_view(data, length)[start[terms]]
        values = np.ascontiguousarray(rows).view(f"S{length}").ravel()
        order = np.argsort(values, kind="stable")
        yield terms[order], [values[order]]


def count_terms(column: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Group, term, occurrences and documents of each term in texts that lie ordered by group."""
    for w in texts_in(column, CHUNK_BYTES, _APART):
        data, text = LOWER[w.data], w.text_of
        of = group[w.rows.start:w.rows.stop]
        for terms, values in _buckets(data, w.start, w.end):
            if not len(terms):
                continue
            changed = lambda x: np.append(True, x[1:] != x[:-1])
            new = changed(of[text[terms]])
            for v in values:
                new |= changed(v)
            first = np.flatnonzero(new)
            documents = np.add.reduceat((new | changed(text[terms])).astype(np.int64), first)
            shown = terms[first]
            length = w.end[shown] - w.start[shown]
            at = np.append(0, np.cumsum(length))
            letters = data[np.repeat(w.start[shown] - at[:-1], length) + np.arange(at[-1])]
            names = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters))
            yield of[text[shown]], names, np.diff(np.append(first, len(terms))), documents


def _share(count: Column, total: Column, kept: Column) -> Column:
    """A smoothed share in whole units, by exact integer division."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.lit(1).cast("long") + F.call_function(
        "div", wide(count + PRIOR) * F.lit(UNIT).cast("decimal(10,0)"), wide(total + PRIOR * kept))


def _distances(block: pa.Table) -> pa.Table:
    """Summed differences of shares between all sources of one language, over one block of terms.

    Rows without a term hold the share of terms that a source doesn't use.
    """
    source, term, share = (block.column(c).combine_chunks() for c in ("source", "term", "share"))
    sources, terms = source.dictionary_encode(), term.dictionary_encode()
    names, n = sources.dictionary, len(sources.dictionary)
    column, p = sources.indices.to_numpy(), share.to_numpy()
    is_base = term.is_null().to_numpy(zero_copy_only=False)
    base = np.zeros(n, np.int64)
    base[column[is_base]] = p[is_base]
    shares = np.tile(base, (len(terms.dictionary), 1))
    shares[terms.indices.drop_null().to_numpy(), column[~is_base]] = p[~is_base]
    found = np.stack([np.abs(shares - shares[:, [k]]).sum(0) for k in range(n)])
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    lang = pa.array([block.column("lang")[0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                     "value": found[one, other]})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by their terms.

    Only terms in at least ``min_documents`` documents of a language count. A
    source's share of a term is smoothed, so every source has a share of every
    term. Returns ``lang, source, part, item, value, rank``:

    - part ``pair``: for each other source (item) of the language, the summed
      difference of shares, from the most different source on;
    - part ``term``: the ``top_terms`` terms (item) whose share in the source
      exceeds that in the whole language most.

    Ties rank by item. Null texts, languages and sources count as empty strings.
    A source without terms is compared like any other; one that is alone in its
    language has no pairs, and a table without rows gives none. Every row is a
    document, repeated ones too, and other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
            lang, source = batch.column("lang"), batch.column("source")
            same = lambda x: pc.equal(x.slice(1), x.slice(0, len(x) - 1)).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, ~(same(lang) & same(source)))) if len(batch) else np.zeros(0, int)
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(batch))))
            for of, terms, n, documents in count_terms(batch.column("text"), group):
                at = pa.array(starts[of])
                yield pa.RecordBatch.from_arrays(
                    [lang.take(at), source.take(at), terms.cast(pa.string()), pa.array(n), pa.array(documents)],
                    ["lang", "source", "term", "n", "documents"])

    counted = (texts.mapInArrow(run, "lang string, source string, term string, n long, documents long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    # At most one row per source and term meets here.
    of_term = Window.partitionBy("lang", "term")
    kept = saved(counted.select("*", F.sum("documents").over(of_term).alias("in_documents"), F.sum("n").over(of_term).alias("n_lang"),
                                F.row_number().over(of_term.orderBy("source")).alias("place"))
                 .where(F.col("in_documents") >= min_documents).drop("documents", "in_documents"), "source-terms")

    in_lang = kept.groupBy("lang").agg(F.sum("n").alias("total_lang"), F.count_if(F.col("place") == 1).alias("kept"))
    in_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = saved(texts.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
                   .select("lang", "source", zero("total"), zero("total_lang"), zero("kept"),
                           F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("n_sources")), "source-totals")

    blocks = F.floor(F.col("kept") * F.col("n_sources") / BLOCK_NUMBERS) + 1
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("kept")).alias("share"),
        _share(F.col("n_lang"), F.col("total_lang"), F.col("kept")).alias("share_lang"),
        F.pmod(F.xxhash64("term"), blocks).alias("block"))
    bases = groups.where("n_sources > 1").select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.greatest("kept", F.lit(1)))).otherwise(0).alias("share"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    pairs = (shares.drop("share_lang").unionByName(bases).groupBy("lang", "block")
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    terms = shares.where("share > share_lang").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("share_lang")).alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
