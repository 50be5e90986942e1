"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs reject whole sources that merely differ in style. Here each
(language, source) group gets its own: KLL quantile sketches of the measures are
built in every task and merged, and a document fails when it lies far above the
usual range of its group. A group that is mostly bad would move its own cutoffs,
so a cutoff never exceeds the one of all documents by more than ``slack``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.llm.words import Words, mixed, repeated, span_names, texts_in, window_names
from revlens.llm.words import BYTE_NAMES, SPACE

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Rates compared with the cutoffs, each at most about 1.
RATES = ("symbol_rate", "dup_line_rate", "repeat_rate")


def _repeated_lines(w: Words) -> np.ndarray:
    breaks = np.flatnonzero(w.data == 10)
    start = np.union1d(w.text_at[:-1], breaks + 1)
    start = start[start < len(w.data)]
    end = np.append(start[1:], len(w.data))[:len(start)]
    # A line ends before its line break; texts that end without one keep their last byte.
    end = end - (w.data[end - 1] == 10)
    seen = np.concatenate(([0], np.cumsum(~SPACE[w.data])))
    full = seen[end] > seen[start]
    start, end = start[full], end[full]
    text = np.searchsorted(w.text_at, start, "right") - 1
    key = span_names(BYTE_NAMES[w.data], start, end) ^ mixed(text.astype(np.uint64), 3)
    _, first = np.unique(key, return_index=True)
    return np.bincount(text, minlength=len(w.rows)) - np.bincount(text[first], minlength=len(w.rows))


def measure(w: Words) -> list[np.ndarray]:
    """The columns of MEASURES for each text."""
    letters = ((w.data & 0xC0) != 0x80) & ~SPACE[w.data]
    text = w.text_of
    runs = window_names(w.names(), WINDOW)
    whole = w.left()[:len(runs)] >= WINDOW
    at = np.flatnonzero(whole)
    at = at[repeated(runs[at] ^ mixed(text[at].astype(np.uint64), 5))]
    cover = np.zeros(len(text) + 1, np.int64)
    cover[at] += 1
    cover[at + WINDOW] -= 1
    return [w.counts, w.per_text(letters, w.text_at), w.per_text(_SYMBOL[w.data], w.text_at),
            _repeated_lines(w), w.per_text(np.cumsum(cover[:-1]) > 0, w.word_at)]


def text_measures(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Measure every whole text; ``keep`` names the columns that go along.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words inside
    8-word runs that occur twice or more in the text). A null or empty text
    measures 0 throughout.
    """
    kept = docs.select(*[docs[c] for c in keep], docs[text_col].alias("_text"))
    names = [f.split()[0] for f in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(w) for w in texts_in(batch.column(len(keep)))]
            if parts:
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keep, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{fields}, {MEASURES}")


def with_rates(measured: DataFrame) -> DataFrame:
    """Add the rates per word that the cutoffs apply to; 0 for a text without words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return measured.withColumns({"symbol_rate": F.col("n_symbols") / words,
                                 "dup_line_rate": F.col("n_dup_lines") / words,
                                 "repeat_rate": F.col("n_repeat_words") / words})


def _fence(sketch: str, reach: float, slack: float) -> Column:
    mid = F.expr(f"kll_sketch_get_quantile_double({sketch}, 0.5D)")
    high = F.expr(f"kll_sketch_get_quantile_double({sketch}, 0.75D)")
    return high + reach * (high - mid) + slack


def adaptive_cutoffs(rated: DataFrame, groups: tuple[str, ...] = ("lang", "source"),
                     reach: float = 3.0, slack: float = 0.05) -> DataFrame:
    """One row per group with the highest rates that pass, ``max_<rate>``.

    A cutoff is the group's 0.75 quantile plus ``reach`` times its distance
    from the median plus ``slack``, and at most ``slack`` above the cutoff of
    all documents. Texts without words don't count.
    """
    sketches = rated.where("n_words > 0").groupBy(*groups).agg(
        *[F.expr(f"kll_sketch_agg_double({r})").alias(r) for r in RATES])
    overall = sketches.agg(*[F.expr(f"kll_merge_agg_double({r})").alias(r) for r in RATES]).select(
        *[_fence(r, reach, slack).alias(r) for r in RATES]).first()
    return sketches.select(*groups, *[
        F.least(_fence(r, reach, slack), F.lit(overall[r]) + slack).alias("max_" + r) for r in RATES])


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        groups: tuple[str, ...] = ("lang", "source"),
                        reach: float = 3.0, slack: float = 0.05) -> DataFrame:
    """Measure each document and say whether it passes its group's cutoffs.

    Returns the id, the measures, ``base_failed`` (under 20 words, or over 30 %
    of the words in repeated 8-word runs) and ``kept``. Every input row gives
    one row, repeated ids included. Null ids and null groups are values like
    any other; null and empty texts have no words, so they fail the base rule.
    """
    measured = saved(text_measures(docs, [id_col, *groups], text_col), "quality-measures")
    rated = with_rates(measured)
    cutoffs = adaptive_cutoffs(rated, groups, reach, slack).select(
        *[F.col(g).alias("_" + g) for g in groups], *["max_" + r for r in RATES])
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col("_" + g))
    passes = F.lit(True)
    for r in RATES:
        passes = passes & (F.col(r) <= F.col("max_" + r))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rated.join(cutoffs, same, "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(passes, F.lit(False))).alias("kept"))
