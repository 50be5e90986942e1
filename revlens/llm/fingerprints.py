"""Fingerprints of documents, built from Spark's own functions only.

One-permutation MinHash: each run of five words is hashed once, the hash's top
bits choose one of 256 bins, and each bin keeps its smallest hash. An empty bin
takes the value of a bin that a fixed random order of probes finds filled. Only
the lowest four bits of each bin are stored, 16 bins in a long, and the likeness
of two fingerprints is corrected for bins that agree by chance.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
BINS = 256
BITS = 4
PER_LONG = 64 // BITS
#: Probes that look only at bins filled by the text itself; later ones also find bins filled by probes.
DIRECT_PROBES = 8
PROBES = 16

_order = random.Random(5)
#: For each probe in turn, the bin that each bin looks at.
_PLACES = [_order.randrange(BINS) for _ in range(PROBES * BINS)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column) -> Column:
    """A hash of each run of WORDS words; of the whole text if it has fewer, none without words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(names: Column) -> Column:
        many = F.size(names)
        return F.when(many >= WORDS, F.transform(
            F.sequence(F.lit(0), many - WORDS), lambda i: F.xxhash64(*[names[i + k] for k in range(WORDS)]))
        ).when(many > 0, F.array(F.xxhash64(names))).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _smallest(hashes: Column) -> Column:
    """For each bin its smallest hash, or null; no bins at all without hashes."""
    top = lambda x: F.shiftright(x, 64 - 8).cast("int") + BINS // 2
    nothing = lambda many: F.array_repeat(F.lit(None).cast("long"), many)

    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (top(x) != top(ordered[F.greatest(i - 1, F.lit(0))])))

    def spread(found: Column) -> Column:
        """Put each value at its bin, with nulls for the bins in between."""
        before = lambda i: F.when(i > 0, top(found[F.greatest(i - 1, F.lit(0))])).otherwise(-1)
        full = F.flatten(F.transform(found, lambda x, i: F.concat(
            nothing(top(x) - before(i) - 1), F.array(x))))
        return F.when(F.size(found) > 0, F.concat(full, nothing(BINS - 1 - top(found[F.size(found) - 1]))))

    return _let(_let(F.sort_array(hashes), firsts), spread)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs; empty for a text without words or null."""
    def densified(own: Column) -> Column:
        places = F.lit(_PLACES)

        def probe(values: Column, k: Column) -> Column:
            look = lambda j: F.when(k < DIRECT_PROBES, own[places[k * BINS + j]]).otherwise(values[places[k * BINS + j]])
            return F.when(F.exists(values, lambda v: v.isNull()), F.transform(
                values, lambda v, j: F.coalesce(v, look(j)))).otherwise(values)

        return F.aggregate(F.sequence(F.lit(0), F.lit(PROBES - 1)), own, probe)

    def packed(values: Column) -> Column:
        some = F.array_max(values)  # for a bin that no probe filled
        # Hashed with the bin number, one value in many bins of a short text gives each its own bits.
        low = F.transform(values, lambda v, j: F.xxhash64(F.coalesce(v, some), j).bitwiseAND(F.lit(2**BITS - 1)))
        return _let(low, lambda bits: F.transform(
            F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda k: F.aggregate(
                F.slice(bits, k * PER_LONG + 1, PER_LONG), F.lit(0).cast("long"),
                lambda sofar, v: F.shiftleft(sofar, BITS).bitwiseOR(v))))

    bins = _let(_smallest(_shingles(F.coalesce(text, F.lit("")))), densified)
    return F.coalesce(_let(bins, lambda b: F.when(b.isNotNull(), packed(b))), F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of the texts of two fingerprints, from 0 to 1.

    Two texts without words are alike; one without and one with words are not.
    """
    ones = sum(1 << k for k in range(0, 64, BITS))

    def unequal(x: Column) -> Column:
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseAND(F.lit(ones)))

    differ = F.aggregate(F.zip_with(a, b, lambda x, y: unequal(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    chance = 2.0**-BITS
    near = F.greatest(F.lit(0.0), ((1 - differ / BINS) - chance) / (1 - chance))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), near).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint_col: Column) -> Column:
    """A fingerprint in hexadecimal, one digit for each bin."""
    return F.array_join(F.transform(fingerprint_col, lambda x: F.lpad(F.hex(x), 16, "0")), "")
