"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors, each lane modulo 2 to the 32nd power. So the order of
paragraphs doesn't matter, and inserting or deleting one is an addition or subtraction,
without reading the rest of the document again.

The first lanes hold plain hashes and tell different documents apart. The others count
bits over the hashes of the paragraph's clauses; the distance between two such counts
grows with the number of clauses that only one of the documents has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lanes that tell documents apart, and 64-bit clause hashes whose bits are counted.
PLAIN_LANES = 8
CLAUSE_HASHES = 2

_LOW = 0xFFFFFFFF
# The lowest bit of each half of a 64-bit number: two lanes are counted at once.
_PAIR = 1 << 32 | 1


def _once(value: Column, use) -> Column:
    """`use` of a value that is computed only once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums(lanes: int, values: Column, of) -> Column:
    """An array with, for each number below `lanes`, the sum of `of(value, number)` over the values."""
    zero = F.lit(0).cast("long")
    total = lambda lane: F.aggregate(values, zero, lambda so_far, value: so_far + of(value, lane))
    return F.transform(F.sequence(F.lit(0), F.lit(lanes - 1)), total)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of lanes, all 0 for null, empty and blank texts.

    Paragraphs are lines with a visible character; clauses are what punctuation separates in them.
    """
    visible = lambda part: F.trim(part) != ""
    text = F.coalesce(text, F.lit(""))
    low = lambda lane: lane.bitwiseAND(F.lit(_LOW))
    paragraphs = F.filter(F.split(text, "[\r\n]+"), visible)
    plain = _once(paragraphs, lambda own: _sums(PLAIN_LANES, own, lambda p, lane: low(F.xxhash64(lane, p))))
    clauses = F.filter(F.split(text, "[.,;:!?\r\n]+"), visible)
    hashes = F.transform(clauses, lambda c: F.array(*[F.xxhash64(F.lit(i), F.trim(c)) for i in range(CLAUSE_HASHES)]))

    def counted(own: Column) -> Column:
        pair = lambda h, bit, i: F.call_function("shiftrightunsigned", h[i], bit).bitwiseAND(F.lit(_PAIR))
        pairs = F.concat(*[_sums(32, own, lambda h, bit, i=i: pair(h, bit, i)) for i in range(CLAUSE_HASHES)])
        halves = F.flatten(F.transform(pairs, lambda p: F.array(p, F.shiftrightunsigned(p, 32))))
        return F.concat(F.array(F.size(own).cast("long")), halves)

    return F.transform(F.concat(plain, _once(hashes, counted)), low)


def inserted(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after the paragraphs of `part` are added to it."""
    return F.zip_with(whole, part, lambda a, b: (a + b).bitwiseAND(F.lit(_LOW)))


def deleted(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after the paragraphs of `part`, which it holds, are taken out."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(_LOW)))


def _square(lanes: Column) -> Column:
    """The squared length of a vector of clauses, each of which adds 1 or -1 to every lane."""

    def total(own: Column) -> Column:
        n = F.element_at(own, PLAIN_LANES + 1)
        signed = F.transform(F.slice(own, PLAIN_LANES + 2, 64 * CLAUSE_HASHES), lambda c: (2 * c - n).cast("double"))
        return F.aggregate(signed, F.lit(0.0), lambda so_far, x: so_far + x * x)

    return _once(lanes, total)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of clauses that two documents have in common, from their fingerprints.

    1 for equal fingerprints and near 0 for documents without a common clause; the
    standard error is at most 0.09.
    """
    apart = _square(F.zip_with(a, b, lambda x, y: x - y))
    alike = 1 - F.try_divide(apart, _square(a) + _square(b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(alike, F.lit(0.0))))


def as_text(lanes: Column) -> Column:
    """A fingerprint in hexadecimal digits, eight a lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda lane: F.lpad(F.hex(lane), 8, "0")), ""))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add `fingerprint` to `documents` (text, any other columns); a column of that name is replaced.

    One row per row. Texts with the same paragraphs, as often, have equal fingerprints.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))
