"""Phrases whose words keep company, mined from sorted relations of word occurrences.

A relation holds every occurrence of every phrase of one length, sorted by place. Its
phrases are grouped and counted, occurrences of rare ones are dropped by a semi-join,
and the rest is merge-joined with itself at adjacent places, which gives the relation
of the next length. A phrase can only be frequent if both phrases that it is joined
from are, so nothing frequent is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.llm.arrow_words import blocks, byte_kinds, split_words, text_blocks
from gridsettle.llm.common import batches_of, stored

MOST_WORDS = 3
LEAST_OCCURRENCES = 10
# Percentage of a phrase's occurrences that, inside one longer phrase, make it redundant.
MOST_INSIDE = 50
PHRASES_PER_LANGUAGE = 2000
# The marks of frequent phrases take two to this power of bits.
MARK_BITS = 26
# Documents that are sent to a Python worker at a time; their occurrences take several times the texts' memory.
BATCH_DOCUMENTS = 1000
# Occurrences that are joined at a time.
BLOCK_OCCURRENCES = 250_000

KINDS = byte_kinds(gaps=b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
HASH_SEED = 42

# A row per document; its occurrences are sorted by place.
RELATION = "lang string, place array<int>, phrase array<string>"

Batches = Iterator[pa.RecordBatch]


def _relation(lang: pa.Array, counts: np.ndarray, place: np.ndarray, phrase: pa.Array) -> pa.RecordBatch:
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (pa.array(place, pa.int32()), phrase)]
    return pa.RecordBatch.from_arrays([lang, *lists], ["lang", "place", "phrase"])


def word_occurrences(batches: Batches) -> Batches:
    """The relation of single words. Places skip a number where a piece of text ends."""
    for batch in text_blocks(batches):
        found = split_words(batch.column("text"), KINDS)
        yield _relation(batch.column("lang"), found.counts, found.place, found.words)


def _occurrences(batches: Batches) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Language by document, and document, place and phrase by occurrence, in bounded blocks."""
    for whole in batches:
        for batch in blocks(whole, np.asarray(pc.list_value_length(whole.column("phrase"))), BLOCK_OCCURRENCES):
            document = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(batch.column("phrase"))))
            yield batch.column("lang"), document, np.asarray(batch.column("place").flatten()), batch.column("phrase").flatten()


def keep_marked(marks, extend: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Semi-join of the relation that `extend` makes with the marked phrases."""
    from xxhash import xxh64_intdigest

    def keep(batches: Batches) -> Batches:
        for lang, document, place, phrase in _occurrences(extend(batches)):
            coded = phrase.dictionary_encode()
            hashes = np.fromiter((xxh64_intdigest(p, HASH_SEED) for p in coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
            bit = hashes >> np.uint64(64 - MARK_BITS)
            marked = (marks.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
            kept = np.flatnonzero(marked[np.asarray(coded.indices)]) if len(phrase) else np.zeros(0, np.int64)
            yield _relation(lang, np.bincount(document[kept], minlength=len(lang)), place[kept], phrase.take(pa.array(kept)))

    return keep


def join_adjacent(batches: Batches) -> Batches:
    """Merge-join of a relation with itself: phrases at adjacent places share all but their ends."""
    for lang, document, place, phrase in _occurrences(batches):
        left = np.flatnonzero((document[1:] == document[:-1]) & (place[1:] == place[:-1] + 1))
        first, second = phrase.take(pa.array(left)), phrase.take(pa.array(left + 1))
        first_word = pc.list_element(pc.split_pattern(first, " ", max_splits=1), 0) if len(left) else first
        longer = pc.binary_join_element_wise(first_word, second, " ")
        yield _relation(lang, np.bincount(document[left], minlength=len(lang)), place[left], longer)


def mark(phrases: DataFrame):
    """A broadcast bit set of fixed size with the hash of each of `phrases` marked.

    A rare phrase may share a bit with a frequent one. It is then counted for nothing,
    but no frequent phrase is ever missed.
    """
    bit = F.shiftrightunsigned(F.xxhash64("phrase"), 64 - MARK_BITS)
    per_row = 8 * 4096  # bits in each bitmap that Spark builds
    rows = phrases.groupBy(F.floor(bit / per_row).alias("row")).agg(F.bitmap_construct_agg(bit % per_row).alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        marks[row["row"] * 4096 : (row["row"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(marks)


def count_phrases(documents: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """How often each phrase occurs per language: lang, phrase, words (its length), occurrences.

    All single words are counted, and longer phrases that occur `least` times or more.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    relation, extend = texts, word_occurrences
    counts = []
    with batches_of(documents.sparkSession, BATCH_DOCUMENTS):
        for length in range(1, most_words + 1):
            groups = relation.mapInArrow(extend, RELATION).select("lang", F.explode("phrase").alias("phrase")).groupBy("lang", "phrase").agg(F.count("*").alias("occurrences"))
            counts.append(stored(groups.where(F.col("occurrences") >= (least if length > 1 else 1)), f"phrases-{length}"))
            if length < most_words:
                keep = keep_marked(mark(counts[-1].where(F.col("occurrences") >= least)), extend)
                relation, extend = stored(relation.mapInArrow(keep, RELATION), f"occurrences-{length}"), join_adjacent
    every = [c.withColumn("words", F.lit(i)) for i, c in enumerate(counts, 1)]
    whole = every[0]
    for longer in every[1:]:
        whole = whole.unionByName(longer)
    return whole


def _part(first, length):
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(
    documents: DataFrame,
    most_words: int = MOST_WORDS,
    least: int = LEAST_OCCURRENCES,
    most_inside: int = MOST_INSIDE,
    top: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """The phrases of `documents` (text, lang) that hold together best, per language.

    Words are separated by spaces and tabs, and phrases end at punctuation and line
    breaks. A phrase of 2 to `most_words` words with `least` or more occurrences `a` is
    cut in two where a * a / (l * r) is lowest, `l` and `r` being the occurrences of its
    parts; that value in millionths is its score. It is left out if `most_inside` percent
    of its occurrences lie in one longer such phrase. Returns the `top` best by (score, a,
    phrase): lang, rank, phrase, a, l, r, n (words of the language), score.

    A null language is `und`; null and empty texts have no words. Repeated rows count
    again, other columns are ignored, and an empty table gives no rows.
    """
    counts = count_phrases(documents, most_words, least)
    candidates = counts.where("words > 1").withColumnRenamed("occurrences", "a")
    parts = counts.select("lang", F.col("phrase").alias("part"), "occurrences")
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumns({"left": _part(F.lit(1), F.col("k")), "right": _part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.withColumnsRenamed({"part": side, "occurrences": name}), ["lang", side])
    # Exact: products of three counts need more than 64 bits.
    exact = "CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) DIV (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda first: _part(first, length)),
    )))
    inside = candidates.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < most_inside * F.col("a"), F.lit(True)))
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("occurrences").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = left.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
