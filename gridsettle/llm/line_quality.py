"""Quality rules for documents: size and repetition inside a text, boilerplate across texts.

Lines that many different texts of one host share are boilerplate. A document that
loses most of its words with them is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.llm.common import stored, words

LEAST_WORDS = 10
# Rejected above this percentage of words in repeated windows.
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# A line is boilerplate if more than this percentage of a host's different texts hold it,
MOST_TEXTS_PERCENT = 5
# and more texts than this, as a few texts show no habit of a small host.
MOST_DOCUMENTS_PER_LINE = 5
# Rejected if boilerplate holds more than this percentage of the words.
MOST_BOILERPLATE_PERCENT = 50


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(w: Column, size: int = WINDOW_WORDS) -> Column:
    """Words of the array `w` inside any window of `size` words that occurs more than once.

    Windows are compared by 64-bit hashes. Texts without a repeated window, the usual
    case, end at one comparison; otherwise windows are sorted to find equal ones.
    """

    def in_repeated(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_bound(in_order, covered))

    def covered(in_order: Column) -> Column:
        def repeated(window: Column, i: Column) -> Column:
            return F.coalesce(F.get(in_order, i - 1)["hash"] == window["hash"], F.lit(False)) | F.coalesce(
                F.get(in_order, i + 1)["hash"] == window["hash"], F.lit(False)
            )

        places = F.sort_array(F.transform(F.filter(in_order, repeated), lambda window: window["at"]))
        # Overlapping windows share words: each adds what lies behind the end of the last.
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["words"] + i + size - F.greatest(a["end"], i)).alias("words"), (i + size).alias("end")),
            lambda a: a["words"],
        )

    def hashes(words_once: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words_once) - (size - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words_once, i, size)))

    return F.when(F.size(w) > size, _bound(_bound(w, hashes), in_repeated)).otherwise(F.lit(0))


def document_rules(documents: DataFrame) -> DataFrame:
    """Measure every text of `documents` (doc_id, source, text): one row each, with its lines as hashes.

    Lines are compared in lower case with single spaces; `lines` holds the hash and
    word count of each line that has a word.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", "source", text.alias("text"), words(F.col("text")).alias("w"))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    split = split.withColumn("with_words", F.filter(F.split("text", "\n"), has_word))
    normal = F.transform("with_words", lambda line: words(F.lower(line)))
    return split.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "w")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("with_words") - F.size(F.array_distinct("with_words"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("w")).cast("long").alias("n_repeat_words"),
        F.transform(normal, lambda line: F.struct(F.xxhash64(line).alias("line"), F.size(line).alias("words"))).alias("lines"),
    )


def frequent_lines(measured: DataFrame, most_documents: int = MOST_DOCUMENTS_PER_LINE) -> DataFrame:
    """Lines (source, line, documents) that too many different documents of a source share.

    That is more than `most_documents` and more than MOST_TEXTS_PERCENT of the source's.
    Documents with equal lines are copies and count once, so copies alone make no line frequent.
    """
    texts = measured.select("source", F.xxhash64("lines").alias("text"), "lines")
    per_source = texts.select("source", "text").distinct().groupBy(F.col("source").alias("_host")).agg(F.count("*").alias("_texts"))
    once = texts.select("source", "text", F.explode("lines").alias("l")).select("source", "text", "l.line").distinct()
    shared = once.groupBy("source", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > most_documents)
    return (
        shared.join(per_source, F.col("source").eqNullSafe(F.col("_host")))
        .where(100 * F.col("documents") > MOST_TEXTS_PERCENT * F.col("_texts"))
        .drop("_host", "_texts")
    )


def judge_documents(documents: DataFrame, most_documents: int = MOST_DOCUMENTS_PER_LINE) -> DataFrame:
    """Apply all rules to `documents` (doc_id, source, text), one row per row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short or too repetitive), boilerplate_words (in lines that
    `frequent_lines` finds) and kept. A null or empty text has no words and fails. A
    null source is a host of its own; copies are judged alike; other columns are
    ignored; an empty table gives no rows.
    """
    measured = stored(document_rules(documents), "measured-documents")
    frequent = stored(frequent_lines(measured, most_documents), "frequent-lines").select(F.col("source").alias("host"), "line")
    lines = measured.select("row_id", "source", F.explode("lines").alias("l")).select("row_id", "source", "l.*")
    found = lines.join(frequent, (lines.line == frequent.line) & lines.source.eqNullSafe(frequent.host))
    lost = found.groupBy("row_id").agg(F.sum("words").alias("lost"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = 100 * F.col("boilerplate_words") > MOST_BOILERPLATE_PERCENT * F.col("n_words")
    return (
        measured.drop("lines")
        .join(lost, "row_id", "left")
        .withColumns({"base_failed": failed, "boilerplate_words": F.coalesce("lost", F.lit(0))})
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("row_id", "source", "lost")
    )


def remove_frequent_lines(documents: DataFrame, most_documents: int = MOST_DOCUMENTS_PER_LINE) -> DataFrame:
    """`documents` with the lines taken out of `text` that too many documents of their source share.

    Lines are looked up one by one, so a source may have any number of frequent ones. A
    null text stays null; a text that loses all its lines is empty.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    frequent = frequent_lines(stored(document_rules(rows), "measured-documents"), most_documents)
    frequent = frequent.select(F.col("source").alias("_host"), F.col("line").alias("_frequent"))
    lines = rows.select("_row", "source", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    match = F.col("source").eqNullSafe(F.col("_host")) & (F.xxhash64(words(F.lower("line"))) == F.col("_frequent"))
    in_order = F.sort_array(F.collect_list(F.struct("at", "line")))
    left = lines.join(frequent, match, "left_anti").groupBy("_row").agg(F.array_join(in_order["line"], "\n").alias("_left"))
    text = F.when(F.col("text").isNotNull(), F.coalesce("_left", F.lit("")))
    return rows.join(left, "_row", "left").withColumn("text", text).drop("_row", "_left")
