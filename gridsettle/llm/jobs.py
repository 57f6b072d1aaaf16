"""Jobs over stored text tables: each takes a session and the folder that holds the tables as Parquet."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.llm import (
    collocations,
    language,
    lexical_search,
    line_quality,
    mixing,
    neighbours,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)

# The tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The content of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def _fold(folds: int) -> Column:
    """A stable fold of each document, from its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of at most 2048 tokens: a row per piece."""
    return packing.pack(_table(spark, folder, "documents"), default_tokenizer())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned on three of four folds; the last is `held_out`."""
    documents = _table(spark, folder, "documents")
    model = language.learn_languages(documents.where(_fold(4) != 2))
    return language.identify_languages(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Size, repetition and boilerplate of every document, and whether it is kept."""
    return line_quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to target weights takes, repeats counted."""
    schedule = mixing.mix_schedule(_table(spark, folder, "documents"))
    taken = F.col("size") * F.size("finishes")
    return schedule.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes."""
    shards = sharding.shard_index(_table(spark, folder, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", F.col("slot").cast("long"), grown)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned on four of five folds; the first is `held_out`."""
    documents = _table(spark, folder, "documents")
    training = documents.where(_fold(5) != 0)
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    languages = language.learn_languages(training)
    model = toxicity.learn_toxicity(training, labels, languages)
    return toxicity.score_toxicity(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    embeddings = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    classes = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return classes.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of those spans, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    patterns = [kind for kind, *_ in secret_scan.PATTERNS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(patterns))
    return found.select("doc_id", *map(count, patterns), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
