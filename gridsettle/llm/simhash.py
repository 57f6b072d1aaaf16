"""Near-duplicate detection by SimHash fingerprints and covering bit masks.

A fingerprint holds, bit by bit, the majority over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Seven masks are
built so that any two fingerprints within two bits agree entirely under one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import ROW_KEY, decided, row_key, stored
from gridsettle.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


# Bit i stands for one of the seven non-zero vectors of three bits. Mask v keeps the
# bits whose vector has an odd product with v. Two differing bits give two linear
# conditions on v, which leave a non-zero solution: the mask that ignores both bits.
MASKS = [
    _signed(sum(1 << i for i in range(BITS) if (v & (i % 7 + 1)).bit_count() % 2)) for v in range(1, 8)
]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Letters A-Z count as lower case. A text of fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))
    spans = zip(ends, ends[shingle_words:], strict=False) if len(words) > shingle_words else [(-1, len(data))]
    hashes = np.array([xxh64_intdigest(data[start + 1 : end], HASH_SEED) for start, end in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row of `documents` (doc_id, text), and its key."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), row_key(documents).alias("row_key"), "text").mapInArrow(
        compute, f"doc_id long, row_key {ROW_KEY}, fingerprint long"
    )


def _links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits of each other.

    Fingerprints that share a masked value with another one are candidates. Each
    candidate then names every value within one bit of itself. Whoever names the same
    value is within two bits, and two within two bits name a common value, so linking
    each to the smallest of them is exact. At most 65 fingerprints can name a value,
    however many lie in a bucket of the masks.
    """
    masked = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("masked")) for t, m in enumerate(MASKS)])
    tables = distinct.select("fingerprint", F.explode(masked).alias("bucket")).select("fingerprint", "bucket.*")
    shared = tables.groupBy("table", "masked").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    candidates = stored(tables.join(shared.select("table", "masked"), ["table", "masked"], "left_semi").select("fingerprint").distinct(), "candidates")
    near = F.array("fingerprint", *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(BITS)])
    named = candidates.select("fingerprint", F.explode(near).alias("value"))
    low = F.min("fingerprint").over(Window.partitionBy("value"))
    return named.select(F.col("fingerprint").alias("a"), low.alias("b")).where("a > b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group `documents` (doc_id, text) whose fingerprints are linked by steps of two bits or fewer.

    One row per row of `documents`: doc_id, row_key (of all columns), fingerprint,
    component_id, the smallest doc_id of its group, and root, a fingerprint that tells
    groups apart also where documents share a doc_id. Null and empty texts share
    fingerprint 0 and so form one group. A null doc_id is never the smallest unless the
    group has no other. Other columns are ignored.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(_links(distinct))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(grouped.join(groups, "root").select("fingerprint", "component_id", "root"), "classes")
    return rows.join(classes, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id", "root")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, with all its columns.

    Of repeated rows one stays.
    """
    classes = near_duplicates(documents, shingle_words)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("best")
    kept = classes.groupBy("root").agg(best)
    return decided(documents, kept.select("best.row_key")).select("document.*")
