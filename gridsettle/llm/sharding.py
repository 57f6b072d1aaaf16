"""Splitting of documents into shards of equal bytes by a histogram sort.

Documents are ordered by a key, and the keys that cut the order into equal parts are
searched with exact byte counts: each round counts the bytes below evenly spaced
probes inside the ranges that still hold a cut, until every cut is close enough. Then
each document's shard is known, and the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.llm.common import running_total, stored

SHARDS = 8
# Distance of a cut from its ideal place, as a share of a shard.
TOLERANCE = 0.001
KEY_BITS = 63
PROBE_BITS = 9
# Rows of one shard that one task numbers.
ROWS_PER_BUCKET = 20_000


def shard_key() -> Column:
    """A number below 2^63 from text and doc_id: equal texts lie side by side, yet can be cut apart."""
    text = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 33), 32)
    return text.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFFFF)))


def find_cuts(sized: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """The first key of each shard but the first, for rows of (key, size)."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    near = tolerance * total / shards
    # For each open cut: its place in bytes, the range of keys it lies in, by the
    # range's leading bits, and the bytes before that range.
    open_cuts = [(total * i / shards, 0, 0) for i in range(1, shards)]
    cuts, known = [], 0
    while open_cuts:
        step = min(PROBE_BITS, KEY_BITS - known)
        rest = KEY_BITS - known - step
        ranges = F.shiftright("key", rest + step).isin(*{r for _, r, _ in open_cuts})
        counted = sized.where(ranges).groupBy(F.shiftright("key", rest).alias("probe")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        histogram = sorted(counted.collect())  # at most 2^PROBE_BITS rows per cut
        still_open = []
        for goal, held_by, below in open_cuts:
            for probe, size, rows in (x for x in histogram if x[0] >> step == held_by):
                if below + size >= goal:
                    before, after = goal - below, below + size - goal
                    if min(before, after) <= near or rows == 1 or not rest:
                        cuts.append((probe if before <= after else probe + 1) << rest)
                    else:
                        still_open.append((goal, probe, below))
                    break
                below += size
            else:
                cuts.append((held_by + 1) << (rest + step))
        open_cuts, known = still_open, known + step
    return sorted(cuts)


def in_shards(keyed: DataFrame, cuts: list[int]) -> DataFrame:
    """Add `shard`, from 0, to rows with a `key`."""
    reached = [F.when(F.col("key") >= min(cut, (1 << KEY_BITS) - 1), 1).otherwise(0) for cut in cuts]
    return keyed.withColumn("shard", sum(reached, F.lit(0)))


def shard_index(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row of `documents` (doc_id, text) in a shard.

    One row per row: doc_id, size (UTF-8 bytes and 1 for the document's end),
    text_crc32, shard from 0, and slot, its place in the shard, without gaps from 0. A
    null text has no bytes. Repeated rows are placed one by one; other columns are
    ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_key().alias("key"),
    )
    keyed = stored(keyed, "keyed-documents")
    buckets = max(1, keyed.count() // (shards * ROWS_PER_BUCKET))
    placed = in_shards(keyed, find_cuts(keyed, shards))
    placed = placed.withColumns({"bucket": F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(buckets)), "one": F.lit(1)})
    numbered = running_total(placed, ["shard"], "bucket", ["key", "doc_id", "size"], "one", "place")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, files: int = 1) -> None:
    """Write all columns of `documents` below `path`, a folder `shard_number=N` per shard with up to `files` files each."""
    sized = documents.select(shard_key().alias("key"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    cuts = find_cuts(stored(sized, "keyed-documents"), shards)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(files))
    placed = in_shards(documents.select(F.struct("*").alias("document"), shard_key().alias("key"), part.alias("part")), cuts)
    exchanged = placed.repartition(shards * files, "shard", "part").withColumnRenamed("shard", "shard_number")
    exchanged.select("document.*", "shard_number").write.partitionBy("shard_number").parquet(path)
