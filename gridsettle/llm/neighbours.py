"""Approximate nearest neighbours by an adaptive dimension scan of inverted lists.

Vectors are put into lists by their nearest centre. A search reads the lists near the
query, in a rotated space where every few dimensions carry a fair share of the
distance. Distances grow by blocks of columns, and a vector is abandoned as soon as
its partial distance shows, by a hypothesis test, that it can't be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import stored

NEIGHBOURS = 10
# Vectors that the centres are fitted on, on average.
SAMPLE_VECTORS = 20_000
MOST_LISTS = 1024
# Queries whose true neighbours are looked up, and the share of these that the lists read must hold.
MEASURED_QUERIES = 100
LISTED_NEIGHBOURS = 0.97
# The least number of lists and vectors that a search reads.
LEAST_LISTS = 8
LEAST_VECTORS = 2000
# Vectors and queries that meet in one group.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
COLUMN_BLOCK = 16
# Standard deviations that a partial distance must be off to abandon a vector.
CONFIDENCE = 2.1

VECTOR = "vec_id long, embedding array<double>"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors that take part: of the most common length, finite, without nulls, and not zero."""
    own = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    own = own.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    lengths = own.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return own.where(F.size("embedding") == (lengths["length"] if lengths else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("embedding").flatten()).reshape(len(batch), -1)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of `lists` clusters of the sample, by k-means from random members."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(1)
        n = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in sample.T], 1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def nearest_of(query: np.ndarray, rotated: np.ndarray, vectors: np.ndarray, rotated_query: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the `k` nearest vectors, nearest first, ties to smaller ids.

    `rotated` holds the vectors by column. The first candidates are measured fully and
    set the bar; the others add up column blocks until they fail the test.
    """
    size = rotated.shape[0]
    first = min(len(ids), max(4 * k, 64))
    exact = np.sqrt(((vectors[:first] - query) ** 2).sum(1))
    left = np.arange(first, len(ids))
    if len(left):
        bar = np.partition(exact, k - 1)[k - 1] ** 2
        partial = np.zeros(len(left))
        for at in range(0, size, COLUMN_BLOCK):
            block = slice(at, min(at + COLUMN_BLOCK, size))
            partial += ((rotated[block][:, left] - rotated_query[block, None]) ** 2).sum(0)
            seen = block.stop
            slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
            stays = partial <= bar * seen / size * slack
            left, partial = left[stays], partial[stays]
    kept = np.concatenate([np.arange(first), left])
    distances = np.concatenate([exact, np.sqrt(((vectors[left] - query) ** 2).sum(1))])
    order = np.lexsort([ids[kept], distances])[:k]
    return ids[kept][order], distances[order]


def lists_to_read(listed: DataFrame, queries: pa.Table, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a search must read, measured on some `queries`.

    Their true neighbours are found among all vectors. The answer is the least number of
    lists that hold LISTED_NEIGHBOURS of them, so it follows the data: few for clustered
    vectors, many for vectors without structure.
    """
    asked, ids = _matrix(queries.combine_chunks().to_batches()[0]), np.asarray(queries.column("vec_id"))
    shared = listed.sparkSession.sparkContext.broadcast((asked, ids))  # MEASURED_QUERIES vectors

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, own = shared.value
        best = np.full((len(own), k), np.inf), np.zeros((len(own), k), np.int64)
        for batch in batches:
            if len(batch):
                distances = _distances(queries, _matrix(batch))
                distances[own[:, None] == np.asarray(batch.column("vec_id"))] = np.inf
                lists = np.broadcast_to(np.asarray(batch.column("list")), distances.shape)
                both = [np.concatenate([b, new], 1) for b, new in zip(best, (distances, lists), strict=True)]
                order = np.argpartition(both[0], k - 1, 1)[:, :k]
                best = tuple(np.take_along_axis(b, order, 1) for b in both)
        query = np.repeat(np.arange(len(own)), k)
        found = pa.RecordBatch.from_pydict({"query": query, "distance": best[0].ravel(), "list": best[1].ravel()})
        yield found.filter(pa.array(np.isfinite(best[0].ravel())))

    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "list"))
    found = listed.mapInArrow(nearest, "query long, distance double, list long").withColumn("rank", rank).where(F.col("rank") <= k)
    places = np.argsort(np.argsort(_distances(asked, centres), 1, kind="stable"), 1)
    needed = sorted(places[r["query"], r["list"]] + 1 for r in found.select("query", "list").collect())
    return int(needed[ceil(LISTED_NEIGHBOURS * len(needed)) - 1]) if needed else 1


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The `k` nearest vectors of `embeddings` (vec_id, embedding) for each of `queries`.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance between the
    original vectors; nearest first, ties to smaller vec_id. A vector is no neighbour
    of a query with its own vec_id. Vectors that are null, zero, of unusual length or
    hold null or non-finite values take no part, on either side. Queries need not be among
    the embeddings; of queries with equal vec_id one is searched. Fewer than `k` candidates are all returned; without
    candidates or queries there are no rows.
    """
    spark = embeddings.sparkSession
    vectors = stored(usable_vectors(embeddings), "vectors")
    n = vectors.count()
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not n:
        return nothing
    chosen = F.pmod(F.xxhash64("vec_id", F.lit("centres")), F.lit(1 << 30)) < min(1.0, SAMPLE_VECTORS / n) * (1 << 30)
    sample = vectors.where(chosen).orderBy("vec_id").toArrow().combine_chunks()
    sample = _matrix(sample.to_batches()[0]) if len(sample) else _matrix(vectors.limit(1).toArrow().to_batches()[0])
    centres = fit_centres(sample, min(MOST_LISTS, round(n**0.5 / 2) or 1))
    dimensions = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(dimensions, dimensions)))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))  # MOST_LISTS vectors at most

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = _distances(_matrix(batch), shared.value[0]).argmin(1)
                yield batch.append_column("list", pa.array(nearest, pa.int32()))

    listed = stored(vectors.mapInArrow(assign, f"{VECTOR}, list int"), "lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in listed.groupBy("list").count().collect():  # a row per list
        sizes[row["list"]] = row["count"]

    asked = usable_vectors(queries).where(F.size("embedding") == dimensions)
    asked = stored(asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    measured = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).toArrow()
    if not len(measured):
        return nothing
    least = max(LEAST_LISTS, lists_to_read(listed, measured, centres, k))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per query and list to search: the nearest lists, more where they hold few vectors."""
        for batch in batches:
            if len(batch):
                near = np.argsort(_distances(_matrix(batch), shared.value[0]), 1, kind="stable")
                before = np.cumsum(sizes[near], 1) - sizes[near]
                probed = ((np.arange(len(sizes)) < least) | (before < LEAST_VECTORS)) & (sizes[near] > 0)
                query, place = np.nonzero(probed)
                yield batch.take(pa.array(query)).append_column("list", pa.array(near[query, place], pa.int32()))

    probes = stored(asked.mapInArrow(probe, f"{VECTOR}, list int"), "probes")
    asked_of = {row["list"]: row["count"] for row in probes.groupBy("list").count().collect()}

    def blocks(rows: dict[int, int], size: int):
        """How many blocks the rows of each list are dealt to."""
        pairs = [F.lit(x) for i in range(len(sizes)) for x in (-(-int(rows.get(i, 0)) // size) or 1,)]
        return F.element_at(F.array(*pairs), F.col("list") + 1)

    of_vectors, of_queries = blocks(dict(enumerate(sizes)), BLOCK_VECTORS), blocks(asked_of, BLOCK_QUERIES)
    dealt = lambda salt, n: F.pmod(F.xxhash64("vec_id", F.lit(salt)), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    candidates = listed.withColumn("block", dealt("vectors", of_vectors)).withColumn("part", every(of_queries))
    searches = probes.withColumn("part", dealt("queries", of_queries)).withColumn("block", every(of_vectors))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if len(left) and len(right):
            q, x = (_matrix(t.select(["embedding"]).combine_chunks().to_batches()[0]) for t in (left, right))
            ids = np.asarray(right.column("vec_id"))
            rotated, rotated_queries = np.ascontiguousarray((x @ shared.value[1]).T), q @ shared.value[1]
            for i, own in enumerate(left.column("vec_id").to_pylist()):
                others = ids != own
                parts = (rotated, x, ids) if others.all() else (rotated[:, others], x[others], ids[others])
                if len(parts[2]):
                    near, distance = nearest_of(q[i], parts[0], parts[1], rotated_queries[i], parts[2], k)
                    for column, values in zip(found, ([own] * len(near), near.tolist(), distance.tolist()), strict=True):
                        column.extend(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found, (pa.int64(), pa.int64(), pa.float64())), strict=True)))

    keys = ["list", "block", "part"]
    found = searches.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
