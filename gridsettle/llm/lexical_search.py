"""Ranked lexical search over impact vectors in order of their length.

A document's impact vector holds, for each term that a query names, what the term adds
to the document's score. Vectors are searched in buckets from the longest down. By the
Cauchy-Schwarz inequality a vector can't score more than its length times the query's,
so short vectors fall away once good documents are known. Inside a bucket, the query's
heaviest terms give a sharper bound of each document, and only those that pass it are
scored in full, in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.llm.arrow_words import byte_kinds, split_words, text_blocks
from gridsettle.llm.common import stored

BEST = 50
# Characters of query texts that are searched for at a time.
BLOCK_CHARACTERS = 4 << 20
# Shares of the vectors that lie above the cuts between buckets, which are searched in turn.
LONGEST = (0.02, 0.2)

KINDS = byte_kinds(gaps=bytes(b for b in range(128) if not chr(b).isalnum()))

# Terms are numbers of the query vocabulary.
INDEX = "doc_id long, n long, term array<int>, tf array<int>"
HITS = "query int, doc_id long, score long"

Batches = Iterator[pa.RecordBatch]


def index_terms(vocabulary) -> Callable[[Batches], Batches]:
    """The number of terms of each text, and how often each term of the vocabulary occurs in it."""

    def index(batches: Batches) -> Batches:
        terms = pa.array(vocabulary.value, pa.string())
        for batch in text_blocks(batches):
            found = split_words(batch.column("text"), KINDS)
            number = pc.index_in(found.words, value_set=terms)
            known = np.asarray(number.is_valid())
            keys = found.text[known] * len(terms) + np.asarray(number.drop_null())
            keys, tf = np.unique(keys, return_counts=True)
            ends = np.cumsum(np.bincount(keys // len(terms), minlength=len(batch)))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (keys % len(terms), tf)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.counts, pa.int64()), *lists], ["doc_id", "n", "term", "tf"])

    return index


class Impacts:
    """What each term adds to a document's score; all arithmetic is in 64-bit integers."""

    def __init__(self, documents: int, terms: int, holding: np.ndarray):
        self.documents, self.terms = documents, terms
        self.weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and impact of every entry of an index batch."""
        row = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(batch.column("term"))))
        term, tf = (np.asarray(batch.column(c).flatten()).astype(np.int64) for c in ("term", "tf"))
        relative = 50 + 50 * np.asarray(batch.column("n")) * self.documents // self.terms
        return row, term, self.weights[term] * (10**9 * tf // (1000 * tf + 20 * relative[row]))


def measure(impacts) -> Callable[[Batches], Batches]:
    """Add the length of each document's impact vector."""

    def add(batches: Batches) -> Batches:
        for batch in batches:
            row, _, impact = impacts.value.of(batch)
            squares = np.bincount(row, impact.astype(float) ** 2, len(batch))
            yield batch.append_column("length", pa.array(np.sqrt(squares)))

    return add


def search(impacts, queries, least: np.ndarray, k: int) -> Callable[[Batches], Batches]:
    """The `k` best documents of a task for each query, if they reach the query's `least` score."""

    def run(batches: Batches) -> Batches:
        bars = least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bars]
        for batch in batches:
            length, ids = np.asarray(batch.column("length")), np.asarray(batch.column("doc_id"))
            longest = length.max(initial=0) * (1 + 1e-9)
            row, term, impact = impacts.value.of(batch)
            order = np.argsort(term, kind="stable")
            row, impact = row[order], impact[order]
            first = np.searchsorted(term[order], np.arange(len(impacts.value.weights) + 1))

            def entries(terms: np.ndarray) -> np.ndarray:
                return np.concatenate([np.arange(first[t], first[t + 1]) for t in terms] or [np.zeros(0, int)])

            for q, terms in enumerate(queries.value):
                if len(terms) ** 0.5 * longest < bars[q]:
                    continue
                heavy = len(terms) // 2
                own = entries(terms[:heavy])
                known = np.bincount(row[own], impact[own], len(batch))
                rest = length**2 - np.bincount(row[own], impact[own].astype(float) ** 2, len(batch))
                bound = known + np.sqrt((len(terms) - heavy) * np.maximum(rest, 0))
                passed = bound * (1 + 1e-6) >= bars[q]
                every = entries(terms)
                every = every[passed[row[every]]]
                score = np.zeros(len(batch), np.int64)
                np.add.at(score, row[every], impact[every])
                hit = np.flatnonzero(score >= max(bars[q], 1))
                found, scores = np.concatenate([best[q][0], ids[hit]]), np.concatenate([best[q][1], score[hit]])
                top = np.lexsort([found, -scores])[:k]
                best[q] = found[top], scores[top]
                if len(top) == k:
                    bars[q] = max(bars[q], scores[top[-1]])
        number = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [pa.array(number, pa.int32()), *(pa.array(np.concatenate([b[i] for b in best] or [[]]), pa.int64()) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return run


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(documents: DataFrame, texts: pa.Table, k: int) -> DataFrame | None:
    """Search for a bounded block of query texts (item_id, text)."""
    spark = documents.sparkSession
    words = split_words(texts.column("text").combine_chunks(), KINDS)
    coded = words.words.dictionary_encode()
    if not len(coded.dictionary):
        return None
    share = lambda value: spark.sparkContext.broadcast(value)  # as large as the block at most
    index = stored(documents.mapInArrow(index_terms(share(coded.dictionary.to_pylist())), INDEX), "term-index")
    n_documents, n_terms = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_documents:
        return None
    holding = np.zeros(len(coded.dictionary), np.int64)
    counts = index.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
    holding[np.asarray(counts.column("term"))] = np.asarray(counts.column("count"))
    impacts = Impacts(n_documents, n_terms, holding)
    shared = share(impacts)
    own = [np.unique(np.asarray(coded.indices)[words.text == q]) for q in range(len(texts))]
    queries = share([terms[np.argsort(-impacts.weights[terms], kind="stable")] for terms in own])

    measured = index.where("doc_id IS NOT NULL AND size(term) > 0").mapInArrow(measure(shared), f"{INDEX}, length double")
    vectors = stored(measured.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "impact-vectors")
    cuts = vectors.approxQuantile("length", [1 - share for share in LONGEST], 0.001) or [0.0]
    edges = [float("inf"), *cuts, -1.0]
    least, hits = np.zeros(len(texts), np.int64), []
    for high, low in zip(edges, edges[1:], strict=False):
        bucket = vectors.where((F.col("length") > low) & (F.col("length") <= high))
        hits.append(stored(bucket.mapInArrow(search(shared, queries, least, k), HITS), "hits"))
        ranked = _ranked(reduce(DataFrame.unionByName, hits), k)
        for row in ranked.where(F.col("rank") == k).select("query", "score").collect():  # a row per query
            least[row["query"]] = row["score"]
    names = spark.createDataFrame(pa.table({"item_id": texts.column("item_id"), "query": pa.array(range(len(texts)), pa.int32())}))
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The `k` best of `documents` (doc_id, text) for each of `queries` (item_id, text).

    Terms are runs of letters and digits, with A-Z lower-cased. A term that few documents
    hold weighs more, and repeats in a document add less and less, the sooner the
    shorter it is. Returns item_id, rank from 1, doc_id and score, the sum over the query's
    terms; equal scores by ascending doc_id. Documents that share no term with a query are
    not returned for it.

    Queries are searched in blocks of bounded size, each against all documents. Null and
    empty texts have no terms, so such queries find nothing. Repeated rows are ranked one by
    one, on both sides. Documents without a doc_id count in the statistics but can't be
    found. Other columns are ignored; empty tables give no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    asked = queries.select("item_id", "text").where(F.length("text") > 0)
    blocks = ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARACTERS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    found = [_search_block(texts, asked.where(block == i).toArrow(), k) for i in range(blocks)]
    found = [f for f in found if f is not None]
    empty = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else empty
