"""Phrase mining, lexical search and additive fingerprints on made-up rows, held against plain Python."""

import random
import re
from collections import Counter
from math import floor, log

import pytest
from pyspark.sql import functions as F

from gridsettle.llm import arrow_words, collocations, lexical_search, multiset_hash

DOCUMENTS = "doc_id long, text string, lang string, score string"


def prose(seed: int, n: int) -> str:
    """Made-up prose of few words, so that phrases repeat."""
    rng = random.Random(seed)
    return "".join(rng.choice(["the", "The", "of", "a", "Ärger", "été", "one2", "x y", "sun", "set"]) + rng.choice([" "] * 6 + ["  ", "\t", ". ", "\n", ";", "\r"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, empty and long texts, repeated rows and ids, and a column named like a result."""
    texts = [None, "", " \n.", "sun", "the\x00of", prose(1, 4000), *[prose(i, 40) for i in range(60)], "the sun set " * 40]
    rows = [(i, t, None if i % 9 == 0 else ("en", "de")[i % 2], "?") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, "sun set", "en", "?"), (20, "set of sun", "en", "?")], DOCUMENTS).cache()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    counts, n = Counter(), Counter()
    for r in rows:
        lang = r.lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(r.text)):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            n[lang] += len(words)
            counts.update((lang, *words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {q for p, a in candidates.items() if len(p) == 4 for q in (p[:3], (p[0], *p[2:])) if 100 * a >= 50 * counts[q]}
    found = []
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in inside:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks = Counter()
    best = []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            best.append((lang, ranks[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return best


@pytest.mark.parametrize("top", [5, 1000])
def test_collocations_equal_plain_counts(documents, top):
    got = [tuple(r) for r in collocations.collocations(documents, top=top).collect()]
    assert sorted(got) == sorted(plain_collocations(documents.collect(), 10, top)) and len(got) >= 10


def test_rows_cut_into_small_blocks_give_the_same_phrases(documents, monkeypatch):
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").toArrow().to_batches()
    whole = [r for b in collocations.join_adjacent(collocations.word_occurrences(iter(rows))) for r in b.column("phrase").to_pylist()]
    monkeypatch.setattr(collocations, "BLOCK_OCCURRENCES", 7)
    small = list(arrow_words.text_blocks(iter(rows), 50))
    assert sum(map(len, small)) == documents.count()
    parts = [r for b in collocations.join_adjacent(collocations.word_occurrences(iter(small))) for r in b.column("phrase").to_pylist()]
    assert parts == whole


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    counts = [("en", "a", 1, 3 * 10**12 + 1), ("en", "b", 1, 3 * 10**12), ("en", "a b", 2, 10**12 + 7)]
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words int, occurrences long"))
    (row,) = collocations.collocations(spark.range(1)).collect()
    assert row.score == 10**6 * (10**12 + 7) ** 2 // ((3 * 10**12 + 1) * 3 * 10**12)


def test_collocations_of_an_empty_table(documents):
    assert collocations.collocations(documents.limit(0)).count() == 0


def plain_search(documents, queries, k: int) -> list[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    texts = [(r.doc_id, Counter(terms(r.text))) for r in documents]
    n, total = sum(bool(c) for _, c in texts), sum(sum(c.values()) for _, c in texts)
    holding = Counter(t for _, c in texts for t in c)
    weight = {t: floor(1000 * log((2 * n + 2) / (2 * df + 1))) for t, df in holding.items()}
    found = []
    for item, text in queries:
        scores = []
        for doc_id, c in texts:
            relative = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * relative)) for t in set(terms(text)) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_search_equals_scoring_every_document(documents, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", block)
    queries = [(1, "The sun, the SUN"), (2, "ärger Ärger one2"), (3, "nowhere"), (4, None), (5, ""), (6, prose(3, 40)), (7, "été")]
    table = documents.sparkSession.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in lexical_search.search_documents(documents, table, 12).collect()]
    assert sorted(got) == sorted(plain_search(documents.collect(), queries, 12))
    assert lexical_search.search_documents(documents.limit(0), table).count() == 0
    assert lexical_search.search_documents(documents, table.limit(0)).count() == 0


def test_fingerprints_add_up_in_any_order(spark):
    first, second = "One line, of two parts.\nAnother line.", "A third; with more.\n\nOne line, of two parts."
    table = spark.createDataFrame([(first, second)], "a string, b string")
    mark = lambda text: multiset_hash.fingerprint(text)
    whole = mark(F.concat_ws("\n", "a", "b"))
    row = table.select(
        whole.alias("whole"),
        mark(F.concat_ws("\n", "b", "a")).alias("turned"),
        multiset_hash.inserted(mark(F.col("a")), mark(F.col("b"))).alias("added"),
        multiset_hash.deleted(whole, mark(F.col("b"))).alias("taken"),
        mark(F.col("a")).alias("first"),
    ).first()
    assert row.whole == row.turned == row.added and row.taken == row.first != row.whole


def test_likeness_follows_the_clauses_in_common(documents):
    spark = documents.sparkSession
    clause = lambda i: f"made up clause number {i}"
    text = lambda numbers: ". ".join(map(clause, numbers))
    pairs = [(text(range(90)), text(range(start, start + 90)), max(0, 90 - start) / 90) for start in (0, 9, 30, 60, 90)]
    pairs += [(None, "", 1.0), (None, "word", 0.0)]
    table = spark.createDataFrame(pairs, "a string, b string, common double")
    near = multiset_hash.likeness(multiset_hash.fingerprint(F.col("a")), multiset_hash.fingerprint(F.col("b")))
    rows = table.select("common", near.alias("near")).collect()
    assert all(abs(r.near - r.common) < 0.2 for r in rows) and [rows[i].near for i in (0, 5, 6)] == [1, 1, 0]
    marks = multiset_hash.fingerprint_documents(documents).select("text", "fingerprint").distinct().collect()
    assert len(marks) == documents.select("text").distinct().count()
