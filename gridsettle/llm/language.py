"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long. A byte seen after
the longest known context costs the logarithm of its share there; any other byte
costs an escape and is coded in the next shorter context, without the bytes already
ruled out. The statistics are frozen after learning, so the exact cost of every
(context, byte) pair is one table entry, and a text's code length in all languages
is a sum of table rows. The language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents per language that the statistics are learned from, on average.
SAMPLE_DOCUMENTS = 600
# Contexts of two and of three bytes that are kept, the most frequent first.
CONTEXTS = {2: 2048, 3: 6144}
# Texts that cost more bits a byte in every learned language are in none of them.
MOST_BITS_PER_BYTE = 6.0
UNDETERMINED = "und"
# Stands before every text; no UTF-8 text holds this byte.
BOUNDARY = 0xFF
DEPTH = 3
# Candidates for letters: these also hold numbers such as "½", which are no letters.
LETTER = re.compile(r"[^\W\d_]")
BLOCK_BYTES = 1 << 20


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of `texts`, each behind boundary bytes, and where each text starts."""
    data = [t.encode() for t in texts]
    gap = bytes([BOUNDARY]) * DEPTH
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    starts = np.cumsum(lengths + DEPTH) - lengths
    return np.frombuffer(gap + gap.join(data), np.uint8), starts


@dataclass
class LanguageModel:
    """Frozen code lengths: symbols of bytes, steps down the context tree, and bits."""

    languages: list[str]
    symbol: np.ndarray  # 256: byte to symbol; 0 is the boundary
    steps: list[np.ndarray]  # per further context byte: (state, symbol) to state
    bits: np.ndarray  # (state, symbol, language)

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes in each language: (text, language)."""
        total = np.zeros((len(texts), len(self.languages)))
        if not texts:
            return total
        data, starts = _joined(texts)
        width = self.bits.shape[1]
        rows = self.bits.reshape(-1, len(self.languages))
        for at in range(DEPTH, len(data), BLOCK_BYTES):
            s = self.symbol[data[at - DEPTH : at + BLOCK_BYTES]]
            state = s[DEPTH - 1 : -1]
            for back, step in enumerate(self.steps, 2):
                state = step[state * width + s[DEPTH - back : -back]]
            cost = rows[state * width + s[DEPTH:]]
            first = np.searchsorted(starts, at, "right") - 1
            last = np.searchsorted(starts, at + len(cost), "left")
            cuts = np.maximum(starts[max(first, 0) : last] - at, 0)
            total[max(first, 0) : last] += _sums(cost, cuts)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float | None]]:
        """Language, its posterior probability and bits a byte of each text.

        The probability treats every language as equally likely beforehand.
        """
        names, scores, rates = [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and self.languages and any(m[0].isalpha() for m in LETTER.finditer(t))]
        lengths = self.code_lengths([texts[i] for i in rows])
        for i, bits in zip(rows, lengths, strict=True):
            best = int(bits.argmin())
            names[i] = self.languages[best]
            scores[i] = float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
            rates[i] = float(bits[best] / len(texts[i].encode()))
        return names, scores, rates


NOTHING_LEARNED = LanguageModel([], np.zeros(256, np.int32), [], np.zeros((1, 1, 0), np.float32))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of rows from each start up to the next; an empty range is 0."""
    sums = np.zeros((len(starts), values.shape[1]))
    ends = np.append(starts[1:], len(values))
    filled = ends > starts
    if filled.any():
        sums[filled] = np.add.reduceat(values, starts[filled], axis=0, dtype=np.float64)
    return sums


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, how often each byte follows each three bytes."""
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            texts.setdefault(language, []).append(text)
        for language, own in texts.items():
            data = _joined(own)[0].astype(np.uint32)
            grams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
            grams, n = np.unique(grams[data[3:] != BOUNDARY], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(grams), "gram": grams.astype(np.int64), "n": n})


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities per context: own counts, and an escape to the shorter context for the rest.

    The escape weighs as much as there are different bytes in the context.
    """
    seen = counts > 0
    kinds, n = seen.sum(-1, keepdims=True), counts.sum(-1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    left = rest.sum(-1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)
    own = counts / np.maximum(n + escape, 1)
    return np.where(n > 0, own + rest * escape / np.maximum((n + escape) * left, 1e-300), shorter)


def build_model(languages: list[str], language: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """A model from counts of four-byte strings; `language` indexes `languages`."""
    known = np.unique(gram & 255)
    symbol = np.full(256, len(known) + 1, np.int32)  # the last symbol: bytes never seen
    symbol[known] = np.arange(1, len(known) + 1)
    symbol[BOUNDARY] = 0
    width = len(known) + 2
    now, x1, x2, x3 = (symbol[gram >> shift & 255].astype(np.int64) for shift in (0, 8, 16, 24))

    def counts(state: np.ndarray, states: int) -> np.ndarray:
        flat = (language * states + state) * width + now
        return np.bincount(flat, n, len(languages) * states * width).reshape(len(languages), states, width)

    uniform = np.full((len(languages), 1, width), 1 / (width - 1))
    uniform[..., 0] = 0  # the boundary is never coded
    root = _blend(counts(np.zeros_like(now), 1), uniform)
    probabilities = _blend(counts(x1, width), np.broadcast_to(root, (len(languages), width, width)))
    state, steps = x1, []
    for back, symbols in ((2, x2), (3, x3)):
        states = probabilities.shape[1]
        step = np.repeat(np.arange(states, dtype=np.int32), width)  # no longer context: stay
        # Only states of the full length so far have longer contexts.
        full = state >= (0 if back == 2 else width)
        seen = np.bincount(state[full] * width + symbols[full], n[full], states * width)
        seen.reshape(states, width)[:, 0] *= full.any()
        kept = np.sort(np.argsort(-seen, kind="stable")[: CONTEXTS[back]])
        kept = kept[seen[kept] > 1]
        step[kept] = states + np.arange(len(kept), dtype=np.int32)
        state = step[state * width + symbols].astype(np.int64)
        steps.append(step)
        longer = _blend(counts(state, states + len(kept))[:, states:], probabilities[:, kept // width])
        probabilities = np.concatenate([probabilities, longer], 1)
    with np.errstate(divide="ignore"):
        bits = -np.log2(probabilities)
    bits[..., 0] = 0
    return LanguageModel(languages, symbol, steps, np.ascontiguousarray(bits.transpose(1, 2, 0), np.float32))


def learn_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang); rows without a text or language are left out.

    About `sample_documents` documents per language are used, chosen by a hash of
    doc_id; their bytes are counted where they lie.
    """
    n = {r["lang"]: r["n"] for r in labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not n:
        return NOTHING_LEARNED
    share = F.create_map(*[F.lit(x) for k, v in n.items() for x in (k, min(1.0, sample_documents / v))])
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    grams = (
        labelled.where(F.col("lang").isNotNull() & chosen & F.col("text").isNotNull())
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(grams.column("lang").to_pylist()))
    index = pa.compute.index_in(grams.column("lang"), pa.array(languages, pa.string()))
    columns = [np.asarray(c).astype(np.int64) for c in (index, grams.column("gram"), grams.column("n"))]
    return build_model(languages, *columns) if languages else NOTHING_LEARNED


def _predicted(documents: DataFrame, model: LanguageModel) -> Column:
    """lang_pred, score and bits_per_byte of the column `text`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by CONTEXTS

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, rates = shared.value.predict(texts.to_pylist())
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])

    return predict(F.col("text"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred, score, bits_per_byte.

    `score` is the probability of the language among those learned. A null text or one
    without a letter is `und` with score 0 and no rate, as is every text if nothing
    was learned. One row per row of `documents`; only doc_id and text are read.
    """
    found = documents.select(F.col("doc_id").cast("long"), _predicted(documents, model).alias("found"))
    return found.select("doc_id", "found.*")


def keep_languages(documents: DataFrame, model: LanguageModel, most_bits: float = MOST_BITS_PER_BYTE) -> DataFrame:
    """Keep the documents, with all columns, that are in a learned language.

    Texts that are null, hold no letter, or cost more than `most_bits` a byte even in
    the nearest language go.
    """
    return documents.where(F.coalesce(_predicted(documents, model)["bits_per_byte"] <= most_bits, F.lit(False)))
