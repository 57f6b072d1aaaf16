"""A convolutional text classifier for toxicity, trained with numpy.

Words are hashed to embeddings, each the sum of one for the whole word and one for its
beginning, which inflected and compound words share. Filters of one, two and three words
slide over the text, and the strongest answer of each filter feeds one logistic unit.
Thresholds are set per language, as found in the text itself, and folded into the
score, so that 0.5 separates the classes in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.llm.language import LanguageModel

# Labelled documents of each class that the classifier is fitted on, on average.
SAMPLE_DOCUMENTS = 2500
VOCABULARY_BITS = 16
EMBEDDING = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
# Bytes of a word that count as its beginning.
BEGINNING = 5
EPOCHS = 6
BATCH = 32
RATE = 0.02
# Share of the sample held back to set thresholds.
CALIBRATION_SHARE = 0.25
# Toxic documents that a language needs there for a threshold of its own.
LEAST_CALIBRATION = 15
BLOCK_BYTES = 1 << 20

_PAD = 1 << VOCABULARY_BITS
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    """A random code per letter byte, the same for both cases; 0 for bytes that separate words."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    codes[:65] = codes[91:97] = codes[123:128] = codes[255] = 0
    return codes


_CODES = _byte_codes()


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary indexes of all words of `texts` and of their beginnings, and each text's number of words.

    A word is a run of letters; bytes beyond ASCII count as letters. All words are
    hashed at once: a running sum of codes times powers gives each word's polynomial.
    """
    data = np.frombuffer(b"\xff".join([b"", *(t.encode() for t in texts), b""]), np.uint8)
    codes = _CODES[data]
    letter = codes != 0
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(data), _PRIME, np.uint64))
        sums = np.cumsum(codes * powers)
        back = np.cumprod(np.full(len(data), _INVERSE, np.uint64))
        cuts = np.column_stack([ends, np.minimum(ends, starts + BEGINNING)])
        hashes = (sums[cuts - 1] - sums[starts - 1, None]) * back[starts, None]
        hashes = (hashes + np.array([0, 1], np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    texts_end = np.flatnonzero(data == 255)[1:]
    counts = np.diff(np.searchsorted(starts, texts_end), prepend=0)
    return (hashes >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int32), counts


def _spaced(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one row, each followed by padding, with the first and last+1 place where filters start."""
    gap = max(WIDTHS)
    lengths = counts + gap
    begin = np.cumsum(lengths) - lengths
    row = np.full((lengths.sum(), 2), _PAD, np.int32)
    row[np.arange(len(words)) + np.repeat(gap * np.arange(len(counts)), counts)] = words
    return row, begin, begin + np.maximum(counts, 1)


@dataclass
class ToxicityModel:
    """Embeddings, filters by width and offset, and the logistic unit; thresholds by language."""

    embedding: np.ndarray  # (word and padding, dimension)
    filters: list[np.ndarray]  # per width: (offset, dimension, filter)
    weight: np.ndarray
    bias: float
    thresholds: dict[str, float]
    languages: LanguageModel

    def prepare(self) -> None:
        """Multiply out embeddings and filters, so that scoring only looks up and adds."""
        self.answers = [[(self.embedding @ f).astype(np.float32) for f in width] for width in self.filters]

    def logits_of_words(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log odds of toxicity before thresholds, from the hashed words of all texts and each text's number of words."""
        row, begin, end = _spaced(words, counts)
        spans = np.column_stack([begin, end]).ravel()
        pooled = []
        for taps in self.answers:
            answer = taps[0][row[:, 0]] + taps[0][row[:, 1]]
            for offset, tap in enumerate(taps[1:], 1):
                answer[:-offset] += tap[row[offset:, 0]]
                answer[:-offset] += tap[row[offset:, 1]]
            pooled.append(np.maximum.reduceat(answer, spans, axis=0)[::2])
        return np.maximum(np.concatenate(pooled, 1), 0) @ self.weight + self.bias

    def logits(self, texts: list[str]) -> np.ndarray:
        """Log odds of toxicity before thresholds."""
        out = np.zeros(len(texts))
        first, size = 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size >= BLOCK_BYTES or last == len(texts):
                out[first:last] = self.logits_of_words(*hashed_words(texts[first:last]))
                first, size = last, 0
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities of toxicity, shifted by the threshold of each text's own language."""
        texts = [t or "" for t in texts]
        found, _, _ = self.languages.predict(texts)
        shift = np.array([self.thresholds.get(name, self.thresholds[""]) for name in found])
        return 1 / (1 + np.exp(np.clip(shift - self.logits(texts), -500, 500)))


def fit(documents: list[np.ndarray], names: list[str], toxic: np.ndarray, languages: LanguageModel, seed: int = 11) -> ToxicityModel:
    """Train on the hashed words of labelled texts and set thresholds by language on a part held back.

    Without a toxic example nothing can be learned, and every text scores near 0.
    """
    rng = np.random.default_rng(seed)
    shape = (_PAD + 1, EMBEDDING)
    parameters = [rng.normal(0, 0.1, shape)]
    parameters += [rng.normal(0, 0.5 / np.sqrt(w), (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    parameters += [rng.normal(0, 0.3, FILTERS * len(WIDTHS)), np.zeros(1)]
    parameters[0][_PAD] = 0
    mean = [np.zeros_like(p) for p in parameters]
    square = [np.zeros_like(p) for p in parameters]
    held_back = rng.random(len(documents)) < CALIBRATION_SHARE
    training = np.flatnonzero(~held_back)
    balance = np.where(toxic > 0, 0.5 / max(toxic[training].mean(), 1e-3), 0.5 / max(1 - toxic[training].mean(), 1e-3)) if len(training) else toxic
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(training)
        for at in range(0, len(training), BATCH):
            batch = training[at : at + BATCH]
            embedding, *filters, weight, bias = parameters
            row, begin, end = _spaced(np.concatenate([documents[i] for i in batch]), np.array([len(documents[i]) for i in batch]))
            vectors = embedding[row].sum(1)
            best, pooled = [], []
            for f in filters:
                answer = vectors @ f[0]
                for offset in range(1, len(f)):
                    answer[:-offset] += vectors[offset:] @ f[offset]
                best.append(np.array([a + answer[a:b].argmax(0) for a, b in zip(begin, end, strict=True)]))
                pooled.append(np.take_along_axis(answer, best[-1], 0))
            features = np.maximum(np.concatenate(pooled, 1), 0)
            error = 1 / (1 + np.exp(-np.clip(features @ weight + bias, -30, 30))) - toxic[batch]
            error *= balance[batch] / len(batch)
            gradients = [np.zeros(shape)]
            back = np.split(np.outer(error, weight) * (features > 0), len(filters), 1)
            for f, places, g in zip(filters, best, back, strict=True):
                own = np.zeros_like(f)
                for offset in range(len(f)):
                    seen = row[places + offset]  # (document, filter, word or beginning)
                    own[offset] = np.einsum("dfe,df->ef", vectors[places + offset], g)
                    np.add.at(gradients[0], seen, (g[..., None] * f[offset].T)[:, :, None])
                gradients.append(own)
            gradients[0][_PAD] = 0
            gradients += [features.T @ error, error.sum(keepdims=True)]
            step += 1
            for p, g, m, s in zip(parameters, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    embedding, *filters, weight, bias = parameters
    model = ToxicityModel(embedding, filters, weight, float(bias[0]), {"": 0.0}, languages)
    if not toxic.any():
        model.weight, model.bias = np.zeros_like(weight), -30.0
    model.prepare()
    if toxic.any() and held_back.any():
        held = [d for d, h in zip(documents, held_back, strict=True) if h]
        _calibrate(model, held, np.array(names)[held_back], toxic[held_back])
    return model


def _calibrate(model: ToxicityModel, documents: list[np.ndarray], names: np.ndarray, toxic: np.ndarray) -> None:
    """Set the threshold of each language, and of all together, where precision and recall are best."""
    logits = np.concatenate([model.logits_of_words(d, np.array([len(d)])) for d in documents])
    for name in ["", *sorted(set(names))]:
        own = (names == name) | (name == "")
        if name and toxic[own].sum() < LEAST_CALIBRATION or not own.any():
            continue
        order = np.argsort(logits[own], kind="stable")
        x, y = logits[own][order], toxic[own][order]
        # The harmonic mean of precision and recall, if everything from each place on counts as toxic.
        caught = y.sum() - np.concatenate([[0], np.cumsum(y)])
        quality = 2 * caught / np.maximum(y.sum() + len(y) - np.arange(len(y) + 1), 1)
        places = np.flatnonzero(quality >= quality.max() - 1e-12)
        edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
        model.thresholds[name] = float(edges[places[len(places) // 2]])


def learn_toxicity(documents: DataFrame, labels: DataFrame, languages: LanguageModel, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit the classifier on `documents` (doc_id, text) with `labels` (doc_id, toxic); others are left out.

    About `sample_documents` labels of each class are used, chosen by a hash of doc_id.
    So few ids are broadcast, and their texts are hashed to words where they are read.
    Without toxic labels, every text scores near 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample_documents / n.get(1, 1))).otherwise(min(1.0, sample_documents / n.get(0, 1)))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < share * (1 << 30))
    shared = documents.sparkSession.sparkContext.broadcast(languages)  # of fixed size

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if texts:
                words = [hashed_words([t])[0].astype("<u2").tobytes() for t in texts]
                columns = [batch.column("doc_id"), batch.column("toxic"), pa.array(list(shared.value.predict(texts)[0]), pa.string()), pa.array(words, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "name", "words"])

    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.select(F.col("doc_id").cast("long"), "toxic", "text").mapInArrow(hash_texts, "doc_id long, toxic int, name string, words binary").toArrow()
    # Any order of arrival gives the same model.
    rows = sorted(zip(*(sample.column(c).to_pylist() for c in ("doc_id", "words", "toxic", "name")), strict=True))
    hashed = [np.frombuffer(words, "<u2").reshape(-1, 2).astype(np.int32) for _, words, _, _ in rows]
    return fit(hashed, [r[3] for r in rows], np.array([r[2] for r in rows], float), languages)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of `documents` (doc_id, text): doc_id, score, predicted.

    `score` is 0 to 1, and `predicted` is 1 from 0.5 on. Null and empty texts are scored
    as texts without words. One row per row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
