"""Splitting of Arrow text columns into words, whole blocks of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

# Kinds of bytes: part of a word, between words, and where a piece of text ends.
WORD, GAP, BREAK = 0, 1, 2


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of each byte value; bytes beyond ASCII always belong to words."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


def blocks(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` in slices whose `sizes` add up to about `most`; no row is split."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows in batches of about `most` bytes of their column `text`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        yield from blocks(batch, np.asarray(sizes), most)


@dataclass
class Words:
    """The words of a block of texts, in order."""

    words: pa.StringArray
    text: np.ndarray  # the row that each word is in
    place: np.ndarray  # rises by one from word to word, and by more over the end of a piece or text
    counts: np.ndarray  # words per row


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """Lower-case A-Z and split each text into its runs of word bytes; a null text has none."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)
    # One byte between texts keeps the words of neighbours apart.
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    kind = kinds[data]
    text_ends = ends + np.arange(len(texts))
    kind[text_ends[:-1]] = BREAK
    inside = np.concatenate([[False], kind == WORD, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]].tobytes()))
    text = np.searchsorted(text_ends, starts, "right")
    place = np.arange(len(starts)) + np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    return Words(words, text, place.astype(np.int64), np.bincount(text, minlength=len(texts)))
