"""Packing of tokenized documents into sequences of a fixed length.

Best fit with a bounded number of open sequences: each piece goes to the open
sequence that it fills best, and when too many are open, the fullest closes.
Free space is kept as a bit set, so a placement costs one shift and one lookup.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.llm.arrow_words import text_blocks

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
# Documents whose pieces one task packs; every task leaves some sequences part-filled.
DOCUMENTS_PER_TASK = 50_000
# Closes every document.
END_OF_DOCUMENT = (0).to_bytes(4, "little")
# How byte-level BPE splits a text before it merges bytes.
TOKEN_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Longer runs of white space overflow the stack of the pattern's engine.
LONGEST_GAP = 100_000
_LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}+" % LONGEST_GAP)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_level_encoder(tokenizer_json: str):
    """An encoder with the ids of a byte-level BPE file of the `tokenizers` library.

    With `allowed_special="all"`, the name of an added token inside a text is that token,
    as it is for `tokenizers`.
    """
    import tiktoken

    content = json.loads(tokenizer_json)
    # The file writes each byte as a character: printable ones as themselves, the
    # others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder, text: str) -> bytes:
    """The token ids of a text as little-endian 32-bit numbers.

    A long run of white space is one word but for its last character, which goes with
    what follows. So a text cut there has the same ids, and the run then ends its part.
    """
    cuts = [m.end() - 1 for m in _LONG_GAP.finditer(text) if m.end() < len(text)] if len(text) > LONGEST_GAP else []
    parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
    return b"".join(encoder.encode_to_numpy(part, allowed_special="all").astype("<u4").tobytes() for part in parts)


def _cut(length: int, size: int) -> Iterator[tuple[int, int]]:
    """Starts and lengths of the pieces of a document: whole sequences after a shorter first piece."""
    start, end = 0, length % size or min(length, size)
    while start < length:
        yield start, end - start
        start, end = end, end + size


class OpenSequences:
    """A fixed number of open sequences, found by their free space."""

    def __init__(self, size: int, most: int, ids: Iterator[int]):
        self.size, self.most, self.ids = size, most, ids
        self.gaps = 0  # bit f is set while a sequence with f free tokens is open
        self.by_gap: dict[int, list[int]] = {}
        self.n = 0

    def _take(self, gap: int) -> int:
        same = self.by_gap[gap]
        sequence = same.pop()
        if not same:
            self.gaps ^= 1 << gap
        self.n -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset there of a piece of `length` tokens."""
        fitting = self.gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(gap)
        else:
            gap, sequence = self.size, next(self.ids)
        left = gap - length
        if left:
            if self.n == self.most:
                self._take((self.gaps & -self.gaps).bit_length() - 1)
            self.by_gap.setdefault(left, []).append(sequence)
            self.gaps |= 1 << left
            self.n += 1
        return sequence, self.size - gap


def pack(
    documents: DataFrame,
    tokenizer_json: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    include_ids: bool = False,
) -> DataFrame:
    """Pack `documents` (doc_id, text) into sequences of at most `sequence_tokens` tokens.

    `tokenizer_json` is the content of a byte-level BPE file of the `tokenizers`
    library. Each document is its token ids and a closing 0. Only documents longer
    than a sequence are cut. One row per piece: doc_id, piece (from 0), start (ids of
    the document before it), length, ids_crc32, sequence_id, offset, and with
    `include_ids` the ids themselves. A null or empty text is one closing 0; repeated
    rows and ids are packed as often as they occur; other columns are ignored; an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)  # a file of fixed size

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(shared.value)
        for batch in text_blocks(batches):
            out: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = encode(encoder, text or "") + END_OF_DOCUMENT
                for piece, (start, length) in enumerate(_cut(len(ids) // 4, sequence_tokens)):
                    part = ids[4 * start : 4 * (start + length)]
                    for column, value in zip(out, (doc_id, piece, start, length, zlib.crc32(part), part), strict=True):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(v, t) for v, t in zip(out, types, strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            if include_ids:
                import numpy as np

                flat = pa.array(np.frombuffer(b"".join(out[5]), "<i4"))
                arrays[5] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *out[3]]), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(arrays[: 5 + include_ids], names[: 5 + include_ids])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(sequence_tokens, open_sequences, count(TaskContext.get().partitionId() << 40))
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            for name, i in (("sequence_id", 0), ("offset", 1)):
                batch = batch.append_column(name, pa.array([p[i] for p in placed], pa.int64()))
            yield batch

    schema = PIECES + ", ids array<int>" * include_ids
    tasks = -(-documents.count() // DOCUMENTS_PER_TASK) or 1
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(tokenize, schema)
        .repartition(tasks)
        # A fixed random order: best fit needs large and small pieces mixed, and a
        # task that is run again must place them alike.
        .sortWithinPartitions(F.xxhash64("doc_id", "piece", "ids_crc32"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(place, schema + ", sequence_id long, offset long")
    )
