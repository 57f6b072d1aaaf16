"""Search for secrets in texts, with structural confirmation of encoded keys and tokens.

Plain patterns find assignments, access key ids and long hexadecimal strings. On top,
long base64 and hexadecimal strings are decoded and reported only if the bytes really
are a key or token: nested DER lengths that add up, the length-prefixed fields of an
SSH key, or the JSON header of a signed web token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
# Confirmed by structure: private or public keys, and signed tokens.
KEY, SIGNED_TOKEN = "key", "jwt"
KINDS = [*(kind for kind, *_ in PATTERNS), KEY, SIGNED_TOKEN]

SPAN = "struct<kind: string, start: int, end: int>"
MASK = "[secret]"

# Any text of these has none of the patterns' matches of sufficient length.
_ASSIGNABLE = re.compile(rb"passw|secret|token|api_?key", re.I)
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
# How keys start in base64 of either alphabet (a DER sequence, an SSH length, the OpenSSH
# name), and the least length of their first line.
_KEY_START = re.compile(r"(?:M[A-I]|AAAA|b3Bl)(?=[A-Za-z0-9+/_-]{38})")
# What can stand before a key: no letter or digit, or a line break written as an escape.
_KEY_BOUNDARY = re.compile(r"(?<![A-Za-z0-9])|(?<=\\[nrt])")
# A part of a key, behind a line break that may be written as an escape, and indentation.
_KEY_PART = re.compile(r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)?([A-Za-z0-9+/_-]{1,1000})")
_PADDING = re.compile("={0,2}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# The same starts in hexadecimal digits, and a part of such a key.
_HEX_KEY_START = re.compile(r"(?<![0-9a-fA-F])(?:30|000000|6[fF]70656[eE])(?=[0-9a-fA-F]{38})")
_HEX_KEY_PART = re.compile(r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)?([0-9a-fA-F]{1,1000})")

_OPENSSH = b"openssh-key-v1\0"
# How the names of password-based encryption start: PKCS #5 and PKCS #12.
_ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
# Fields of a public SSH key, its type included, by how the type starts.
_SSH_FIELDS = {b"ssh-ed": 2, b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-xmss": 3, b"ecdsa-": 3, b"sk-ssh-": 3, b"sk-ecdsa-": 4}


def _der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that fill `data` exactly, else None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size]), at + size
        if at + length > len(data):
            return None
        fields.append((tag, data[at : at + length]))
        at += length
    return fields


def _is_der_key(data: bytes) -> bool:
    """A sequence that holds a key: numbers as in RSA, or an algorithm and key bits or octets."""
    outer = _der_fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_fields(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:2] == [0x30, 0x03] or tags[:3] == [0x02, 0x30, 0x04]:  # public key info; wrapped private key
        algorithm = _der_fields(inner[tags.index(0x30)][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags == [0x30, 0x04]:  # encrypted private key
        algorithm = _der_fields(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and algorithm[0][1].startswith(_ENCRYPTIONS)
    if tags[:2] == [0x02, 0x04]:  # elliptic curve private key
        return inner[0][1] == b"\x01" and len(inner[1][1]) >= 16
    return set(tags) == {0x02} and max(len(value) for _, value in inner) >= 32


def _is_ssh_key(data: bytes) -> bool:
    """Fields behind four-byte lengths, the first naming a key type."""
    if data.startswith(_OPENSSH):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        length, at = int.from_bytes(data[at : at + 4]), at + 4
        fields.append(data[at : at + length])
        at += length
    return at == len(data) and len(fields) > 1 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def is_key(data: bytes) -> bool:
    """Whether decoded bytes are a cryptographic key."""
    return _is_der_key(data) or _is_ssh_key(data)


def _fields_end(data: bytes, at: int, fields: int) -> int:
    """Where so many fields behind four-byte lengths end, or how far to read to learn the next length."""
    for _ in range(fields):
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4])
    return at


def _der_content(data: bytes, at: int) -> tuple[int, int]:
    """Where the content of the DER field at `at` starts and ends; (0, 0) without a valid length."""
    length, at = data[at + 1], at + 2
    size = length - 0x80
    if size < 0:
        return at, at + length
    return (at + size, at + size + int.from_bytes(data[at : at + size])) if 1 <= size <= 4 else (0, 0)


def key_size(data: bytes) -> int:
    """Bytes of the key that `data` starts with, by its own lengths; 0 if it starts with none.

    A result above the length of `data` may grow once that many bytes are there.
    """
    if data[0] == 0x30:
        start, end = _der_content(data, 0)
        inner, inner_end = _der_content(data, start)
        # A key's first field is a number, or an algorithm that starts with its name.
        fits = data[start] == 0x02 or (data[start] == 0x30 and data[inner] == 0x06)
        return end if 0 < inner < inner_end <= end and fits else 0
    if data.startswith(_OPENSSH):  # cipher, derivation and its options; a count of public keys; these and the private part
        at = _fields_end(data, len(_OPENSSH), 3) + 4
        return at if at > len(data) else _fields_end(data, at, 1 + int.from_bytes(data[at - 4 : at]))
    at = _fields_end(data, 0, 1)
    fields = next((n for start, n in _SSH_FIELDS.items() if data[4:at].startswith(start)), 0)
    if fields and at > len(data):
        return at
    return 0 if b"-cert-" in data[4:at] else _fields_end(data, 0, fields)


def _key_end(text: str, start: int, run_end: int, hexadecimal: bool) -> int | None:
    """The end of the key that starts at `start`, whatever follows it; None if there is no key.

    `run_end` is where the letters that might belong to it end. A key that claims to be
    longer is given up without reading it.
    """
    part_of_key, decode, letters_of_three = (_HEX_KEY_PART, _unhexed, 6) if hexadecimal else (_KEY_PART, _decoded, 4)
    parts, letters, at, size = [], 0, start, 30
    while True:
        needed = -(-letters_of_three * size // 3)
        while letters < needed and (part := part_of_key.match(text, at)):
            parts.append(part[1])
            letters, at = letters + len(part[1]), part.end()
        data = decode("".join(parts)[:needed])
        if letters < needed:  # breaks off, which leaves a private key in the OpenSSH format recognizable
            return at if data.startswith(_OPENSSH) else None
        size = key_size(data) if data else 0
        if size <= len(data):
            break
        if size > run_end - start and not data.startswith(_OPENSSH):
            return None
    if not is_key(data[:size]):
        return None
    end = at - (letters + (-letters_of_three * size // 3))  # without letters of the last part that follow the key
    return end if hexadecimal else _PADDING.match(text, end).end()


def find_encoded_keys(text: str, hexadecimal: bool = False) -> Iterator[tuple[int, int]]:
    """Start and end of every key in base64 or hexadecimal, on one line or wrapped as in key files."""
    starts, part_of_key = (_HEX_KEY_START, _HEX_KEY_PART) if hexadecimal else (_KEY_START, _KEY_PART)
    end = run_end = 0
    for start in (m.start() for m in starts.finditer(text)):
        if start >= end and (hexadecimal or _KEY_BOUNDARY.match(text, start)):
            if start >= run_end:
                run_end = start
                while part := part_of_key.match(text, run_end):
                    run_end = part.end()
            if found := _key_end(text, start, run_end, hexadecimal):
                yield start, found
                end = found


def _unhexed(text: str) -> bytes:
    return bytes.fromhex(text[: len(text) // 2 * 2])


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet; text that is none decodes to nothing."""
    plain = re.sub(r"[\r\n=]", "", text).translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decoded(text.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text by start, then kind; ends are exclusive.

    Confirmed keys and tokens are added to what the patterns find, also where they overlap.
    """
    if not text:
        return []
    found = []
    data = text.encode()
    possible = (_ASSIGNABLE.search(data), "AKIA" in text, _LONG_HEX.search(text))
    for (kind, pattern, group, least), any_match in zip(PATTERNS, possible, strict=True):
        if any_match:
            found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    if "eyJ" in text:
        found += [(SIGNED_TOKEN, *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [(KEY, *span) for hexadecimal in (True, False) for span in find_encoded_keys(text, hexadecimal)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def mask_secrets(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, overlapping ones together, replaced by a mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Find the secrets of all `documents` (doc_id, text): doc_id, spans, masked_text.

    Spans count code points and are sorted by start. `masked_text` is null where
    nothing was found. Null and empty texts have no spans. One row per row; other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [find_secrets(t) for t in texts]
            masked = [mask_secrets(t, s) if s else None for t, s in zip(texts, spans, strict=True)]
            named = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(named, span), pa.array(masked, pa.string())], ["doc_id", "spans", "masked_text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans array<{SPAN}>, masked_text string")


def without_secrets(texts: pa.Array) -> pa.Array:
    """Texts with all secrets masked; null stays null."""
    return pa.array([mask_secrets(t, find_secrets(t)) if t else t for t in texts.to_pylist()], pa.string())


def redact_secrets(documents: DataFrame) -> DataFrame:
    """`documents` with every secret in `text` replaced by a mark; all rows and columns stay."""
    return documents.withColumn("text", F.arrow_udf(without_secrets, "string")("text"))
