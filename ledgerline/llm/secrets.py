"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.text import by_bytes

# Patterns of the kinds that need no confirmation, and the least length of their last group.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]{14,})"), 18),
    "hex": (re.compile(r"(?<![0-9a-f])([0-9a-f]{16,})"), 16),
}
# Kinds in the order in which equal starts are listed.
KINDS = [*PATTERNS, "private_key", "signed_token"]

# Base64 in either alphabet, broken into lines or not, and hexadecimal digits in either case.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]{43,})(?![A-Za-z0-9_.-])")

# Tags of the nested encoding of keys (DER).
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"
# Signature bytes of each algorithm of signed tokens; those of the RSA kinds are as long as the key.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
RSA_ALGORITHMS = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}
LEAST_RSA_BYTES = 128

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def nested(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, content start and end of the DER elements that fill ``data[start:end]``, or None if they do not."""
    found = []
    while start < end:
        if end - start < 2:
            return None
        tag, size, start = data[start], data[start + 1], start + 2
        if size > 127:
            digits = size - 128
            if not 1 <= digits <= 4 or end - start < digits:
                return None
            size, start = int.from_bytes(data[start:start + digits], "big"), start + digits
        if start + size > end:
            return None
        found.append((tag, start, start + size))
        start += size
    return found


def der_key_size(data: bytes) -> int:
    """Bytes of the unencrypted private key that ``data`` begins with, 0 if it begins with none.

    Its parts must fill exactly the lengths that their headers name: a version
    and integers (RSA, DSA), a version and octets (elliptic curves), or a
    version, an algorithm and octets (any algorithm).
    """
    if len(data) < 4 or data[0] != SEQUENCE:
        return 0
    digits = max(data[1] - 128, 0)
    size = int.from_bytes(data[2:2 + digits], "big") if digits else data[1]
    end = 2 + digits + size
    if digits > 4 or end > len(data):
        return 0
    parts = nested(data, 2 + digits, end)
    if not parts or len(parts) < 2:
        return 0
    tags = [tag for tag, _, _ in parts]
    version = data[parts[0][1]:parts[0][2]]
    if tags[0] != INTEGER or version not in (b"\0", b"\1"):
        return 0
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = nested(data, *parts[1][1:])
        return end if algorithm and algorithm[0][0] == OBJECT_ID else 0
    integers = len(tags) >= 6 and set(tags) == {INTEGER}
    curve = tags[1] == OCTETS and version == b"\1" and parts[1][2] - parts[1][1] >= 16
    return end if integers or curve else 0


def openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with, 0 if it begins with none.

    After its name come the cipher, the key derivation and its options, the
    number of keys, a public key for each and the private part, all but the
    number with their lengths before them.
    """
    if not data.startswith(OPENSSH):
        return 0
    at, fields, left = len(OPENSSH), 0, 3
    while left:
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at > len(data):
            return 0
        fields, left = fields + 1, left - 1
        if fields == 3:
            keys = int.from_bytes(data[at:at + 4], "big")
            at += 4
            if not 1 <= keys <= 64:
                return 0
            left = keys + 1
    return at


def key_size(data: bytes) -> int:
    return der_key_size(data) or openssh_key_size(data)


def from_base64(text: str) -> bytes:
    """Decode either alphabet, without padding; digits left over at the end are dropped."""
    digits = text.rstrip("=").replace("-", "+").replace("_", "/")
    digits = digits[:len(digits) - (len(digits) % 4 == 1)]
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 or hexadecimal digits encode a private key, to the end that its lengths give."""
    for match in BASE64.finditer(text):
        digits = re.sub(r"[\r\n]", "", match[0])
        size = key_size(from_base64(digits))
        if size:
            left = -(-size * 4 // 3)
            place = match.start()
            for line in re.finditer(r"[^\r\n]+", match[0]):
                place = match.start() + line.start() + min(left, len(line[0]))
                left -= len(line[0])
                if left <= 0:
                    break
            while place < match.end() and text[place] == "=":
                place += 1
            yield match.start(), place
    for match in HEX.finditer(text):
        size = key_size(binascii.unhexlify(match[0]))
        if size:
            yield match.start(), match.start() + 2 * size


def is_signed(header: str, payload: str, signature: str) -> bool:
    """Whether the parts are a JSON header with an algorithm, a JSON object and a signature of its length."""
    try:
        algorithm = str(json.loads(from_base64(header))["alg"])
        content = json.loads(from_base64(payload))
    except (ValueError, TypeError, KeyError, RecursionError):
        return False
    size = len(from_base64(signature))
    fits = size >= LEAST_RSA_BYTES if algorithm in RSA_ALGORITHMS else size == SIGNATURE_BYTES.get(algorithm)
    return isinstance(content, dict) and fits


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end, in characters, by start and then kind."""
    found = [(kind, *match.span()) for kind, (pattern, least) in PATTERNS.items()
             for match in pattern.finditer(text) if match.end(1) - match.start(1) >= least]
    found += [("private_key", *span) for span in private_keys(text)]
    found += [("signed_token", *match.span()) for match in SIGNED.finditer(text) if is_signed(*match.groups())]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: the id and ``spans``, a list of ``kind``,
    ``start`` and ``end`` (characters, end exclusive) by start, then by the order of
    ``KINDS``. Assigned passwords and tokens, access keys and long hexadecimal
    numbers are found by their patterns. Encoded private keys and signed tokens
    are reported only if they decode and their nested parts fit; public keys,
    certificates and encrypted keys are none. A null or empty text has no
    spans. Repeated rows stay repeated and other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(find, f"id {id_type}, spans {SPANS_TYPE}").withColumnRenamed("id", id_col)
