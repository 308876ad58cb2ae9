"""Secret scan that also looks inside encoded passages.

A worklist holds layers of text, beginning with the document itself.  Each
layer is searched for secrets and for encoded passages (percent escapes,
``\\u`` and ``&#`` escapes, base64, and zlib or gzip data inside base64).
A decoded passage joins the worklist as a new layer unless the same stretch of
the document has given that text before, which ends cycles.  Every layer remembers which
stretch of the document it came from, so a secret found at any depth is
reported at that stretch; secrets of the document itself keep their own span.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import string
import urllib.parse
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wakeline.llm.common import extended, table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY_WORDS = ("passw", "secret", "token", "api")

PERCENT = re.compile(r"(?:[\w.~+/=:&?-]++|%[0-9A-Fa-f]{2})++", re.A)
UNBROKEN = re.compile(r"[!-~]++")
ESCAPE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#x?[0-9A-Fa-f]++;")
UNIT = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
PACKED = re.compile(r"(?:^|(?<=[\s+/_-]))(?=H4sI|e[A-P])")
READABLE = re.compile(rb"(?:[\t\n\r -~]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}")
OPEN_END = string.ascii_letters + string.digits + "+/_-=%\r\n"
PIECE = 1 << 24
OVERLAP = 1 << 16

Span = tuple[int, int, str]


def plain_secrets(text: str) -> list[Span]:
    """Secrets written openly: (start, end, kind), ordered by start, then by kind as listed."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEY_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def unpacked(data: bytes) -> Iterator[tuple[str, int]]:
    """Text of zlib or gzip ``data`` in pieces, with the number of bytes not yet used.

    Pieces overlap, so that a secret across a cut is whole in one of them.  A
    compressed passage that is still open at a cut begins the next piece.
    """
    engine, decoder, kept = zlib.decompressobj(wbits=47), codecs.getincrementaldecoder("utf-8")("replace"), ""
    while not engine.eof:
        try:
            out = engine.decompress(data, PIECE)
        except zlib.error:
            return
        if not out:
            return
        data = engine.unconsumed_tail
        piece = kept + decoder.decode(out)
        yield piece, len(engine.unused_data)
        cut = max(0, len(piece) - OVERLAP)
        inner = PACKED.search(piece, len(piece.rstrip(OPEN_END)))
        kept = piece[min(cut, inner.start()) if inner else cut:]


def from_base64(run: str) -> Iterator[tuple[int, int, str]]:
    """Readable passages in a run of base64 characters, which may be wrapped: start, end and text.

    Base64 may follow a path or a name without a break, so each of the four ways to
    group the characters is tried.  Compressed data is looked for after every break.
    """
    places = [i for i, c in enumerate(run) if c not in " \t\r\n="] if "\n" in run else range(len(run.rstrip("=")))
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")

    def stretch(first: int, last: int) -> tuple[int, int]:
        return places[first], len(run) if last >= len(body) else places[last - 1] + 1

    ways = []
    for shift in range(4):
        part = body[shift:len(body) - ((len(body) - shift) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        ways.append(data)
        for m in READABLE.finditer(data):
            first, last = shift + m.start() * 4 // 3, shift - (-m.end() * 4 // 3)
            group = shift - (-m.start() // 3) * 4
            if group > first and body[group - 1] in "+/":
                first = group
            yield *stretch(first, last), m[0].decode("utf-8", "replace")
    for m in PACKED.finditer(run):
        first = bisect_left(places, m.start())
        data = ways[first % 4][first // 4 * 3:]
        if data[:2] == b"\x1f\x8b" or int.from_bytes(data[:2], "big") % 31 == 0:
            unused = 0
            for _, unused in unpacked(data):
                pass
            span = stretch(first, first - (-(len(data) - unused) * 4 // 3))
            yield from ((*span, piece) for piece, _ in unpacked(data))


def unescaped(word: str) -> str:
    return html.unescape(UNIT.sub(lambda m: chr(int(m[1] or m[2], 16)), word))


def layers(text: str) -> Iterator[tuple[int, int, str]]:
    """Encoded passages of ``text``: start, end and decoded text."""
    if "%" in text:
        for m in PERCENT.finditer(text):
            if "%" in m[0]:
                yield m.start(), m.end(), urllib.parse.unquote(m[0])
    if "\\u" in text or "\\x" in text or "&#" in text:
        for m in UNBROKEN.finditer(text):
            if ESCAPE.search(m[0]):
                yield m.start(), m.end(), unescaped(m[0])
    for m in BASE64.finditer(text):
        for start, end, inner in from_base64(m[0]):
            yield m.start() + start, m.start() + end, inner


def encoded_secrets(text: str) -> set[Span]:
    """Secrets of all layers below ``text``, each at the stretch of ``text`` through which it was reached."""
    found: set[Span] = set()
    seen: set[tuple[int, int, bytes]] = set()
    work = [(None, layers(text))]
    while work:
        place, inner = work[-1]
        start, end, layer = next(inner, (0, 0, None))
        if layer is None:
            work.pop()
            continue
        start, end = place or (start, end)
        passage = start, end, xxh3_128_digest(layer.encode("utf-8", "replace"))
        if passage not in seen:
            seen.add(passage)
            found.update((start, end, kind) for _, _, kind in plain_secrets(layer))
            work.append(((start, end), layers(layer)))
    return found


def hidden_secrets(text: str) -> list[Span]:
    """Secrets inside encoded passages, at the stretch of ``text`` that holds them.

    Where a stretch lies within another one, the outer one counts only if it
    still holds a secret of the kind without the inner ones.
    """
    order = sorted(encoded_secrets(text), key=lambda s: (s[0], -s[1]))
    found = []
    for i, (start, end, kind) in enumerate(order):
        rest, done, j = [], start, i + 1
        while j < len(order) and order[j][0] < end:
            a, b, inner = order[j]
            if inner == kind and b - a < end - start and a >= done:
                rest.append(text[done:a])
                done = b
            j += 1
        if not rest or any(k == kind for *_, k in encoded_secrets(" ".join([*rest, text[done:end]]))):
            found.append((start, end, kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``plain_secrets`` and ``hidden_secrets`` to ``docs``, found in ``text``.

    Both are arrays of (start, end, kind) in code points, the end exclusive; empty
    for a null or empty text.  A hidden secret that repeats a plain one's span
    and kind is left out.  Existing columns of the two names are replaced.
    """
    docs = docs.drop("plain_secrets", "hidden_secrets")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = [plain_secrets(t or "") for t in batch["text"]]
            hidden = [[s for s in hidden_secrets(t or "") if s not in own] for t, own in zip(batch["text"], plain, strict=True)]
            yield batch.assign(plain_secrets=[rows(x) for x in plain], hidden_secrets=[rows(x) for x in hidden])

    spans = "array<struct<start: long, end: long, kind: string>>"
    return docs.mapInPandas(scan, extended(docs, plain_secrets=spans, hidden_secrets=spans))


def rows(spans: list[Span]) -> list[dict]:
    return [{"start": a, "end": b, "kind": kind} for a, b, kind in spans]


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``text``, plain or hidden, replaced by ``mark``; ``n_chars`` follows if present."""

    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: redacted(t, mark), na_action="ignore")

    out = docs.withColumn("text", F.pandas_udf(redact, "string")("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def redacted(text: str, mark: str) -> str:
    out, done = [], 0
    for start, end, _ in sorted(plain_secrets(text) + hidden_secrets(text)):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def digest_text(column: str):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones, and all spans."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    order = F.transform(F.concat("plain_secrets", "hidden_secrets"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))

    def count(kind: str):
        return F.size(F.filter("plain_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("every", F.array_sort(order)).select(
        "doc_id", *map(count, KINDS),
        F.sha2(digest_text("plain_secrets"), 256).alias("base_sha256"), digest_text("every").alias("spans"))
