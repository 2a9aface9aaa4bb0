"""Find secrets in texts, also inside URL, Unicode, base64 and compressed layers.

A worklist holds the layers still to be scanned. Every encoded stretch of a
layer is decoded into a new layer until nothing decodes any more; a layer that
was seen before is not scanned again, so cycles end. Each decoded character
remembers its range in the original text. What is not text within a stretch
stands as U+FFFD, so that one bad byte does not hide the rest.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.llm.spans import Span, digest, listed, replaced_text
from docledger.llm.text_arrays import pieces

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNIT = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|\\u\{0*([0-9A-Fa-f]{1,5}|10[0-9A-Fa-f]{4})\}")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\u\{0*(?:[0-9A-Fa-f]{1,5}|10[0-9A-Fa-f]{4})\})+")
# The shortest secret has 16 characters, which take 22 in base64.
SHORTEST = 22
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+={0,2}")
_JOINT = re.compile(r"[/_-]")
_CONTROL = re.compile(rb"[\x00-\x08\x0E-\x1F]")
_BROKEN = re.compile("[\ud800-\udfff]")
# Unpacked streams beyond this size are scanned in parts, which overlap by more than a secret's length.
PART, OVERLAP = 4_000_000, 100_000

Layer = tuple[str, np.ndarray, np.ndarray]


def secret_spans(text: str) -> list[Span]:
    """Assigned passwords and keys, access key ids and long hexadecimal runs, as they stand in the text."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _inflated(data: bytes, bits: int) -> tuple[str, int] | bool:
    """What a compressed stream unpacks to and its length; else whether it could go on after ``data``.

    Of a large stream only the stretches that hold secrets are kept, a line for each.
    Streams without a header have no checksum either, so they must hold text only.
    """
    unpack, rest, held, found = zlib.decompressobj(bits), data, b"", {}
    try:
        while not unpack.eof:
            new = unpack.decompress(rest, PART)
            rest, held = unpack.unconsumed_tail, held + new
            if bits < 0 and _text_length(held) < len(held) - 3:
                return False
            if len(held) > PART:
                found |= _with_secrets(held)
                held = held[-OVERLAP:]
            if unpack.eof and unpack.unused_data[:2] == b"\x1f\x8b":  # gzip files may follow one another
                unpack, rest = zlib.decompressobj(bits), unpack.unused_data
            elif not unpack.eof and not rest and not new:
                return True
    except zlib.error:
        return False
    text = "\n".join({**found, **_with_secrets(held)}) if found or len(held) == OVERLAP else held.decode(errors="replace")
    return text, len(data) - len(unpack.unused_data)


def _with_secrets(data: bytes) -> dict[str, None]:
    text = data.decode(errors="replace")
    return dict.fromkeys(text[a:b] for _, a, b in sorted(all_spans(text), key=lambda s: s[1:]))


def _wide_text(data: bytes) -> str | None:
    """Text in two bytes a character, as some shells take their commands."""
    data = data[: len(data) // 2 * 2]
    for zeros, code in ((1, "utf-16-le"), (0, "utf-16-be")):
        if data and 10 * data[zeros::2].count(0) >= 9 * (len(data) // 2) and 10 * data[1 - zeros :: 2].count(0) < len(data) // 2:
            return data.decode(code, "replace")
    return None


def _text_length(data: bytes) -> int:
    """How many bytes from the start on are text."""
    control = _CONTROL.search(data)
    data = data[: control.start()] if control else data
    try:
        data.decode()
    except UnicodeDecodeError as error:
        return error.start
    return len(data)


def _base64_text(body: str, start: int, ends: list[int]) -> tuple[bytes | str, int] | None:
    """The text encoded in ``body`` from ``start`` on, and where its base64 ends; as a string if it was compressed or wide.

    Text and headerless streams end at one of ``ends``. A long run is decoded
    in growing parts, so that a wrong start costs little.
    """
    size = 1 << 10
    while True:
        part, last = body[start : start + size], start + size >= len(body)
        part = part[: len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        size *= 4
        headed = _inflated(data, 47) if data[:1] in (b"\x78", b"\x1f") else False
        if headed is True and not last:
            continue
        if isinstance(headed, tuple):
            return headed[0], min(len(body), start + (headed[1] * 4 + 2) // 3)
        if _wide_text(data[:64]):
            whole = body[start : len(body) - ((len(body) - start) % 4 == 1)]
            return _wide_text(base64.b64decode(whole + "=" * (-len(whole) % 4))) or "", len(body)
        length = _text_length(data)
        if length > len(data) - 4 and not last:
            continue
        end = len(body) if length == len(data) else ends[bisect_right(ends, start + (length * 4 + 2) // 3) - 1]
        if end - start >= SHORTEST:
            return data[: (end - start) * 3 // 4], end
        raw = _inflated(data, -15)
        if raw is True and not last:
            continue
        if isinstance(raw, tuple) and raw[0]:
            end = start + (raw[1] * 4 + 2) // 3
            if end - start >= SHORTEST and ends[bisect_left(ends, end)] == end:
                return raw[0], end
        return None


def _stitched(layer: Layer, pattern: re.Pattern[str], decode) -> Layer | None:
    """The layer with every match decoded in place.

    ``decode`` gives the stretches of a match that decode: their characters with
    ranges in the match, and the stretch's own range.
    """
    text, starts, ends = layer
    parts, lows, highs, at = [], [], [], 0
    for m in pattern.finditer(text):
        a = m.start()
        for decoded, low, high, begin, end in decode(m[0]):
            parts += [text[at : a + begin], decoded]
            lows += [starts[at : a + begin], starts[a + low]]
            highs += [ends[at : a + begin], ends[a + high - 1]]
            at = a + end
    if not parts:
        return None
    return "".join([*parts, text[at:]]), np.concatenate([*lows, starts[at:]]), np.concatenate([*highs, ends[at:]])


def _characters(data: bytes, low: np.ndarray, high: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """Bytes with ranges as characters with ranges; each byte that is not UTF-8 is a character of its own."""
    text = data.decode(errors="surrogateescape")
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
    last = np.cumsum(np.where((code >= 0xDC80) & (code <= 0xDCFF), 1, size))
    return _BROKEN.sub("\ufffd", text), low[np.append(0, last[:-1])], high[last - 1]


def _from_url(run: str):
    at = 3 * np.arange(len(run) // 3)
    yield *_characters(bytes.fromhex(run.replace("%", "")), at, at + 3), 0, len(run)


def _from_unicode(run: str):
    units, low, high = [], [], []
    for m in _UNIT.finditer(run):
        pair = chr(int(m[1] or m[2] or m[3], 16)).encode("utf-16-le", "surrogatepass")
        units.append(pair)
        low += [m.start()] * (len(pair) // 2)
        high += [m.end()] * (len(pair) // 2)
    raw = b"".join(units)
    text, kind = raw.decode("utf-16-le", "surrogatepass"), np.frombuffer(raw, "<u2") & 0xFC00
    # The second half of a pair belongs to the first.
    first = np.flatnonzero((kind != 0xDC00) | (np.append(0, kind[:-1]) != 0xD800))
    yield _BROKEN.sub("\ufffd", text), np.array(low)[first], np.array(high)[np.append(first[1:], len(kind)) - 1], 0, len(run)


def _from_base64(run: str):
    """Base64 may be wrapped over lines, and joined to other words by ``/``, ``-`` or ``_``."""
    lines = run.rstrip("=").split()
    body = "".join(lines)
    where = np.flatnonzero(~np.isin(np.frombuffer(run.encode(), np.uint8), list(b" \t\r\n")))
    breaks = np.cumsum([len(x) for x in lines]).tolist()
    joints = [m.start() for m in _JOINT.finditer(body)]
    ends = sorted({0, *breaks, *joints})
    body, at = body.replace("-", "+").replace("_", "/"), 0
    for start in sorted({0, *breaks, *(j + 1 for j in joints)}):
        if start < at or len(body) - start < SHORTEST or not (found := _base64_text(body, start, ends)):
            continue
        data, at = found
        begin, end = int(where[start]), len(run) if at == len(body) else int(where[at - 1]) + 1
        if isinstance(data, str):
            yield data, np.full(len(data), begin), np.full(len(data), end), begin, end
        else:
            yield *_characters(data, *_places(len(data), where[start:at])), begin, end


def _places(size: int, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of the base64 characters, which stand at ``where``, that hold each of ``size`` bytes."""
    at = np.arange(size)
    return where[at * 4 // 3], where[np.minimum((at * 8 + 7) // 6, len(where) - 1)] + 1


def all_spans(text: str) -> list[Span]:
    """Secrets of a text and of all its decoded layers, with their ranges in the text itself."""
    found = set(secret_spans(text))
    if not ("%" in text or "\\" in text or _BASE64.search(text)):
        return list(found)
    place = np.arange(len(text))
    work: list[Layer] = [(text, place, place + 1)]
    seen = {text}
    while work:
        layer = work.pop()
        for pattern, decode in ((_URL, _from_url), (_UNICODE, _from_unicode), (_BASE64, _from_base64)):
            new = _stitched(layer, pattern, decode)
            if new and new[0] not in seen:
                seen.add(new[0])
                work.append(new)
                found |= {(k, int(new[1][a]), int(new[2][b - 1])) for k, a, b in secret_spans(new[0])}
    return list(found)


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every row: counts by kind, a digest of those in plain sight, and all spans.

    ``spans`` lists ``kind:start:end`` and also has secrets inside encoded
    layers, at the range that encodes them. Null and empty texts have none. All
    rows stay, repeated ones included. Compressed layers of any size are scanned whole.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = [t or "" for t in piece.column("text").to_pylist()]
                base = [secret_spans(t) for t in texts]
                counts = [pa.array([sum(s[0] == kind for s in row) for row in base], pa.int64()) for kind in KINDS]
                spans = [pa.array([digest(b, KINDS) for b in base]), pa.array([listed(all_spans(t), KINDS) for t in texts])]
                yield pa.RecordBatch.from_arrays([piece.column("id"), *counts, *spans], [id, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"`{id}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_secrets(text: str | None) -> str | None:
    """The text with every secret, or the stretch that encodes it, replaced by ``<kind>``."""
    return text and replaced_text(text, all_spans(text))
