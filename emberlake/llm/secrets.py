"""Secrets in texts, also inside encoded layers.

A worklist unwraps URL escapes, Unicode escapes, base64 and compressed data again and
again. Each decoded layer is scanned like the text itself. Layers seen before are not
opened twice, so the work ends, and every find is mapped to the characters of the
original text that encode it, at every place where its layer occurs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from binascii import a2b_base64
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import ship_library

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=\r?\n))"
                     r"(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+={0,2}")
_CODED = re.compile(r"[A-Za-z0-9+/_=%\\-]++(?:\r?\n[ \t]*[A-Za-z0-9+/_=%\\-]++)*+(?:\r?\n[ \t]*)?")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# No secret is shorter than twelve characters, and none has a character outside ASCII.
_STRETCH = re.compile(r"[^\0]{12}")
_ASCII = bytes(i if 32 <= i < 127 or i in b"\t\n\r" else 0 for i in range(256))
_OVERLAP = 4096
LARGEST_LAYER = 1 << 25


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    """Leftmost non-overlapping finds of each kind as (start, kind number, end)."""
    found = []
    low = text.lower()
    if any(x in low for x in _HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _readable(data: bytes) -> str | None:
    """One character for each byte, zero for those outside ASCII; None if no secret fits in."""
    text = data.translate(_ASCII).decode("ascii")
    return text if _STRETCH.search(text) else None


class _Packed:
    """Compressed data from a place in ``data``, read in blocks.

    ``end`` is where the data end, and ``whole`` tells whether all of it was read."""

    def __init__(self, data: bytes, start: int):
        self.data, self.start, self.end, self.whole = data, start, len(data), False

    def _pieces(self, largest: int):
        opened = zlib.decompressobj(47)
        for at in range(self.start, len(self.data), 1024):
            rest = self.data[at: at + 1024]
            while rest and not opened.eof:
                try:
                    out = opened.decompress(rest, largest)
                except zlib.error:
                    self.end = at
                    return
                yield out
                rest = opened.unconsumed_tail
            if opened.eof:
                self.end, self.whole = min(at + 1024, len(self.data)) - len(opened.unused_data), True
                return

    def blocks(self, largest: int):
        """Texts of about ``largest`` characters. A block ends before an encoded run that
        goes on, and the next one repeats some characters before it."""
        held, new, size, cut_off = "", [], 0, False
        for piece in self._pieces(largest):
            new.append(piece)
            size += len(piece)
            if size < largest:
                continue
            text = held + b"".join(new).translate(_ASCII).decode("ascii")
            new, size, cut = [], 0, len(text)
            for m in _CODED.finditer(text):
                if m.end() == len(text):
                    cut = m.start()
            if len(text) - cut > largest:
                cut, cut_off = len(text), True
            yield text[:cut]
            held = text[max(0, cut - _OVERLAP):]
        yield held + b"".join(new).translate(_ASCII).decode("ascii")
        self.whole &= not cut_off


def _utf8_places(text: str, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Place of every character, from the places of its UTF-8 bytes."""
    out, at = [], 0
    for c in text:
        n = len(c.encode("utf-8", "surrogatepass"))
        out.append((places[at][0], places[at + n - 1][1]))
        at += n
    return out


def _escaped(text: str, pattern: re.Pattern, decode, width: int):
    """The text with all escapes of one kind undone, and where each character came from."""
    parts, places, at = [], [], 0
    for m in pattern.finditer(text):
        decoded, own = decode(m.group(), m.start(), width)
        if decoded is None:
            continue
        parts += [text[at: m.start()], decoded]
        places += [(i, i + 1) for i in range(at, m.start())] + own
        at = m.end()
    if not parts:
        return None
    return "".join(parts) + text[at:], places + [(i, i + 1) for i in range(at, len(text))]


def _percent(run: str, start: int, width: int):
    text = None
    data = bytes.fromhex(run.replace("%", ""))
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
        return text, [(start + width * i, start + width * (i + 1)) for i in range(len(data))]
    return text, _utf8_places(text, [(start + width * i, start + width * (i + 1)) for i in range(len(data))])


def _unicode(run: str, start: int, width: int):
    units = b"".join(int(x, 16).to_bytes(2, "little") for x in run.split("\\u")[1:])
    text = units.decode("utf-16-le", "replace")
    out, at = [], 0
    for c in text:
        n = 2 if ord(c) > 0xFFFF else 1
        out.append((start + width * at, start + width * (at + n)))
        at += n
    return text, out


def _layers(text: str, largest: int, unread: list):
    """Decoded layers of a text as (layer, place, packed).

    ``place`` maps a start and end in the layer to those in the text, once the next layer
    was asked for. All of a packed layer has one place. Compressed data that were not read
    to their end are added to ``unread``."""
    for mark, pattern, decode, width in (("%", _PERCENT, _percent, 3), ("\\u", _ESCAPE, _unicode, 6)):
        if mark in text and (x := _escaped(text, pattern, decode, width)):
            yield x[0], lambda a, b, own=x[1]: (own[a][0], own[b - 1][1]), False
    for m in _BASE64.finditer(text):
        lines = list(_LINE.finditer(text, m.start(), m.end()))
        run = "".join(x.group() for x in lines).replace("-", "+").replace("_", "/")
        if len(run) < 16:
            continue
        firsts = [0]
        for x in lines[:-1]:
            firsts.append(firsts[-1] + x.end() - x.start())
        starts = [x.start() for x in lines]

        def spot(i, firsts=firsts, starts=starts):
            line = bisect_right(firsts, i) - 1
            return starts[line] + i - firsts[line]

        # A path or name before the data shifts them, so they can begin at each of four places.
        for shift in range(4):
            part = run[shift: len(run) - ((len(run) - shift) % 4 == 1)]
            data = a2b_base64(part + "=" * (-len(part) % 4))

            def place(a, b, shift=shift, spot=spot):
                return spot(shift + a * 4 // 3), spot(shift - (-b * 4 // 3) - 1) + 1

            if (decoded := _readable(data)) is not None:
                yield decoded, place, False
            at = 0
            while found := _PACKED.search(data, at):
                packed, readable = _Packed(data, found.start()), False

                def region(a, b, packed=packed, place=place, last=spot(len(run) - 1) + 1, end=m.end()):
                    start, stop = place(packed.start, packed.end)
                    return start, end if stop == last else stop

                for block in packed.blocks(largest):
                    if _STRETCH.search(block):
                        readable = True
                        yield block, region, True
                if readable and not packed.whole:
                    unread.append(packed.start)
                at = packed.end if packed.whole else found.end()


def secrets_of(text: str, largest: int = LARGEST_LAYER) -> tuple[list, list, int, bool]:
    """Plain finds, finds inside layers, layers opened, and whether compressed data broke off."""
    plain = plain_secrets(text)
    found, uses, unread = {None: set(plain)}, {}, []
    work = [(None, _layers(text, largest, unread))]
    while work:
        outer, layers = work[-1]
        if (entry := next(layers, None)) is None:
            work.pop()
            continue
        decoded, place, packed = entry
        layer = packed, hashlib.blake2b(decoded.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        uses.setdefault(layer, []).append((outer, place))
        if layer not in found:
            own = plain_secrets(decoded)
            found[layer] = {(0, kind, 1) for _, kind, _ in own} if packed else set(own)
            work.append((layer, _layers(decoded, largest, unread)))
    spans = [(layer, x) for layer, own in found.items() for x in own]
    while spans:
        layer, (a, kind, b) = spans.pop()
        for outer, place in uses.get(layer, ()):
            start, end = (0, 1) if outer and outer[0] else place(a, b)
            if (start, kind, end) not in found[outer]:
                found[outer].add((start, kind, end))
                spans.append((outer, (start, kind, end)))
    return plain, sorted(found[None] - set(plain)), len(found) - 1, bool(unread)


def redacted(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    out, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def _written(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def scan_secrets(documents: DataFrame, text_column: str = "text", mark: str = "[SECRET]",
                 largest_layer: int = LARGEST_LAYER, into: str = "secrets") -> DataFrame:
    """Add a struct column ``into`` with what the scan found in each text.

    Fields: ``n_assign``, ``n_access``, ``n_hex`` and ``plain_spans`` for finds in the text
    itself, ``spans`` with those inside encoded layers added (``kind:start:end`` in code
    points, by start, then kind), ``n_layers`` (layers long enough to hold a
    secret), ``unread_layer`` (compressed data
    broke off, or held an encoded run of more than ``largest_layer`` characters, which is read in
    pieces; what could be read was scanned) and ``redacted``, the text with
    every find replaced by ``mark`` (null when there is none).

    Layers larger than ``largest_layer`` are read in blocks of about that size.

    Defined cases: null texts count as empty; all columns of the input stay, and a column
    named like ``into`` is replaced.
    """
    ship_library(documents.sparkSession)
    schema = ("n_assign long, n_access long, n_hex long, plain_spans string, spans string, n_layers int, "
              "unread_layer boolean, redacted string")

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, inside, layers, unread = secrets_of(text, largest_layer)
            kinds = [k for _, k, _ in plain]
            every = plain + inside
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2), _written(plain), _written(every), layers, unread,
                         redacted(text, every, mark) if every else None))
        return pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")])

    found = F.pandas_udf(scan, schema)
    return documents.withColumn(into, found(F.coalesce(F.col(text_column).cast("string"), F.lit(""))))
