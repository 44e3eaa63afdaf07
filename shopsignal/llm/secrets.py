"""Secrets in texts, also inside nested encodings.

A worklist starts with the text itself.  Every layer is scanned; URL escapes,
Unicode escapes and base64 or compressed parts in it give further layers until
nothing new appears.  Each layer keeps, per character, the span of the original
text it came from, so that every finding is reported where it really is.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tokens import read_table

KINDS = ("assign", "access", "hex")
_NAMES = r"password|passwd|secret|token|api_?key"
# Pattern and least length of what counts: the assigned value, or the whole match.
ASSIGN = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 6, 20

URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
PLAIN = rf"(?i:{_NAMES})|AKIA|[0-9a-f]{{24}}"
CODED = r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}"
HINT = re.compile(f"{PLAIN}|{CODED}")
LINES = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
PACKED = re.compile(r"H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")  # how gzip and zlib streams begin in base64
PIECE_BYTES = 8 << 20  # compressed parts are unpacked and scanned in pieces of this size, so that they can't exhaust memory
OVERLAP = 1 << 16  # characters that a piece shares with the one before, at least

Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """Secrets written plainly in ``text``, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unpacked_texts(data: bytes) -> Iterator[str]:
    """All text of a gzip or zlib stream in overlapping pieces, up to where it is damaged or not text.

    An encoded part that a piece would cut is left to the next one, unless it fills the piece.
    """
    unpacker, decoder, kept = zlib.decompressobj(47), codecs.getincrementaldecoder("utf-8")(), ""
    more = True
    while more:
        try:
            unpacked = unpacker.decompress(data, PIECE_BYTES)
            text = kept + decoder.decode(unpacked)
        except (zlib.error, UnicodeDecodeError):
            return
        if len(text) > len(kept):
            yield text
        data = unpacker.unconsumed_tail
        if unpacker.eof:
            data, unpacker = unpacker.unused_data, zlib.decompressobj(47)
        more = bool(data) or len(unpacked) == PIECE_BYTES  # a full piece may leave output behind without input
        start = 1 + max(text.rfind(c, 0, max(0, len(text) - OVERLAP)) for c in " \t\r\n\"'")
        kept = text[start:] if len(text) - start < PIECE_BYTES else text[-OVERLAP:]


def _line_groups(text: str) -> Iterator[list[range]]:
    """Base64 parts as the places of their lines: all are as long as the second one but for the first and last."""
    for m in LINES.finditer(text):
        lines: list[range] = []
        for line in re.finditer(r"\S+", m[0]):
            places = range(m.start() + line.start(), m.start() + line.end())
            if lines and (len(places) > len(lines[-1]) or len(lines) > 1 and len(lines[-1]) != len(lines[1])):
                yield lines
                lines = []
            lines.append(places)
        yield lines


def _decoded(code: str) -> bytes:
    """Bytes of base64 without padding; a last character that stands for no whole byte is left out."""
    code = code[: len(code) - (len(code) % 4 == 1)]
    return base64.b64decode(code + "=" * (-len(code) % 4))


def _unpacks(start: bytes) -> bool:
    """Whether a gzip or zlib stream can begin like this; chance likenesses nearly always fail."""
    try:
        return bool(zlib.decompressobj(47).decompress(start))
    except zlib.error:
        return False


class Layer:
    """A text and, for each of its characters, the start and end in the original text."""

    def __init__(self, text: str, starts: Sequence[int], ends: Sequence[int]):
        self.text, self.starts, self.ends = text, starts, ends

    def unescaped(self, pattern: re.Pattern, decode) -> Layer | None:
        """This layer with all escapes decoded; None if it has none that can be."""
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            if not (chars := decode(m[0])):
                continue
            parts.append(self.text[at : m.start()])
            starts += self.starts[at : m.start()]
            ends += self.ends[at : m.start()]
            at = m.start()
            for char, width in chars:
                parts.append(char)
                starts.append(self.starts[at])
                ends.append(self.ends[at + width - 1])
                at += width
        if not parts:
            return None
        parts.append(self.text[at:])
        return Layer("".join(parts), starts + list(self.starts[at:]), ends + list(self.ends[at:]))

    def unpacked(self) -> Iterator[Layer]:
        """A layer for each base64 part that holds text, compressed or not."""
        for m in BASE64.finditer(self.text):
            raw = m[0].rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
            if len(raw) % 4 == 1:
                continue
            try:
                data = base64.b64decode(raw + "=" * (-len(raw) % 4))
            except binascii.Error:
                continue
            packed = data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] == 0x78 and (data[0] << 8 | data[1]) % 31 == 0
            first, last = m.start(), m.end() - 1
            if packed:
                for text in _unpacked_texts(data):
                    yield Layer(text, [self.starts[first]] * len(text), [self.ends[last]] * len(text))
            try:
                text = data.decode()
            except UnicodeDecodeError:
                continue
            if not text:
                continue
            starts, ends, byte = [], [], 0
            for c in text:
                size = len(c.encode())
                starts.append(self.starts[first + byte * 8 // 6])
                ends.append(self.ends[min(last, first + ((byte + size) * 8 - 1) // 6)])
                byte += size
            yield Layer(text, starts, ends)
        yield from self.loosely_unpacked()

    def loosely_unpacked(self) -> Iterator[Layer]:
        """Layers of base64 that is broken into lines, follows other letters directly, or holds bytes that are not text.

        Each part is decoded from its first four characters on, as one of them
        begins a whole byte of what was encoded.  Only results that can hold a
        secret or a further layer are returned.
        """
        for lines in _line_groups(self.text):
            code = "".join(self.text[x.start : x.stop] for x in lines).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
            places: Sequence[int] = lines[0] if len(lines) == 1 else list(chain.from_iterable(lines))
            for shift in range(4):
                text = _decoded(code[shift:]).decode("utf-8", "surrogateescape")  # a byte that is not text becomes one character
                if not HINT.search(text):
                    continue
                starts, ends, byte = [], [], 0
                for c in text:
                    size = 1 if "\udc80" <= c <= "\udcff" else len(c.encode())
                    starts.append(self.starts[places[shift + byte * 8 // 6]])
                    ends.append(self.ends[places[min(len(code) - 1, shift + ((byte + size) * 8 - 1) // 6)]])
                    byte += size
                yield Layer(text, starts, ends)
            for m in PACKED.finditer(code):
                if (m.start() or len(lines) > 1) and _unpacks(_decoded(code[m.start() : m.start() + 4096])):
                    for text in _unpacked_texts(_decoded(code[m.start() :])):
                        first, last = places[m.start()], places[len(code) - 1]
                        yield Layer(text, [self.starts[first]] * len(text), [self.ends[last]] * len(text))


def _url(run: str) -> list[tuple[str, int]]:
    try:
        return [(c, 3 * len(c.encode())) for c in bytes.fromhex(run.replace("%", "")).decode()]
    except UnicodeDecodeError:
        return []


def _unicode(run: str) -> list[tuple[str, int]]:
    units = [(int(m[1] or m[2], 16), len(m[0])) for m in re.finditer(r"\\u(.{4})|\\x(.{2})", run)]
    out: list[tuple[str, int]] = []
    k = 0
    while k < len(units):
        code, width = units[k]
        k += 1
        if 0xD800 <= code < 0xDC00 and k < len(units) and 0xDC00 <= units[k][0] < 0xE000:
            code = 0x10000 + ((code - 0xD800) << 10) + units[k][0] - 0xDC00
            width += units[k][1]
            k += 1
        out.append(("�" if 0xD800 <= code < 0xE000 else chr(code), width))
    return out


def layered_spans(text: str) -> tuple[set[Span], int]:
    """Secrets in all layers of ``text``, as spans of ``text``, and the number of further layers."""
    work = [iter([Layer(text, range(len(text)), range(1, len(text) + 1))])]
    seen: set[bytes] = set()
    found: set[Span] = set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = hashlib.sha256(f"{layer.starts[0] if layer.text else 0}:{layer.text}".encode("utf-8", "surrogatepass")).digest()
        if key in seen:
            continue
        seen.add(key)
        found.update((layer.starts[s], kind, layer.ends[e - 1]) for s, kind, e in base_spans(layer.text))
        work.append(chain((x for x in (layer.unescaped(URL, _url), layer.unescaped(UNICODE, _unicode)) if x), layer.unpacked()))
    return found, len(seen) - 1


def _listed(spans: Sequence[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        plain, coded = (pc.match_substring_regex(texts, p).to_pylist() for p in (PLAIN, CODED))
        rows = []
        for k in range(len(texts)):
            base: list[Span] = []
            spans: Sequence[Span] = base
            layers = 0
            if plain[k] or coded[k]:
                text = texts[k].as_py()
                base = spans = base_spans(text) if plain[k] else base
                if coded[k]:
                    more, layers = layered_spans(text)
                    spans = sorted(more.union(base))
            kinds = [kind for _, kind, _ in base]
            rows.append((*(kinds.count(x) for x in range(3)), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans), layers))
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))] if rows else [batch.column(0), *(pa.array([], t) for t in types)],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_layers"],
        )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of (doc_id, text), in spans of code points.

    The counts and ``base_sha256`` cover what is written plainly; ``spans`` also
    has what nested encodings hide, and ``n_layers`` counts those layers.  Null
    and empty texts have none.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_layers long",
    )


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every secret replaced; overlapping ones are replaced together."""
    if not text:
        return text
    spans = sorted((start, end) for start, _, end in layered_spans(text)[0])
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; all rows and other columns stay."""
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            risky = pc.fill_null(pc.match_substring_regex(texts, f"{PLAIN}|{CODED}"), False).to_pylist()
            new = pa.array([redact(x.as_py()) if r else x.as_py() for x, r in zip(texts, risky)], texts.type)
            yield batch.set_column(place, batch.schema.field(place), new)

    return docs.mapInArrow(clean, docs.schema)


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))
