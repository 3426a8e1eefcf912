"""Decoders for encodings that can hide a secret. Each one maps a layer of text to the layers nested inside it.

Bytes that are not valid UTF-8 are represented as lone surrogates, so that binary data is preserved until it is
decompressed.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

# The shortest secret is 12 bytes, or 16 base64 characters.
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{40,}+\r?\n)+[A-Za-z0-9+/]+={0,2}"
)
_URL_SAFE_LETTERS = str.maketrans("-_", "+/", "=\r\n")

# One percent-encoded character: a UTF-8 lead byte with its continuation bytes, or any single byte.
_URL_ESCAPE = re.compile(
    r"%[C-F][0-9A-F](?:%[89AB][0-9A-F]){1,3}|%[0-9A-F]{2}", re.IGNORECASE | re.ASCII
)

# Invisible characters and ASCII homoglyphs: Unicode spaces, full-width forms and mathematical forms.
_INVISIBLE = "\u00ad\u200b-\u200f\u2060\ufeff"
_HOMOGLYPHS = "\u00a0\u2000-\u200a\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"
_UNICODE_ESCAPE = re.compile(
    r"\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,5}\}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/\x22'nr]"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
    f"|[{_INVISIBLE}{_HOMOGLYPHS}]"
)

# ASCII text in UTF-16 of either byte order, at least as long as the shortest secret.
_UTF16_RUN = re.compile(r"(?:[\t\n\r\x20-\x7e]\x00){11,}")

# An RE2 prefilter pattern that matches every text that has an inner layer.
ENCODING_HINT = (
    f"[A-Za-z0-9+/_-]{{16}}|%[0-9A-Fa-f]{{2}}|\\x00|{_UNICODE_ESCAPE.pattern}"
)

# Compression format -> (magic bytes, decompressor factory).
_COMPRESSIONS = {
    "gzip": ((b"\x1f\x8b\x08",), lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lzma.LZMADecompressor),
    "zstd": (
        (b"\x28\xb5\x2f\xfd",),
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
}

# Feed compressed data in small chunks to detect a decompression bomb before it exhausts memory.
_INPUT_CHUNK_BYTES = 32

# Legitimate streams do not overlap, but crafted ones can. Cap total reads at this multiple of the layer's length.
_MAX_REREADS = 64

_PRINTABLE_RUN = re.compile(rb"(?:[\t\n\r\x20-\x7e]\x00?){12}")

SpanMap = Callable[[int, int], tuple[int, int]]


class Layer(NamedTuple):
    """Decoded text and a mapping from its spans to the parent layer's. ``text`` is None if a size limit is exceeded."""

    encoding: str
    text: str | None
    outward: SpanMap


def inner_layers(text: str, max_bytes: int) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step, limiting each decompressed stream to ``max_bytes``."""
    yield from _unescaped_layers(
        "url",
        text,
        _URL_ESCAPE,
        lambda escape: _decode_utf8(bytes.fromhex(escape.replace("%", ""))),
    )
    yield from _unescaped_layers(
        "unicode", text, _UNICODE_ESCAPE, _decode_unicode_escape
    )
    if "\x00" in text:
        yield from _unescaped_layers("utf16", text, _UTF16_RUN, lambda run: run[::2])
    yield from _base64_layers(text)
    yield from _decompressed_layers(text, max_bytes)


def _decode_utf8(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _constant_span_map(start: int, end: int) -> SpanMap:
    """Return a mapping from any span to the whole encoded run, for layers without per-character offsets."""
    return lambda *_: (start, end)


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    character = chr(int(escape[2:].strip("{}"), 16))
    return escape if unicodedata.category(character) == "Cs" else character


def _unescaped_layers(
    encoding: str, text: str, pattern: re.Pattern[str], decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield the unescaped text as one layer if it differs from ``text``. Spans map back character by character."""
    decoded_starts: list[int] = []
    edits: list[tuple[int, int, int]] = []
    chars_removed = 0

    def replace_escape(match: re.Match[str]) -> str:
        nonlocal chars_removed
        replacement = decode(match[0])
        decoded_starts.append(match.start() - chars_removed)
        edits.append((decoded_starts[-1] + len(replacement), *match.span()))
        chars_removed += len(match[0]) - len(replacement)
        return replacement

    def get_source_span(position: int) -> tuple[int, int]:
        edit_index = bisect_right(decoded_starts, position) - 1
        decoded_end, start, end = edits[edit_index] if edit_index >= 0 else (0, 0, 0)
        offset = position - decoded_end
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    decoded = pattern.sub(replace_escape, text)
    if decoded != text:
        yield Layer(
            encoding,
            decoded,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _base64_layers(text: str) -> Iterator[Layer]:
    """Yield the decoded base64 runs that contain text or compressed data.

    A run may begin with a path, so all four alignment offsets are tried.
    """
    magic = [
        signature
        for signatures, _ in _COMPRESSIONS.values()
        for signature in signatures
    ]
    runs = list(_BASE64_RUN.finditer(text))
    if any(len(run[0]) >= 40 for run in runs):
        runs += _WRAPPED_BASE64.finditer(text)
    for run in runs:
        encoded = run[0].translate(_URL_SAFE_LETTERS)
        for offset in range(4):
            aligned = encoded[offset : -1 if (len(encoded) - offset) % 4 == 1 else None]
            data = base64.b64decode(aligned + "==")
            decoded = _decode_utf8(data)
            if (
                _PRINTABLE_RUN.search(data)
                or data.decode(errors="ignore") == decoded
                or any(m in data for m in magic)
            ):
                yield Layer("base64", decoded, _constant_span_map(*run.span()))


def _decompressed_layers(text: str, max_bytes: int) -> Iterator[Layer]:
    """Yield the contents of each compressed stream in ``text``, or the readable prefix of a corrupt stream.

    Once a format exceeds its read or output limit, the remaining text is yielded as one oversized layer.
    """
    for encoding, (signatures, make_decompressor) in _COMPRESSIONS.items():
        chars_read = bytes_decompressed = 0
        for match in re.finditer(
            "|".join(re.escape(_decode_utf8(signature)) for signature in signatures),
            text,
        ):
            if chars_read > _MAX_REREADS * len(text) or bytes_decompressed > max_bytes:
                yield Layer(
                    encoding, None, _constant_span_map(match.start(), len(text))
                )
                break
            decompressor = make_decompressor()
            content = bytearray()
            end = match.start()
            while (
                end < len(text) and not decompressor.eof and len(content) <= max_bytes
            ):
                chunk = text[end : end + _INPUT_CHUNK_BYTES]
                end += len(chunk)
                try:
                    content += decompressor.decompress(
                        chunk.encode("utf-8", "surrogateescape")
                    )
                except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
                    break
            chars_read += end - match.start()
            bytes_decompressed += len(content)
            if content:
                end -= len(_decode_utf8(decompressor.unused_data))
                decoded = _decode_utf8(content) if len(content) <= max_bytes else None
                yield Layer(encoding, decoded, _constant_span_map(match.start(), end))
