"""Best-effort recovery of a single unreadable payload."""

import codecs
import re
import zlib
from contextlib import suppress

from typeshift.errors import RepositoryError
from typeshift.functions.codecs import Codec
from typeshift.functions.jsontext import parse, stored_form

_STRING = r'"(?:[^"\\]|\\.)*+"?'
# Also match unterminated strings and comments, so that truncated text is scanned only once.
_LENIENT_SYNTAX = re.compile(
    rf"{_STRING}|'(?P<quoted>(?:[^'\\]|\\.)*+)'|'.*"
    r"|(?P<comment>/\*.*?\*/|(?://|#)[^\r\n]*)|/\*.*",
    re.DOTALL,
)
_BARE_WORD = re.compile(
    rf"""{_STRING}|(?P<word>[^ \t\r\n{{}}\[\]:,"'\\/]++)(?P<colon>[ \t\r\n]*+:)?""",
    re.DOTALL,
)
_ESCAPE_OR_QUOTE = re.compile(r'\\.|"', re.DOTALL)
_QUOTE_REPLACEMENTS = {"\\'": "'", '"': '\\"'}
# Python's surrogateescape handler decodes an invalid byte as a lone surrogate at this offset.
_SURROGATE_ESCAPE_BASE = 0xDC00


def build_fallback_table(charset: str) -> dict[int, str]:
    """Build a translation table that decodes invalid UTF-8 bytes using ``charset``.

    Bytes that are undefined in ``charset`` fall back to Latin-1.
    """
    try:
        characters = [bytes([byte]).decode(charset, "ignore") for byte in range(256)]
    except LookupError:
        raise RepositoryError(f"there is no charset {charset!r}") from None
    if characters[:128] != list(map(chr, range(128))) or characters.count("") >= 64:
        raise RepositoryError(f"{charset} is no one-byte extension of ASCII")
    return {
        _SURROGATE_ESCAPE_BASE + byte: characters[byte] or chr(byte)
        for byte in range(128, 256)
    }


def salvage(blob: bytes | None, codec: Codec, fallback_table: dict[int, str]) -> dict:
    """Return a blob's recovery ``status``, plus ``text``, ``json`` and ``methods`` if available."""
    data = blob or b""
    is_compressed = _has_zlib_header(blob or b"")
    is_corrupt = False
    if is_compressed:
        data, is_corrupt = _decompress_partial(data)
    escaped = codecs.getincrementaldecoder("utf-8")("surrogateescape").decode(
        data, final=False
    )
    if not (text := escaped.translate(fallback_table)):
        return {"status": "lost"}
    decode_repairs = {
        "codec": is_compressed != (codec is Codec.ZLIB),
        "stream": is_corrupt,
    }
    decode_repairs["charset"] = text != escaped
    document, parse_repairs = _parse_single_object(text)
    methods = ",".join(
        name for name, used in (decode_repairs | parse_repairs).items() if used
    )
    if document is None:
        return {"status": "partial", "methods": methods, "text": text}
    return {
        "status": "repaired",
        "methods": methods,
        "text": text,
        "json": stored_form(document),
    }


def _has_zlib_header(blob: bytes) -> bool:
    """Check for an RFC 1950 header: deflate, a window of at most 32 KB and valid check bits."""
    return len(blob) >= 2 and blob[0] & 0x8F == 8 and int.from_bytes(blob[:2]) % 31 == 0


def _decompress_partial(blob: bytes) -> tuple[bytes, bool]:
    """Return the recoverable bytes and a flag for truncation, corruption or trailing data.

    On corrupt input ``decompress`` discards its output, but ``flush`` returns the bytes decoded
    so far. So ``decompress`` only starts the stream, and ``flush`` reads the rest.
    """
    decompressor = zlib.decompressobj()
    with suppress(zlib.error):
        data = decompressor.decompress(blob, 1) + decompressor.flush()
        return data, not decompressor.eof or bool(decompressor.unused_data)
    decompressor, data = zlib.decompressobj(), b""
    with suppress(zlib.error):
        for pos in range(len(blob)):
            data += decompressor.decompress(blob[pos : pos + 1])
    return data, True


def _parse_single_object(text: str) -> tuple[dict | None, dict[str, bool]]:
    """Parse a JSON object, unwrapping a single-element array if needed.

    Return the object (None on failure) and the repairs that were applied.
    """
    for lenient in (False, True):
        with suppress(ValueError):
            match parse(_to_strict_json(text) if lenient else text):
                case dict() as document:
                    return document, {"lenient": lenient}
                case [dict() as document]:
                    return document, {"lenient": lenient, "unwrap": True}
    return None, {}


def _to_strict_json(text: str) -> str:
    """Strip comments, and put single-quoted strings and unquoted keys in double quotes."""

    def normalize_token(token: re.Match) -> str:
        if token["quoted"] is None:
            return " " if token["comment"] else token[0]
        escaped = _ESCAPE_OR_QUOTE.sub(
            lambda m: _QUOTE_REPLACEMENTS.get(m[0], m[0]), token["quoted"]
        )
        return f'"{escaped}"'

    def quote_key(token: re.Match) -> str:
        return f'"{token["word"]}":' if token["colon"] else token[0]

    return _BARE_WORD.sub(quote_key, _LENIENT_SYNTAX.sub(normalize_token, text))
