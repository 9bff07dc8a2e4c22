"""Decode stored blobs to text and JSON documents, and encode text back to blobs."""

import zlib
from enum import Enum

from typeshift.functions.jsontext import parse


class Codec(Enum):
    """The compression codec a table uses for its UTF-8 payloads."""

    ZLIB = "zlib"
    PLAIN = "plain"


def decompress_blob(blob: bytes | None, codec: Codec) -> bytes | None:
    """Return the uncompressed bytes, or None if a zlib blob is not exactly one complete stream."""
    if blob is None or codec is Codec.PLAIN:
        return blob
    decompressor = zlib.decompressobj()
    try:
        data = decompressor.decompress(blob)
    except zlib.error:
        return None
    return data if decompressor.eof and not decompressor.unused_data else None


def encode_blob(text: str, codec: Codec) -> bytes:
    """Encode ``text`` as UTF-8, compressing it if ``codec`` requires it."""
    return zlib.compress(text.encode()) if codec is Codec.ZLIB else text.encode()


def read_text(blob: bytes | None, codec: Codec) -> tuple[str, str | None]:
    """Decode a blob and return ``("ok", text)``, or ``(error_status, None)`` on failure."""
    if not blob:
        return "missing", None
    data = decompress_blob(blob, codec)
    if data is None:
        return "bad_compression", None
    try:
        return "ok", data.decode()
    except UnicodeDecodeError:
        return "bad_encoding", None


def diagnose_blob(
    blob: bytes | None, codec: Codec
) -> tuple[str, str | None, dict | None]:
    """Return ``(status, text, document)``, with None for any part that cannot be decoded."""
    status, text = read_text(blob, codec)
    if text is None:
        return status, None, None
    try:
        value = parse(text)
    except ValueError:
        return "bad_json", text, None
    return (
        ("ok", text, value) if isinstance(value, dict) else ("not_object", text, None)
    )


def read_document(blob: bytes | None, codec: Codec) -> dict | None:
    """Return the JSON object in a blob, or None if the blob is unreadable."""
    return diagnose_blob(blob, codec)[2]
