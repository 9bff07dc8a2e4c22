"""Decode stored blobs into queryable JSON text, and encode text into blobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    octet_length,
    substring,
    try_validate_utf8,
    when,
)

from typeshift.functions.codecs import (
    Codec,
    diagnose_blob,
    encode_blob,
    read_document,
    read_text,
    decompress_blob,
)
from typeshift.functions.jsontext import get_string
from typeshift.functions.udf import map_rows


def decode_payloads(df: DataFrame, codec: Codec, column: str = "content") -> DataFrame:
    """Add each blob's decoded ``text``, exactly as stored, and its ``status``.

    The status is ``ok`` or the first error found: ``missing``, ``bad_compression``,
    ``bad_encoding``, ``bad_json`` or ``not_object``. ``text`` is null for the first three errors.
    """

    def decode(blob: bytes | None) -> tuple:
        return diagnose_blob(blob, codec)[:2]

    decoded = map_rows(decode, "status string, text string", column)
    return df.withColumn("_decoded", decoded).select("*", "_decoded.*").drop("_decoded")


def encode_payloads(
    df: DataFrame, codec: Codec, column: str = "text", into: str = "content"
) -> DataFrame:
    """Encode the text in ``column`` as a blob. Nulls are preserved."""

    def encode(text: str | None) -> bytes | None:
        return None if text is None else encode_blob(text, codec)

    if codec is Codec.PLAIN:
        return df.withColumn(into, col(column).cast("binary"))
    return df.withColumn(into, map_rows(encode, "binary", column))


def payload_text(content: Column, codec: Codec) -> Column:
    """Return a blob's text, JSON or not, or null if the blob is missing, corrupt or not UTF-8."""

    def decode_text(blob: bytes | None) -> str | None:
        return read_text(blob, codec)[1]

    if codec is Codec.PLAIN:
        return nullif(try_validate_utf8(content.cast("string")), lit(""))
    return map_rows(decode_text, "string", content)


def payload_size(content: Column, codec: Codec) -> Column:
    """Return a blob's decompressed size in bytes, or null if it is null or not a complete stream."""

    def get_decompressed_size(blob: bytes | None) -> int | None:
        data = decompress_blob(blob, codec)
        return None if data is None else len(data)

    if codec is Codec.PLAIN:
        return octet_length(content).cast("bigint")
    return map_rows(get_decompressed_size, "bigint", content)


def payloads_equal(left: Column, right: Column, codec: Codec) -> Column:
    """Return whether two blobs are equal after decompression. The result is never null."""

    def compare_blobs(left_blob: bytes | None, right_blob: bytes | None) -> bool:
        return (
            data := decompress_blob(left_blob, codec)
        ) is not None and data == decompress_blob(right_blob, codec)

    if codec is Codec.PLAIN:
        return left.eqNullSafe(right)
    # A zlib stream ends with a checksum of its uncompressed data, so few pairs need decompressing.
    needs_decompression = (left != right) & (
        substring(left, -4, 4) == substring(right, -4, 4)
    )
    masked_inputs = (when(needs_decompression, blob) for blob in (left, right))
    return left.eqNullSafe(right) | map_rows(compare_blobs, "boolean", *masked_inputs)


def extract_root_strings(content: Column, codec: Codec, *keys: str) -> Column:
    """Return a struct of the strings at a document's root ``keys``, or null if it is unreadable."""

    def read_root_strings(blob: bytes | None) -> tuple | None:
        document = read_document(blob, codec)
        return (
            None
            if document is None
            else tuple(get_string(document, key) for key in keys)
        )

    return map_rows(
        read_root_strings, ", ".join(f"`{key}` string" for key in keys), content
    )
