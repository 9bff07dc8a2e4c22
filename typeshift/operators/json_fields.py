"""Edit selected fields of stored JSON documents, preserving all other fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from typeshift.functions.codecs import Codec, read_document
from typeshift.functions.edits import ConversionFailed, Edit
from typeshift.functions.jsontext import stored_form
from typeshift.functions.udf import map_rows

_RESULT_SCHEMA = (
    "status string, failed_field string, n_applied int, n_skipped int, json string"
)


def edit_fields(
    df: DataFrame,
    edits: Sequence[Edit],
    *,
    where_type: str | None = None,
    codec: Codec = Codec.ZLIB,
    column: str = "content",
) -> DataFrame:
    """Apply ``edits`` in order to each payload, parsing it only once.

    Adds ``status``: ``unreadable``; ``other_type`` if ``where_type`` is set and the root ``type``
    key does not match it; ``failed`` if the value of ``failed_field`` could not be converted; or
    ``ok``. Rows with status ``ok`` also get ``n_applied``, ``n_skipped`` and the updated ``json``,
    which ``encode_payloads`` can encode back into a blob.
    """
    edits = tuple(edits)

    def edit_document(blob: bytes | None) -> dict:
        document = read_document(blob, codec)
        if document is None:
            return {"status": "unreadable"}
        if where_type is not None and document.get("type") != where_type:
            return {"status": "other_type"}
        try:
            n_applied = sum(edit.apply(document) for edit in edits)
        except ConversionFailed as error:
            return {"status": "failed", "failed_field": error.name}
        counts = {"n_applied": n_applied, "n_skipped": len(edits) - n_applied}
        return {"status": "ok", **counts, "json": stored_form(document)}

    edited = df.withColumn("_edited", map_rows(edit_document, _RESULT_SCHEMA, column))
    return edited.select("*", "_edited.*").drop("_edited")
