"""Repairing the payloads that migrations cannot read, and recovering the text of the others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from typeshift.functions.codecs import Codec, pack, read_document
from typeshift.functions.salvage import fallback_characters, salvage
from typeshift.functions.udf import map_rows
from typeshift.runtime import spread
from typeshift.schema import Repository, payload_tables, session_of, stacked
from typeshift.sources.snapshots import Snapshot, open_snapshot

DEFAULT_CHARSET = "latin-1"

_RESULT = "status string, methods string, text string, json string, content binary"


def salvage_table(
    rows: DataFrame, codec: Codec, charset: str = DEFAULT_CHARSET
) -> DataFrame:
    """``rows`` with repaired ``content``, and the struct ``_repair`` where it was unreadable.

    Its ``status`` is ``repaired`` if the payload holds one whole object, then given as ``json``;
    ``partial`` if there is only ``text``; and otherwise ``lost``. A cut document is never
    completed. Only repaired payloads change, and the ``original`` bytes are kept.

    ``methods`` lists what it took: ``codec`` for the other storage form; ``stream`` for a zlib
    stream that is cut, damaged or followed by bytes; ``charset`` for bytes that are not UTF-8 and
    were read in ``charset``; ``lenient`` for comments, single quotes or unquoted keys; and
    ``unwrap`` for an array around the object.
    """
    fallback = fallback_characters(charset)

    def repair(blob: bytes | None) -> dict | None:
        if read_document(blob, codec) is not None:
            return None
        found = salvage(blob, codec, fallback)
        return (
            found | {"content": pack(found["json"], codec)}
            if "json" in found
            else found
        )

    note = col("_repair").dropFields("content").withField("original", col("content"))
    return rows.withColumn("_repair", map_rows(repair, _RESULT, "content")).withColumns(
        {"content": coalesce("_repair.content", "content"), "_repair": note}
    )


def salvage_repository(
    repo: Repository, target: str, charset: str = DEFAULT_CHARSET
) -> Snapshot:
    """Publish all tables of ``repo`` together, with their payloads repaired where that is possible.

    ``salvaged_payloads`` lists every unreadable payload with its original bytes and what became
    of it. It is drawn from the written tables, so each payload is opened once, and none shuffled.
    """
    repaired = {
        table.name: salvage_table(
            spread(repo[table.name], table.key), table.codec, charset
        )
        for table in payload_tables(repo)
    }
    staged = open_snapshot(session_of(repo), target).stage(repo | repaired)
    notes = stacked(
        {name: staged.with_marks(name) for name in repaired}, "row_key", "_repair"
    )
    listed = notes.filter("_repair.status IS NOT NULL").select(
        "table_name", "row_key", "_repair.*"
    )
    return staged.stage({"salvaged_payloads": listed}).commit(charset=charset)
