"""Jobs that decode, encode and edit stored payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from typeshift.functions.codecs import Codec
from typeshift.functions.edits import (
    AddField,
    DropField,
    RenameField,
    SetValue,
    StringToList,
)
from typeshift.functions.values import Kind
from typeshift.functions.variants import get_string
from typeshift.operators import payloads
from typeshift.operators.json_fields import edit_fields
from typeshift.operators.tasks import flatten_tasks
from typeshift.operators.variant_fields import (
    edit_variant_fields,
    parse_payloads,
    extract_top_level_scripts,
)
from typeshift.runtime import repartition_for_parallelism
from typeshift.schema import PAYLOAD_TABLES, RELEASES, union_tables
from typeshift.sources.repository import read_repository, read_table, read_tables


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored payload and return its text or error status."""
    repo = read_repository(spark, data_dir, [table.name for table in PAYLOAD_TABLES])
    decoded = {
        t.name: payloads.decode_payloads(repo[t.name], t.codec) for t in PAYLOAD_TABLES
    }
    combined = union_tables(decoded, "row_key", "status", "text")
    return combined.selectExpr("*", "bigint(octet_length(text)) AS n_bytes")


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode live releases with the archive's codec, and vice versa.

    Returns the encoded content and its round-trip decoded text.
    """
    live, archived = read_tables(spark, data_dir, "releases", "archive_releases")
    content = col("content")
    live = live.withColumn("text", payloads.payload_text(content, Codec.ZLIB))
    archived = repartition_for_parallelism(archived, "release_id")
    archived = archived.withColumn("text", payloads.payload_text(content, Codec.PLAIN))
    plain = payloads.encode_payloads(live, Codec.PLAIN)
    compressed = payloads.encode_payloads(archived, Codec.ZLIB)
    reencoded = {
        "releases": plain.withColumn("text", content.cast("string")),
        "archive_releases": compressed.withColumn(
            "text", payloads.payload_text(content, Codec.ZLIB)
        ),
    }
    return union_tables(reencoded, "row_key", "content", "text")


def flatten_release_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each readable release into one row per task, at any nesting depth."""
    position_columns = ("phase_no", "task_path", "depth")
    detail_columns = ("task_id", "task_type", "title", "status", "script_json")
    return flatten_tasks(
        read_table(spark, data_dir, "releases"),
        RELEASES,
        *position_columns,
        *detail_columns,
    )


def json_add_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add five default connection settings to each configuration, skipping any that exist."""
    defaults = [
        AddField("retries", "3", Kind.INTEGER),
        AddField("verifyTls", "true", Kind.BOOLEAN),
        AddField("proxy.host", "none", Kind.STRING),
        AddField("mirrors", '["main"]', Kind.LIST),
        AddField("headers", '{"trace":0.50}', Kind.OBJECT),
    ]
    edited = edit_fields(_read_configurations(spark, data_dir), defaults)
    return edited.selectExpr("id", "n_applied AS n_added", "n_skipped", "json")


def json_drop_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop two obsolete settings from configurations whose payload type is ``ferry.Server``."""
    drops = [DropField("timeout"), DropField("proxy.host")]
    edited = edit_fields(
        _read_configurations(spark, data_dir), drops, where_type="ferry.Server"
    )
    return edited.selectExpr("id", "n_applied AS n_dropped", "n_skipped", "json")


def json_rename_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename five settings in each configuration, converting each value to its declared kind."""
    renames = [
        RenameField("account", "login", Kind.STRING),
        RenameField("timeout", "retries", Kind.INTEGER),
        RenameField("verifyTls", "checkPeer", Kind.BOOLEAN),
        RenameField("mirrors", "fallbacks", Kind.LIST),
        RenameField("headers", "extraHeaders", Kind.OBJECT),
    ]
    edited = edit_fields(_read_configurations(spark, data_dir), renames)
    return edited.select("id", "status", "failed_field", "n_skipped", "json")


def json_set_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset five settings, one of them nested, in the configurations that have them."""
    resets = [
        SetValue("timeout", "60", Kind.INTEGER),
        SetValue("verifyTls", "true", Kind.BOOLEAN),
        SetValue("mirrors", "[]", Kind.LIST),
        SetValue("headers", "{}", Kind.OBJECT),
        SetValue("host", "none", Kind.STRING, within=("proxy",)),
    ]
    edited = edit_fields(_read_configurations(spark, data_dir), resets)
    return edited.selectExpr("id", "n_applied AS n_set", "n_skipped", "json")


def json_convert_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each configuration's ``labels`` field from a string to a list."""
    edited = edit_fields(
        _read_configurations(spark, data_dir), [StringToList("labels")]
    )
    status_expr = (
        "CASE n_applied WHEN 1 THEN 'converted' WHEN 0 THEN 'skipped' ELSE status END"
    )
    json_expr = "if(n_applied = 1, json, NULL)"
    # A suffix check is enough: the converted key moves to the end and has at most one element.
    n_labels_expr = f"int(NOT endswith({json_expr}, ':[]}}'))"
    return edited.selectExpr(
        "id",
        f"{status_expr} AS status",
        f"{n_labels_expr} AS n_labels",
        f"{json_expr} AS json",
    )


def variant_script_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five edit types to the archived ship task scripts without Python UDFs."""
    edits = [
        RenameField("ferryServer", "server", Kind.STRING),
        RenameField("pollSeconds", "pollEvery", Kind.INTEGER),
        RenameField("undoOnError", "undoOnFailure", Kind.BOOLEAN),
        RenameField("budget", "budgetText", Kind.STRING),
        AddField("failureCount", "0", Kind.INTEGER),
        SetValue("overrides", "", Kind.OBJECT),
        StringToList("watchers"),
        DropField("extraProps"),
    ]
    archived = read_table(spark, data_dir, "archive_releases").select(
        "release_id", "content"
    )
    scripts = extract_top_level_scripts(
        parse_payloads(repartition_for_parallelism(archived, "release_id"))
    )
    ship_scripts = scripts.filter(get_string(col("fields"), "type") == "ferry.ShipTask")
    edited = edit_variant_fields(ship_scripts, edits)
    return edited.selectExpr("* EXCEPT (fields, spellings)", "to_json(fields) AS json")


def _read_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "configurations").select("id", "content"), "id"
    )
