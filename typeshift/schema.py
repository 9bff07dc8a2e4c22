"""The tables of the two repositories, and the columns that each must have."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from typeshift.functions.codecs import Codec
from typeshift.functions.values import PROPERTY_KINDS
from typeshift.runtime import union_all

Repository = dict[str, DataFrame]

ENTITIES = "entities"
PROPERTIES = "entity_properties"
VALUE_COLUMNS = tuple(kind.value for kind in PROPERTY_KINDS)

VALUE_SCHEMA = "string_value string, boolean_value boolean, integer_value int, date_value timestamp_ntz"
_ENTITY_FIELDS = (
    "type string, name string, path string, parent_id bigint, token string, "
    "created_at timestamp_ntz, created_by string, modified_at timestamp_ntz, "
    "modified_by string, secured_ci bigint"
)
SCHEMAS = {
    "entities": f"id bigint, {_ENTITY_FIELDS}",
    "entity_properties": f"id bigint, entity_id bigint, name string, {VALUE_SCHEMA}",
    "entity_changes": (
        f"change_id bigint, op string, changed_at timestamp_ntz, entity_id bigint, {_ENTITY_FIELDS}"
    ),
    "configurations": "id bigint, type string, content binary",
    "tasks": "task_id string, release_id bigint, type string",
    "releases": "release_id bigint, content binary",
    "task_backups": "task_id string, release_id bigint, content binary",
    "archive_tasks": "task_id string, release_id string, type string",
    "archive_releases": "release_id string, content binary",
    "plugin_types": (
        "type string, category string, "
        "declared array<struct<name:string,kind:string,required:boolean>>"
    ),
    "mappings": "name string, body string",
}

ENTITY_TABLES = (ENTITIES, PROPERTIES)
LIVE_TASK_TABLES = ("tasks", "releases", "task_backups")
LIVE_TABLES = ("configurations", *LIVE_TASK_TABLES)
ARCHIVE_TABLES = ("archive_tasks", "archive_releases")
TASK_TABLES = LIVE_TASK_TABLES + ARCHIVE_TABLES
DOCUMENT_TABLES = LIVE_TABLES + ARCHIVE_TABLES
INDEX_TABLES = ("tasks", "archive_tasks")
TASK_PAYLOAD_TABLES = ("releases", "task_backups", "archive_releases")

# What a document migration did to a row of a payload table, and to a row of an index; and what a
# repair did to a row.
MARK_COLUMNS = ("_outcome", "_steps", "_repair")


def session_of(repo: Repository) -> SparkSession:
    return next(iter(repo.values())).sparkSession


def key_of(table: str) -> str:
    """A table's first column, by which reports name its rows. An index may repeat its values."""
    return SCHEMAS[table].split()[0]


def row_labels(table: str) -> list[Column]:
    """The columns ``table_name`` and ``row_key``, for reports that list rows of several tables."""
    return [lit(table).alias("table_name"), expr(f"string({key_of(table)}) AS row_key")]


def stacked(repo: Repository, *columns: str) -> DataFrame:
    """The rows of several tables in one frame: ``table_name``, then ``columns``.

    A column that a table lacks is null there. Keys differ in type between tables, so there are
    also ``row_key`` and ``release_key``, a row's own key and its ``release_id`` as text.
    """

    def part(name: str, rows: DataFrame) -> DataFrame:
        sources = {column: column for column in rows.columns}
        sources["row_key"] = f"string({key_of(name)})"
        if "release_id" in sources:
            sources["release_key"] = "string(release_id)"
        cells = (f"{sources.get(column, 'NULL')} AS {column}" for column in columns)
        return rows.selectExpr(f"'{name}' AS table_name", *cells)

    return union_all(part(name, rows) for name, rows in repo.items())


@dataclass(frozen=True)
class PayloadTable:
    """A table whose ``content`` column holds JSON documents.

    ``index`` is the task index that lists its rows by ``release_id``. With ``single_task``, a
    document is one task and not a release.
    """

    name: str
    codec: Codec
    index: str | None = None
    single_task: bool = False

    @property
    def key(self) -> str:
        return key_of(self.name)


CONFIGURATIONS = PayloadTable("configurations", Codec.ZLIB)
RELEASES = PayloadTable("releases", Codec.ZLIB, index="tasks")
TASK_BACKUPS = PayloadTable("task_backups", Codec.ZLIB, index="tasks", single_task=True)
ARCHIVE_RELEASES = PayloadTable("archive_releases", Codec.PLAIN, index="archive_tasks")
PAYLOAD_TABLES = (CONFIGURATIONS, RELEASES, TASK_BACKUPS, ARCHIVE_RELEASES)


def payload_tables(repo: Repository) -> list[PayloadTable]:
    """The payload tables that ``repo`` holds."""
    return [table for table in PAYLOAD_TABLES if table.name in repo]
