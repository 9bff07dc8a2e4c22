"""Incremental migration of a large export as its files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from typeshift.migrations.document import DocumentMigration
from typeshift.operators.documents import (
    RenderMode,
    rewrite_tasks_with_steps,
    get_steps_by_release,
)
from typeshift.operators.joins import prefilter_lookup
from typeshift.operators.properties import apply_property_changes
from typeshift.plans.actions import DeleteEntities, Mapping, RenameType
from typeshift.plans.routes import PROPERTY_CHANGES
from typeshift.runtime import create_local_table, repartition_for_parallelism
from typeshift.schema import PROPERTIES, RELEASES
from typeshift.streaming.sink import Append, start_batch_sink, prepare_target


def start_release_migration(
    releases: DataFrame,
    index: DataFrame,
    mapping: Mapping,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming release to ``releases`` under ``target``, migrated or byte-identical.

    Rows that fail a step are also recorded in ``quarantine``. The task ``index`` must be
    complete; the steps for each release are computed from it once rather than per micro-batch.
    """
    mapping.require_system("document")
    spark = releases.sparkSession
    release_steps = get_steps_by_release(index, mapping)

    def migrate_batch(batch_df: DataFrame, steps: DataFrame) -> DataFrame:
        df = repartition_for_parallelism(batch_df, RELEASES.key)
        return rewrite_tasks_with_steps(
            df, steps, mapping, RELEASES, RenderMode.STORED
        ).drop("_json")

    def get_failures(migrated_df: DataFrame) -> DataFrame:
        return DocumentMigration(mapping, {RELEASES.name: migrated_df}).failures

    def write_batch(batch_df: DataFrame, append: Append) -> None:
        steps = prefilter_lookup(
            snapshot["release_steps"], batch_df.select("release_id")
        )
        append(
            "quarantine",
            get_failures(append(RELEASES.name, migrate_batch(batch_df, steps))),
        )

    empty_df = migrate_batch(
        create_local_table(spark, [], releases.schema), release_steps.limit(0)
    )
    schemas = {
        RELEASES.name: empty_df.schema,
        "quarantine": get_failures(empty_df).schema,
    }
    initial_tables = {"release_steps": release_steps}
    snapshot = prepare_target(
        releases, target, mapping.fingerprint, schemas, initial_tables
    )
    return start_batch_sink(releases, snapshot, write_batch, interval)


def start_property_migration(
    properties: DataFrame,
    entities: DataFrame,
    mapping: Mapping,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``mapping`` to incoming properties and append the result to ``entity_properties``.

    ``entities`` must be complete. Mappings that insert rows are rejected, since new ids depend on
    rows that have not arrived yet.
    """
    mapping.require_only(RenameType, DeleteEntities, *PROPERTY_CHANGES)
    owners = entities.filter(col("type").isin(mapping.types())).select("id", "type")
    schemas = {PROPERTIES: properties.schema}
    snapshot = prepare_target(
        properties, target, mapping.fingerprint, schemas, {"owners": owners}
    )

    def write_batch(batch_df: DataFrame, append: Append) -> None:
        batch_owners = prefilter_lookup(
            snapshot["owners"], batch_df.selectExpr("entity_id AS id")
        )
        append(
            PROPERTIES, apply_property_changes(batch_owners, batch_df, mapping.steps)
        )

    return start_batch_sink(properties, snapshot, write_batch, interval)
