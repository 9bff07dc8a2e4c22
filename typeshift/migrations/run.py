"""Apply a mapping to a repository and publish the result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from typeshift.errors import RepositoryError
from typeshift.migrations.document import DocumentMigration
from typeshift.migrations.entity import EntityMigration
from typeshift.migrations.preview import PREVIEW_TABLES, preview_migration
from typeshift.plans.actions import SYSTEM_TABLES, Mapping
from typeshift.schema import Repository
from typeshift.sources.layout import STANDARD_LAYOUT, Layout
from typeshift.sources.mappings import load_mapping
from typeshift.sources.repository import read_repository
from typeshift.sources.snapshots import Snapshot, open_snapshot

log = logging.getLogger(__name__)

Migration = EntityMigration | DocumentMigration


def apply_migration(repo: Repository, mapping: Mapping) -> Migration:
    """Apply all steps in order to the tables of ``repo`` that belong to the mapping's system.

    The result exposes the migrated ``tables``, a ``report`` and, for documents, ``warnings`` and
    ``failures``. The input is not modified.
    """
    if mapping.system == "entity":
        return EntityMigration(repo, mapping)
    return DocumentMigration.of(repo, mapping)


def run_migration(repo: Repository, mapping: Mapping, target: str) -> Snapshot:
    """Run the migration and atomically publish the migrated tables and audit tables."""
    migration = apply_migration(repo, mapping)
    snapshot = migration.stage(open_snapshot(migration.spark, target)).commit()
    log.info(
        "published version %d of %s, with migration_report", snapshot.version, target
    )
    return snapshot


def run_mapping_file(
    spark: SparkSession,
    mapping_path: str,
    location: str,
    *,
    preview: bool,
    target: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Preview or run a mapping file on the repository at ``location`` and return the row counts.

    The mapping is validated before any table is read, and its system type determines which tables
    to load. A run publishes to ``target``; a preview is read-only. Errors propagate to the caller.
    """
    mapping = load_mapping(spark, mapping_path)
    if preview:
        repo = read_repository(spark, location, PREVIEW_TABLES[mapping.system], layout)
        return preview_migration(repo, mapping)
    if target is None:
        raise RepositoryError("a run needs a target to publish to")
    repo = read_repository(spark, location, SYSTEM_TABLES[mapping.system], layout)
    return run_migration(repo, mapping, target)["migration_report"]
