"""Migrating the entities as they stood at a chosen time after the export."""

from datetime import datetime

from pyspark.sql import DataFrame

from typeshift.errors import RepositoryError
from typeshift.migrations.entity import EntityMigration
from typeshift.operators.history import entities_at, unplaceable_writes, version_history
from typeshift.plans.actions import Mapping
from typeshift.schema import ENTITIES, Repository, session_of
from typeshift.sources.snapshots import Snapshot, open_snapshot

HISTORY = "entity_history"


def migrate_as_of(
    repo: Repository,
    log: DataFrame,
    mapping: Mapping,
    target: str,
    *,
    exported_at: datetime,
    cutover_at: datetime,
) -> Snapshot:
    """Publish the migrated entities of ``cutover_at``, from an export and its write ``log``.

    Beside them and the report are the unmigrated ``entity_history``, from which ``entities_at``
    gives any other time by a filter, and the unusable writes in ``quarantine``. The log covers
    only entities, so properties, if ``repo`` has them, are migrated as they were exported.
    """
    mapping.require_system("entity")
    if cutover_at < exported_at:
        raise RepositoryError(
            f"an export of {exported_at} cannot tell what held at {cutover_at}"
        )
    history = version_history(repo[ENTITIES], log, exported_at)
    snapshot = open_snapshot(session_of(repo), target)
    staged = snapshot.stage({HISTORY: history, "quarantine": unplaceable_writes(log)})
    then = repo | {ENTITIES: entities_at(staged[HISTORY], cutover_at)}
    times = {
        "exported_at": exported_at.isoformat(),
        "cutover_at": cutover_at.isoformat(),
    }
    return EntityMigration(then, mapping).stage(staged).commit(**times)
