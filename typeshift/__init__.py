"""Migrate and audit large repositories of typed records with Apache Spark.

This package exports the API for an end-to-end migration. See ``typeshift.operators`` for individual
operators, ``typeshift.audit`` for checks, and ``typeshift.jobs`` for example jobs.
"""

from typeshift.audit.conflicts import find_conflicts
from typeshift.audit.preflight import run_preflight
from typeshift.errors import MappingError, TypeshiftError
from typeshift.functions.edits import (
    AddField,
    DropField,
    RenameField,
    SetValue,
    StringToList,
)
from typeshift.functions.values import Kind
from typeshift.migrations.collation import under_collation
from typeshift.migrations.point_in_time import migrate_as_of
from typeshift.migrations.resume import run_resumable
from typeshift.migrations.run import apply_migration, run_mapping_file, run_migration
from typeshift.migrations.runbook import run_upgrade
from typeshift.migrations.strict import run_strict
from typeshift.migrations.tolerance import run_within_tolerance
from typeshift.plans.actions import (
    AddProperty,
    CopyEntities,
    DeleteEntities,
    DeleteProperty,
    Mapping,
    MigrateTasks,
    RenameProperty,
    RenameType,
    RetypeDocuments,
)
from typeshift.plans.mapping_file import parse_mapping
from typeshift.repair.payloads import salvage_repository
from typeshift.repair.spellings import repair_spellings
from typeshift.schema import DOCUMENT_TABLES, ENTITY_TABLES
from typeshift.sources.backup import back_up, restore
from typeshift.sources.layout import Layout
from typeshift.sources.mappings import load_mapping
from typeshift.sources.repository import read_repository, write_repository
from typeshift.sources.snapshots import open_snapshot

__all__ = [
    "DOCUMENT_TABLES",
    "ENTITY_TABLES",
    "AddField",
    "AddProperty",
    "CopyEntities",
    "DeleteEntities",
    "DeleteProperty",
    "DropField",
    "Kind",
    "Layout",
    "Mapping",
    "MappingError",
    "MigrateTasks",
    "RenameField",
    "RenameProperty",
    "RenameType",
    "RetypeDocuments",
    "SetValue",
    "StringToList",
    "TypeshiftError",
    "apply_migration",
    "back_up",
    "find_conflicts",
    "load_mapping",
    "migrate_as_of",
    "open_snapshot",
    "parse_mapping",
    "read_repository",
    "repair_spellings",
    "restore",
    "run_mapping_file",
    "run_migration",
    "run_preflight",
    "run_resumable",
    "run_strict",
    "run_upgrade",
    "run_within_tolerance",
    "salvage_repository",
    "under_collation",
    "write_repository",
]
