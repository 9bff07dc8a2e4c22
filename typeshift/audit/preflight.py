"""All the checks that are worth running on a mapping before its maintenance window."""

from pyspark.sql import DataFrame

from typeshift.audit import integrity, rehearsals
from typeshift.migrations.document import DocumentMigration
from typeshift.operators.documents import Render
from typeshift.plans.actions import Mapping
from typeshift.runtime import concurrently, union_all
from typeshift.schema import ENTITIES, INDEX_TABLES, Repository, session_of
from typeshift.sources.repository import write_repository


def run_preflight(repo: Repository, mapping: Mapping, target: str) -> DataFrame:
    """Publish one table of findings per check under ``target``, and count the rows of each."""
    if mapping.system == "entity":
        checks = {
            "near_misses": lambda: rehearsals.near_misses(
                {ENTITIES: repo[ENTITIES]}, mapping
            ),
            "name_collisions": lambda: rehearsals.name_collisions(repo, mapping),
            "broken_links": lambda: rehearsals.broken_links(repo[ENTITIES], mapping),
        }
    else:
        typed = {name: repo[name] for name in ("configurations", *INDEX_TABLES)}
        checks = {
            "near_misses": lambda: rehearsals.near_misses(typed, mapping),
            "blockers": lambda: DocumentMigration.of(
                repo, mapping, Render.NONE
            ).failures,
            "index_drift": lambda: integrity.index_drift(repo),
            "type_mismatches": lambda: integrity.type_mismatches(
                repo["configurations"]
            ),
        }
    findings = concurrently(session_of(repo), lambda name: checks[name](), checks)
    published = write_repository(findings, target)
    return union_all(
        published[name].selectExpr(f"'{name}' AS check_name", "count(*) AS n_findings")
        for name in checks
    )
