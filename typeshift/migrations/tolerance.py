"""Document migrations that are published only if the payload failure rate is within a threshold."""

from typeshift.errors import FailureThresholdError
from typeshift.migrations.document import TOTALS_NAME, DocumentMigration
from typeshift.plans.actions import Mapping
from typeshift.schema import Repository
from typeshift.sources.snapshots import Snapshot, open_snapshot


def run_within_tolerance(
    repo: Repository, mapping: Mapping, target: str, max_failed_share: float
) -> Snapshot:
    """Run ``mapping`` and publish unless any table's failure rate exceeds ``max_failed_share``.

    The rate is measured over opened payloads. A few bad records are normal, but many indicate an
    incorrect mapping. Rows are counted during the write, so the check needs no dry run or extra
    scan. If the threshold is exceeded, ``FailureThresholdError`` is raised and nothing is
    published. Otherwise ``migration_totals`` is published alongside the usual audit tables.
    """
    if not 0 <= max_failed_share <= 1:
        raise ValueError("max_failed_share must be between 0 and 1")
    migration = DocumentMigration.of(repo, mapping)
    staged = migration.stage(open_snapshot(migration.spark, target), with_totals=True)
    violations = [
        f"{row.rows_failed} of {row.rows_opened} in {row.table_name}"
        for row in staged[TOTALS_NAME].collect()
        if row.rows_failed > max_failed_share * row.rows_opened
    ]
    if violations:
        (quarantine_path,) = staged.folders("quarantine")
        raise FailureThresholdError(
            f"too many opened payloads fail: {', '.join(violations)}; see {quarantine_path}"
        )
    return staged.commit()
