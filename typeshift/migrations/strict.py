"""Document migrations that stop at the first action that fails on any row."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit, when

from typeshift.errors import StrictRunError
from typeshift.migrations.document import DocumentMigration
from typeshift.migrations.run import run_migration
from typeshift.operators.documents import RenderMode
from typeshift.plans.actions import Mapping
from typeshift.runtime import create_local_table, union_all
from typeshift.schema import INDEX_TABLES, Repository
from typeshift.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

_TYPED_TABLES = {"configurations": "ci", "tasks": "task", "archive_tasks": "task"}


@dataclass(frozen=True)
class StrictRunResult:
    """The snapshot published by a strict run and, if a step failed, one ``failure`` from it."""

    mapping: Mapping
    snapshot: Snapshot
    failure: Row | None

    @property
    def failed_row(self) -> str | None:
        """The table and key of the failing row."""
        return self.failure and f"{self.failure.table_name}:{self.failure.row_key}"

    def outcome(self, step: int) -> str:
        """Return the status of ``step``: ``committed``, ``rolled_back`` or ``not_run``."""
        if self.failure is None or step < self.failure.step:
            return "committed"
        return "rolled_back" if step == self.failure.step else "not_run"

    def summary(self) -> DataFrame:
        """Return each step's outcome, rewrite count, and row counts for its old and new types."""
        outcomes = [
            (step.number, self.outcome(step.number)) for step in self.mapping.steps
        ]
        steps_df = create_local_table(
            self.snapshot.spark, outcomes, "step int, outcome string"
        )
        report_df = self.snapshot["migration_report"]
        rewritten_df = report_df.filter(~col("table_name").isin(*INDEX_TABLES))
        failed_row = when(col("outcome") == "rolled_back", self.failed_row)
        return (
            union_all([steps_df, rewritten_df, self._rows_of_both_types()])
            .groupBy("step")
            .agg(
                expr("max(outcome) AS outcome"),
                expr("sum(if(old, count, 0)) AS old_rows"),
                expr("sum(if(NOT old, count, 0)) AS new_rows"),
                expr("coalesce(sum(rows_affected), 0) AS payloads_rewritten"),
            )
            .withColumn("failed_row", failed_row.cast("string"))
        )

    def raise_if_stopped(self) -> None:
        """Raise ``StrictRunError`` if the run did not commit every step."""
        if self.failure:
            raise StrictRunError(self.failure, "the steps before it were published")

    def _rows_of_both_types(self) -> DataFrame:
        step_types = [
            (number, action.target, name, is_old)
            for number, action in self.mapping.steps
            for names, is_old in ((action.types, True), ([action.new_type], False))
            for name in names
        ]
        schema = "step int, target string, type string, old boolean"
        step_types_df = create_local_table(self.snapshot.spark, step_types, schema)
        type_counts_df = union_all(
            self.snapshot[table].groupBy(lit(target).alias("target"), "type").count()
            for table, target in _TYPED_TABLES.items()
            if table in self.snapshot
        )
        return type_counts_df.join(broadcast(step_types_df), ["target", "type"])


def run_strict(repo: Repository, mapping: Mapping, target: str) -> StrictRunResult:
    """Apply the steps before the first failing step and publish the result.

    Lenient and strict runs are identical up to the first failure, so a lenient dry run finds the
    failing step and a second pass applies the steps before it. This takes two passes regardless of
    the number of actions, and the failing action's changes are never written.
    """
    failure = DocumentMigration.of(repo, mapping, RenderMode.NONE).first_failure()
    mapping_to_commit = mapping.between(1, failure.step - 1) if failure else mapping
    result = StrictRunResult(
        mapping, run_migration(repo, mapping_to_commit, target), failure
    )
    if failure:
        log.warning(
            "stopped before step %d, which fails on %s", failure.step, result.failed_row
        )
    return result
