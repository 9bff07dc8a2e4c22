"""Apply a document mapping to configurations, releases, backups, indexes and the archive."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, inline, lower

from typeshift.migrations.tally import WriteMetrics
from typeshift.operators.documents import (
    RenderMode,
    retype_documents,
    retype_task_index,
    rewrite_tasks_with_steps,
    get_steps_by_release,
    with_outcome_columns,
)
from typeshift.operators.joins import materialize_lookup
from typeshift.operators.payloads import payload_text
from typeshift.plans.actions import Mapping
from typeshift.runtime import (
    map_concurrently,
    create_local_table,
    materialize,
    repartition_for_parallelism,
    union_all,
)
from typeshift.schema import (
    CONFIGURATIONS,
    DOCUMENT_TABLES,
    INDEX_TABLES,
    MARKER_COLUMNS,
    PayloadTable,
    Repository,
    get_payload_tables,
    row_identifier_columns,
    get_spark_session,
)
from typeshift.sources.snapshots import Snapshot

TOTALS_NAME = "migration_totals"

# Maps each report metric to the marker field listing the steps that a row counts toward.
_COUNT_EXPRS = {
    "rows_opened": "_outcome.opened",
    "rows_affected": "_outcome.rewritten",
    "rows_failed": "_outcome.failures.step",
}
_INDEX_COUNT_EXPRS = {"rows_affected": "_steps"}
_REPORT_SCHEMA = f"step int, table_name string, {' bigint, '.join(_COUNT_EXPRS)} bigint, message string"
_TOTAL_EXPRS = {
    "rows_written": "count(*)",
    **{
        name: f"count_if(array_size({steps}) > 0)"
        for name, steps in _COUNT_EXPRS.items()
    },
    "edits_skipped": "zeroifnull(sum(array_size(_outcome.warnings)))",
}
_INDEX_TOTAL_EXPRS = {"rows_written": "count(*)", "rows_affected": "count(_steps)"}


@dataclass(frozen=True)
class DocumentMigration:
    """The result of applying a document mapping to some or all of the document tables.

    ``marked`` holds the migrated tables with a marker column recording each row's outcome:
    ``_outcome`` in payload tables and ``_steps`` in indexes. All other results are derived from it
    lazily. Call ``stage`` or ``computed`` to avoid reparsing the payloads for each result.
    """

    mapping: Mapping
    marked: Repository

    @classmethod
    def of(
        cls, repo: Repository, mapping: Mapping, render: RenderMode = RenderMode.STORED
    ) -> Self:
        """Apply ``mapping`` to the document tables in ``repo``. Releases require their index."""
        mapping.require_system("document")
        indexes = [name for name in INDEX_TABLES if name in repo]

        def build_step_lookup(index: str) -> DataFrame:
            return materialize_lookup(
                get_steps_by_release(repo[index], mapping), "opened"
            )

        step_lookups = map_concurrently(
            get_spark_session(repo), build_step_lookup, indexes
        )

        def migrate_table(table: PayloadTable) -> DataFrame:
            df = repartition_for_parallelism(repo[table.name], table.key)
            if table is CONFIGURATIONS:
                return retype_documents(df, mapping, render)
            return rewrite_tasks_with_steps(
                df, step_lookups[table.index], mapping, table, render
            )

        payload_dfs = map_concurrently(
            get_spark_session(repo), migrate_table, get_payload_tables(repo)
        )
        marked = {table.name: df.drop("_json") for table, df in payload_dfs.items()}
        return cls(
            mapping, marked | {n: retype_task_index(repo[n], mapping) for n in indexes}
        )

    @classmethod
    def stored_in(cls, snapshot: Snapshot, mapping: Mapping) -> Self:
        """Load the migration that wrote the document tables of ``snapshot``."""
        return cls(
            mapping,
            {n: snapshot.with_marks(n) for n in DOCUMENT_TABLES if n in snapshot},
        )

    def computed(self) -> Self:
        """Return a copy with payloads processed once and materialized to scratch tables."""
        names = [table.name for table in get_payload_tables(self.marked)]
        materialized = map_concurrently(
            self.spark, lambda name: materialize(self.marked[name], name), names
        )
        return replace(self, marked=self.marked | materialized)

    def stage(
        self, snapshot: Snapshot, incremental: bool = False, with_totals: bool = False
    ) -> Snapshot:
        """Write the migrated tables and the audit tables as the next version of ``snapshot``.

        Each payload is parsed and written once, and report metrics are collected during the write.
        Rows are stored with their marker column, which normal reads exclude. Warnings and failures
        are read from that column alone. ``with_totals`` adds the ``migration_totals`` table.

        If ``incremental`` is true, the snapshot already holds the input and the audit tables of
        earlier steps. Tables that no step targets are not rewritten, and audit rows are appended.
        """
        target_tables = {
            table for action in self.mapping.actions for table in action.tables
        }
        outputs = {
            n: df
            for n, df in self.marked.items()
            if n in target_tables or not incremental
        }
        metrics = {name: WriteMetrics(self._counters(name)) for name in outputs}
        staged = snapshot.stage(outputs, watch=lambda name, df: metrics[name].watch(df))
        written = replace(
            self, marked=self.marked | {n: staged.with_marks(n) for n in outputs}
        )
        counts = {
            name: collector.figures(written.marked[name])
            for name, collector in metrics.items()
        }

        report_rows = [
            (
                number,
                table,
                *(counts[table].get((number, name), 0) for name in _COUNT_EXPRS),
                message,
            )
            for number, table, message in self._report_lines
        ]
        audit = written._audit(
            create_local_table(self.spark, report_rows, _REPORT_SCHEMA).coalesce(1)
        )
        if with_totals:
            totals = [
                (n, *(values.get(name, 0) for name in _TOTAL_EXPRS))
                for n, values in counts.items()
            ]
            schema = ", ".join(
                ["table_name string", *(f"{name} bigint" for name in _TOTAL_EXPRS)]
            )
            audit[TOTALS_NAME] = create_local_table(
                self.spark, totals, schema
            ).coalesce(1)
        return staged.stage(append=audit) if incremental else staged.stage(audit)

    @property
    def tables(self) -> Repository:
        """The migrated tables, without marker columns."""
        return {name: df.drop(*MARKER_COLUMNS) for name, df in self.marked.items()}

    @property
    def report(self) -> DataFrame:
        """Counts of opened, affected and failed rows per step and table."""
        schema = "step int, table_name string, message string"
        steps_df = create_local_table(self.spark, self._report_lines, schema)
        return (
            union_all(
                [
                    steps_df,
                    *map_concurrently(self.spark, self._visits, self.marked).values(),
                ]
            )
            .groupBy("step", "table_name")
            .agg(
                expr("count_if(opened) AS rows_opened"),
                expr("count_if(affected) AS rows_affected"),
                expr("count_if(failed) AS rows_failed"),
            )
            .join(broadcast(steps_df), ["step", "table_name"])
        )

    @property
    def warnings(self) -> DataFrame:
        """One row per edit that was skipped because its field was missing or already existed."""
        return self._listed("warnings").withColumn("verb", lower("verb"))

    @property
    def failures(self) -> DataFrame:
        """One row per step and failed payload, with the first value that could not be converted."""
        return self._listed("failures")

    def first_failure(self) -> Row | None:
        """Return one failure from the earliest failing step, or None if there are no failures."""
        return self.failures.orderBy("step", "table_name", "row_key").first()

    @property
    def audit_tables(self) -> Repository:
        """The audit tables published alongside the migrated tables."""
        return self._audit(self.report)

    def outcomes(self, name: str) -> DataFrame:
        """Return a migrated table with ``status``, ``rewrites``, ``failures`` and the new ``json``.

        For an index row, ``rewrites`` counts the steps that matched its type, and the status is
        ``retyped`` if any step matched.
        """
        if name in INDEX_TABLES:
            return self.marked[name].selectExpr(
                "* EXCEPT (_steps)",
                "if(_steps IS NULL, 'kept', 'retyped') AS status",
                "coalesce(array_size(_steps), 0) AS rewrites",
                "0 AS failures",
                "string(NULL) AS json",
            )
        (table,) = (
            table for table in get_payload_tables(self.marked) if table.name == name
        )
        new_content = expr("if(array_size(_outcome.rewritten) > 0, content, NULL)")
        text = payload_text(new_content, table.codec)
        return with_outcome_columns(self.marked[name].withColumn("_json", text))

    @property
    def spark(self) -> SparkSession:
        return get_spark_session(self.marked)

    @property
    def _report_lines(self) -> list[tuple]:
        return [
            (number, table, action.message)
            for number, action in self.mapping.steps
            for table in action.tables
            if table in self.marked
        ]

    def _audit(self, report_df: DataFrame) -> Repository:
        detail_tables = {"edit_warnings": self.warnings, "quarantine": self.failures}
        return {"migration_report": report_df} | detail_tables

    def _counters(self, name: str) -> dict:
        """Build a table's aggregates: totals keyed by metric, report counts by (step, metric)."""
        is_index = name in INDEX_TABLES
        total_exprs, count_exprs = (
            (_INDEX_TOTAL_EXPRS, _INDEX_COUNT_EXPRS)
            if is_index
            else (_TOTAL_EXPRS, _COUNT_EXPRS)
        )
        return total_exprs | {
            (number, metric): f"count_if(array_contains({steps}, {number}))"
            for number, table, _ in self._report_lines
            for metric, steps in count_exprs.items()
            if table == name
        }

    def _visits(self, name: str) -> DataFrame:
        """Explode each row of a table into one row per step that opened or matched it."""
        if name in INDEX_TABLES:
            exploded_df = self.marked[name].selectExpr("explode(_steps) AS step")
            flags = ["false AS opened", "true AS affected", "false AS failed"]
        else:
            exploded_df = self.marked[name].selectExpr(
                "_outcome.rewritten",
                "_outcome.failures.step AS failed_at",
                "explode(_outcome.opened) AS step",
            )
            flags = [
                "true AS opened",
                "array_contains(rewritten, step) AS affected",
                "array_contains(failed_at, step) AS failed",
            ]
        return exploded_df.selectExpr("step", f"'{name}' AS table_name", *flags)

    def _listed(self, field: str) -> DataFrame:
        entries_df = union_all(
            self.marked[table.name].select(
                *row_identifier_columns(table.name), inline(f"_outcome.{field}")
            )
            for table in get_payload_tables(self.marked)
        )
        return entries_df.selectExpr("step", "* EXCEPT (step)")
