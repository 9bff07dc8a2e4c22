"""Tests that reports built from write metrics match scan-based reports and can block publishing."""

import random

import pytest
from pyspark import TaskContext

from tests.support.documents import build_document_repository, script
from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import (
    DeleteEntities,
    DeleteProperty,
    Kind,
    Mapping,
    MigrateTasks,
    RenameField,
    RenameProperty,
    RenameType,
    RetypeDocuments,
    apply_migration,
    open_snapshot,
    run_migration,
    run_within_tolerance,
)
from typeshift.errors import FailureThresholdError
from typeshift.migrations import tally
from typeshift.migrations.document import DocumentMigration
from typeshift.migrations.entity import EntityMigration

DOCUMENT_MAPPING = Mapping.of(
    MigrateTasks(
        "A", "B", [RenameField("n", "count", Kind.INTEGER)], message="check the counts"
    ),
    MigrateTasks("B", "C"),
    MigrateTasks("Unused", "D"),
    RetypeDocuments("Server", "Host"),
)
ENTITY_MAPPING = Mapping.of(
    RenameProperty("A", "p", "q"),
    RenameType("A", "B"),
    DeleteProperty("B", "q"),
    RenameProperty("C", "r", "p"),
    DeleteEntities("C"),
)


@pytest.fixture
def documents(spark):
    releases = {
        1: [script("A", n="1"), script("B")],
        2: [script("A")],
        3: [script("A", n="x")],
    }
    return build_document_repository(
        spark, releases | {4: [script("B")], 5: [script("Z")]}
    )


@pytest.fixture
def entities(spark):
    choice = random.Random(0).choice
    properties = [
        (n, choice([None, *range(25)]), choice([*"pqr", None])) for n in range(200)
    ]
    return {
        "entities": create_table_df(
            spark, "entities", [(n, choice([*"ABCD", None])) for n in range(20)]
        ),
        "entity_properties": create_table_df(spark, "entity_properties", properties),
    }


@pytest.mark.parametrize(
    ("tables", "mapping"),
    [("documents", DOCUMENT_MAPPING), ("entities", ENTITY_MAPPING)],
)
def test_write_metrics_count_retried_tasks_once_without_rescan(
    request, tmp_path, monkeypatch, no_broadcast, tables, mapping
):
    repo = request.getfixturevalue(tables)
    original_watch = tally.WriteMetrics.watch
    expected = apply_migration(repo, mapping).report.collect()

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def watch_and_fail(self, df):
        return original_watch(self, df.coalesce(2)).mapInArrow(
            fail_first_attempt, df.schema
        )

    monkeypatch.setattr(tally.WriteMetrics, "watch", watch_and_fail)
    monkeypatch.delattr(DocumentMigration, "report")
    monkeypatch.delattr(EntityMigration, "_cohorts")
    assert_rows_equal(
        run_migration(repo, mapping, tmp_path)["migration_report"], expected
    )


def test_write_metrics_cover_bucketed_tables(spark, tmp_path, documents):
    migration = apply_migration(documents, DOCUMENT_MAPPING)
    staged = migration.stage(open_snapshot(spark, tmp_path).bucketed({"releases": 3}))
    assert_rows_equal(staged["migration_report"], migration.report)
    assert staged["migration_report"].dtypes == migration.report.dtypes


def test_report_is_recomputed_when_metrics_time_out(tmp_path, monkeypatch, documents):
    monkeypatch.setattr(tally, "PATIENCE_SECONDS", 0)
    report_df = run_migration(documents, DOCUMENT_MAPPING, tmp_path)["migration_report"]
    assert_rows_equal(report_df, apply_migration(documents, DOCUMENT_MAPPING).report)


def test_exceeding_failure_threshold_blocks_publishing(spark, tmp_path, documents):
    with pytest.raises(FailureThresholdError, match="1 of 4 in releases"):
        run_within_tolerance(
            documents, DOCUMENT_MAPPING, tmp_path, max_failed_share=0.24
        )
    assert open_snapshot(spark, tmp_path).version == 0
    totals_df = run_within_tolerance(documents, DOCUMENT_MAPPING, tmp_path, 0.25)[
        "migration_totals"
    ]
    assert_rows_equal(
        totals_df.filter("table_name = 'releases'"), [("releases", 5, 4, 3, 1, 1)]
    )
