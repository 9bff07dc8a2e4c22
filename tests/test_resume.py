"""Tests that a resumed migration produces the same result as an uninterrupted run."""

from functools import partial

import pytest

from tests.support.documents import build_document_repository, script
from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import (
    AddProperty,
    CopyEntities,
    DeleteEntities,
    Kind,
    Mapping,
    MigrateTasks,
    RenameField,
    apply_migration,
    open_snapshot,
    run_resumable,
)
from typeshift.errors import ResumeError
from typeshift.jobs.recovery import InjectedFailure, inject_failure_at
from typeshift.schema import ARCHIVE_TABLES, ENTITY_TABLES, LIVE_TABLES

UPGRADE = Mapping.of(
    CopyEntities("A", "A", "-2"),
    AddProperty("A", "p", "1", Kind.INTEGER),
    DeleteEntities("B"),
)


@pytest.fixture
def entity_repo(spark):
    return {
        "entities": create_table_df(spark, "entities", [(1, "A", "a"), (2, "B", "b")]),
        "entity_properties": create_table_df(
            spark, "entity_properties", [(1, 1, "p"), (2, 2, "p")]
        ),
    }


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_entity_migration_resumes_after_failure_at_any_step(
    spark, tmp_path, entity_repo, stop
):
    start = partial(run_resumable, entity_repo, UPGRADE, {tmp_path: ENTITY_TABLES})
    with pytest.raises(InjectedFailure):
        start(before_commit=inject_failure_at(tmp_path, stop))
    assert open_snapshot(spark, tmp_path).state.get("step", 0) == stop - 1
    assert list(tmp_path.glob(f"v{stop}-*/*.parquet"))

    snapshot = start()[tmp_path]
    expected = apply_migration(entity_repo, UPGRADE)
    for name, expected_df in (expected.tables | expected.audit_tables).items():
        assert_rows_equal(snapshot[name], expected_df)

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert start()[tmp_path].version == snapshot.version
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_insert_only_step_does_not_rewrite_table(spark, tmp_path, entity_repo):
    run_resumable(entity_repo, UPGRADE.between(1, 2), {tmp_path: ENTITY_TABLES})
    first, second = (open_snapshot(spark, tmp_path, version) for version in (1, 2))
    assert second.folders("entities") == first.folders("entities")
    assert second.folders("entity_properties")[:-1] == first.folders(
        "entity_properties"
    )


def test_resume_rejects_changed_mapping(tmp_path, entity_repo):
    run_resumable(entity_repo, UPGRADE.between(1, 1), {tmp_path: ENTITY_TABLES})
    with pytest.raises(ResumeError):
        run_resumable(entity_repo, UPGRADE, {tmp_path: ENTITY_TABLES})


@pytest.mark.parametrize(("store", "step"), [("live", 1), ("archive", 2)])
def test_resume_applies_each_action_exactly_once_to_both_stores(
    spark, tmp_path, store, step
):
    repo = build_document_repository(
        spark, {1: [script("A", x="1", y="2")], 2: [script("A", x=None)]}
    )
    renames = [RenameField("y", "z", Kind.STRING), RenameField("x", "y", Kind.STRING)]
    mapping = Mapping.of(MigrateTasks("A", "A", renames), MigrateTasks("A", "B"))
    stores = {tmp_path / "archive": ARCHIVE_TABLES, tmp_path / "live": LIVE_TABLES}
    with pytest.raises(InjectedFailure):
        run_resumable(
            repo,
            mapping,
            stores,
            before_commit=inject_failure_at(tmp_path / store, step),
        )
    archive, live = run_resumable(repo, mapping, stores).values()

    expected = apply_migration(repo, mapping)
    for name, expected_df in expected.tables.items():
        assert_rows_equal((archive if name in archive else live)[name], expected_df)
    for name, expected_df in expected.audit_tables.items():
        assert_rows_equal(archive[name].union(live[name]), expected_df)
