"""Tests for hierarchy traversal with deep chains, missing parents and cycles."""

import pytest

from tests.support.tables import assert_rows_equal, create_table_df
from typeshift.operators import hierarchy
from typeshift.operators.hierarchy import (
    clone_subtrees,
    delete_subtrees,
    rebuild_paths,
    select_subtrees,
)
from typeshift.runtime import materialize


def build_parent_chain(
    first_id: int, length: int, first_parent_id: int | None
) -> list[tuple]:
    parent_ids = [first_parent_id, *range(first_id, first_id + length - 1)]
    return [
        (first_id + i, "T", "n", None, parent_id)
        for i, parent_id in enumerate(parent_ids)
    ]


@pytest.mark.parametrize(
    ("threshold", "rooted", "lost"),
    [("10MB", 300, 5), ("10MB", 3, 37), ("10MB", 7, 6), ("-1", 17, 3), ("-1", 2, 9)],
)
def test_rebuild_paths_resolves_chains_and_detects_orphans_and_cycles(
    spark, configure, threshold, rooted, lost
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    cycle_rows = build_parent_chain(2000, 1, 2000) + build_parent_chain(3000, 50, 3007)
    rows = (
        build_parent_chain(0, rooted, None)
        + build_parent_chain(1000, lost, -1)
        + cycle_rows
    )
    expected = [(i, "rooted", 0, i, "/n" * (i + 1), True) for i in range(rooted)]
    expected += [(1000 + i, "lost", None, None, None, None) for i in range(lost)]
    expected += [(row[0], "loop", None, None, None, None) for row in cycle_rows]
    assert_rows_equal(rebuild_paths(create_table_df(spark, "entities", rows)), expected)


def test_intermediate_paths_in_cycle_do_not_grow_with_max_depth(spark, monkeypatch):
    path_lengths = []

    def materialize_spy(pointers_df, label):
        materialized_df = materialize(pointers_df, label)
        cycle_df = materialized_df.filter("id >= 3000 AND _trail IS NOT NULL")
        path_lengths.extend(len(row["_trail"]) for row in cycle_df.collect())
        return materialized_df

    monkeypatch.setattr(hierarchy, "materialize", materialize_spy)
    rebuild_paths(
        create_table_df(
            spark,
            "entities",
            build_parent_chain(0, 100, None) + build_parent_chain(3000, 50, 3049),
        )
    )
    assert 0 < max(path_lengths) < len("/n") * 50


def test_clone_subtrees_preserves_cycle_through_copied_entity(spark):
    rows = [
        (1, "Top", "a", "/a", 2),
        (2, "T", "b", "stale", 1),
        (3, "T", "c", "/c", None),
    ]
    clones_df = clone_subtrees(
        create_table_df(spark, "entities", rows), "Top", "New", "-2"
    )
    assert_rows_equal(
        clones_df.select("id", "type", "name", "path", "parent_id"),
        [(4, "New", "a-2", "/a-2", 5), (5, "T", "b", "/a-2/b", 4)],
    )


def test_cascade_delete_removes_descendants_and_properties(spark):
    rows = [(1, None), (2, "Top", "a", None, 1), *build_parent_chain(3, 3, 2)]
    entities_df = create_table_df(spark, "entities", rows)
    properties_df = create_table_df(
        spark, "entity_properties", [(1, 1), (2, 2), (3, 5), (4, None), (5, 99)]
    )
    remaining_entities_df, remaining_properties_df = delete_subtrees(
        entities_df, properties_df, select_subtrees(entities_df, "Top")
    )
    assert_rows_equal(remaining_entities_df, entities_df.filter("id = 1"))
    assert_rows_equal(remaining_properties_df, properties_df.filter("id IN (1, 4, 5)"))
