"""Tests that bulk type renames match applying each rename sequentially."""

import random
from collections import Counter

import pytest

from tests.support.tables import assert_rows_equal
from typeshift import Mapping, MappingError, RenameType
from typeshift.operators.entities import remap_types
from typeshift.operators.renames import apply_renames
from typeshift.plans.routes import build_type_routes
from typeshift.runtime import create_local_table

RENAMES_SCHEMA = "step bigint, old_type string, new_type string"


def apply_renames_sequentially(types, renames):
    """Return the id, final type and number of matching renames for each row."""
    ids_by_type, rename_counts = {}, Counter()
    for row_id, type_name in enumerate(types):
        ids_by_type.setdefault(type_name, []).append(row_id)
    for old_type, new_type in renames:
        rename_counts.update(renamed_ids := ids_by_type.pop(old_type, []))
        ids_by_type.setdefault(new_type, []).extend(renamed_ids)
    return [
        (row_id, type_name, rename_counts[row_id])
        for type_name, row_ids in ids_by_type.items()
        for row_id in row_ids
    ]


def tables(spark, types, renames):
    steps = [(7 * i - 50, *rename) for i, rename in enumerate(renames)]
    random.Random(0).shuffle(steps)
    entities_df = create_local_table(
        spark, list(enumerate(types)), "id bigint, type string"
    )
    return entities_df, create_local_table(spark, steps, RENAMES_SCHEMA)


def test_100k_renames_match_sequential_execution(spark):
    rng = random.Random(1)
    types = [None, "unused", *(f"t{n}" for n in range(12_000))]
    renames = [rng.choices(types[2:], k=2) for _ in range(100_000)]
    expected, (entities_df, renames_df) = apply_renames_sequentially(
        types, renames
    ), tables(spark, types, renames)
    assert_rows_equal(apply_renames(entities_df, renames_df), expected)
    assert_rows_equal(remap_types(entities_df, renames), [row[:2] for row in expected])
    routes = build_type_routes(
        Mapping.of(*(RenameType(*rename) for rename in renames)).steps
    )
    assert all(
        routes[types[row_id]].end == final_type
        for row_id, final_type, n_renames in expected
        if n_renames
    )


def test_remap_types_handles_chains_swaps_and_skew_without_broadcast(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    renames = [("a", "tmp"), ("b", "a"), ("tmp", "b"), ("same", "same"), ("", "A")]
    for n in range(300):
        renames += [(f"t{n}", "hub"), *[("hub", f"out{n}")] * (n % 100 == 50)]
    types = [
        None,
        "",
        "a",
        "a",
        "a ",
        "b",
        "tmp",
        "same",
        "hub",
        *(f"t{n}" for n in range(300)),
    ]
    entities_df, renames_df = tables(spark, types, renames)
    assert_rows_equal(
        remap_types(entities_df, renames_df),
        [row[:2] for row in apply_renames_sequentially(types, renames)],
    )


def test_empty_rename_list_is_noop(spark):
    assert_rows_equal(apply_renames(*tables(spark, ["a"], [])), [(0, "a", 0)])


@pytest.mark.parametrize(
    "fault", [(1, "b", "c"), (None, "b", "c"), (2, None, "c"), (2, "b", None)]
)
def test_duplicate_or_incomplete_steps_are_rejected(spark, fault):
    entities_df, _ = tables(spark, ["a"], [])
    with pytest.raises(MappingError, match="incomplete, or given twice"):
        apply_renames(
            entities_df,
            create_local_table(spark, [(1, "a", "b"), fault], RENAMES_SCHEMA),
        )
