"""Tests for entity operators and the sequential semantics of entity mappings."""

import json
import random

import pytest
from pyspark.sql.functions import lit
from tests.support.tables import assert_rows_equal, create_table_df
from typeshift import (
    AddProperty,
    CopyEntities,
    DeleteEntities,
    Kind,
    Mapping,
    RenameProperty,
    apply_migration,
)
from typeshift.audit.rehearsals import broken_links
from typeshift.operators.changes import diff_tables, merge_changes
from typeshift.operators.entities import copy_entities, remap_types
from typeshift.operators.ids import assign_ids
from typeshift.operators.properties import add_property, deduplicate_properties


def random_mapping(seed: int) -> str:
    """Generate a random mapping over few types to cover merges, chained copies and id reuse."""
    choice = random.Random(seed).choice
    actions = []
    for step in range(16):
        source_type = choice("ABCD")
        target_type = choice("ABCD")
        property_name = choice("pqr")
        constant = choice(
            [{"integer_value": step}, {"date_value": "2025-03-09 02:30:00.250"}]
        )
        rename = ("update", "ci", {"oldValue": source_type, "newValue": target_type})
        copy = ("copy", "ci", {**rename[2], "newNameSuffix": f"-{step}"})
        delete = ("delete", "ci", {"ciName": source_type})
        drop_prop = (
            "delete",
            "ci_property",
            {"ciName": source_type, "propertyName": property_name},
        )
        add_prop = ("create", "ci_property", {**drop_prop[2], **constant})
        rename_prop = (
            "update",
            "ci_property",
            {
                "ciName": source_type,
                "oldValue": property_name,
                "newValue": choice("pqr"),
            },
        )
        action = choice(
            [
                rename,
                rename,
                copy,
                copy,
                copy,
                delete,
                drop_prop,
                add_prop,
                add_prop,
                add_prop,
                rename_prop,
                rename_prop,
            ]
        )
        actions.append(dict(zip(("action", "type", "properties"), action)))
    return json.dumps({"systemType": "entity", "actions": actions})


def test_unknown_columns_pass_through(spark):
    extra_columns = {"odd.name": lit("kept"), "status": lit(1)}
    repo = {
        "entities": create_table_df(spark, "entities", [(1, "A")]).withColumns(
            extra_columns
        ),
        "entity_properties": create_table_df(
            spark, "entity_properties", [(5, 1, "p")]
        ).withColumns(extra_columns),
    }
    mapping = Mapping.of(
        CopyEntities("A", "B", "-2"),
        AddProperty("B", "n", "x", Kind.STRING),
        RenameProperty("A", "p", "q"),
    )
    migration = apply_migration(repo, mapping)
    entities_df, properties_df = migration.tables.values()
    assert_rows_equal(
        entities_df.select("id", "`odd.name`"), [(1, "kept"), (2, "kept")]
    )
    assert_rows_equal(
        properties_df.select("name", "`odd.name`"), [("q", "kept"), ("n", None)]
    )
    assert deduplicate_properties(properties_df).columns == [
        *properties_df.columns,
        "n_removed",
    ]
    for name, df in migration.tables.items():
        assert df.dtypes == repo[name].dtypes
        assert_rows_equal(merge_changes(repo[name], migration.changeset(name)), df)


def test_broken_links_reports_reused_id_of_deleted_entity(spark):
    entities_df = create_table_df(
        spark, "entities", [(1, "Child", "c", "/p/c", 2), (2, "Parent")]
    )
    mapping = Mapping.of(DeleteEntities("Parent"), CopyEntities("Child", "Twin", "-2"))
    links_df = broken_links(entities_df, mapping).select(
        "id", "type", "target_id", "problem"
    )
    assert_rows_equal(links_df, [(1, "Child", 2, "rebound"), (2, "Twin", 2, "rebound")])


def test_merge_changes_is_idempotent(spark):
    before_df = create_table_df(
        spark, "entities", [(1, "A"), (2, None), (3, "C"), (4, None)]
    )
    after_df = create_table_df(
        spark, "entities", [(1, None, "x"), (2, None), (3, "C "), (5, None)]
    )
    changes_df = diff_tables(before_df, after_df)
    assert_rows_equal(
        changes_df.select("op"), [("update",), ("update",), ("delete",), ("insert",)]
    )
    assert_rows_equal(
        changes_df.select("id", "changed_columns").dropna(),
        [(1, "type,name"), (3, "type")],
    )
    assert_rows_equal(
        merge_changes(merge_changes(before_df, changes_df), changes_df), after_df
    )


def test_remap_types_resolves_long_rename_chain(spark):
    entities_df = create_table_df(
        spark, "entities", [(1, "t0"), (2, "t700"), (3, "T0"), (4, None)]
    )
    renamed_df = remap_types(entities_df, [(f"t{n}", f"t{n + 1}") for n in range(1000)])
    assert_rows_equal(
        renamed_df.select("id", "type"),
        [(1, "t1000"), (2, "t1000"), (3, "T0"), (4, None)],
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_ids_are_consecutive_regardless_of_partitioning(spark, configure, partitions):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        spark.range(2000)
        .selectExpr("string(id * id * id) AS source")
        .repartition(partitions)
    )
    result_df = assign_ids(
        df, create_table_df(spark, "entities", [(-4,), (2**40,)]), "source"
    )
    sorted_sources = sorted(str(n**3) for n in range(2000))
    assert_rows_equal(
        result_df.select("id", "source"), enumerate(sorted_sources, 2**40 + 1)
    )
    assert len(result_df.inputFiles()) > 1


def test_ids_start_from_zero_in_empty_table(spark):
    entities_df = create_table_df(spark, "entities", [(9, "A"), (4, "A"), (6, "B")])
    result_df = add_property(
        entities_df,
        create_table_df(spark, "entity_properties", []),
        "A",
        "p",
        "",
        Kind.STRING,
    )
    assert_rows_equal(
        result_df.select("id", "entity_id", "string_value"), [(0, 4, ""), (1, 9, "")]
    )


def test_copying_unused_type_is_noop(spark):
    entities_df = create_table_df(spark, "entities", [(1, "A")])
    assert_rows_equal(copy_entities(entities_df, "B", "C", "-2"), entities_df)


@pytest.mark.parametrize(("if_absent", "n_rows"), [(False, 5), (True, 2)])
def test_add_property_is_idempotent_only_with_if_absent(spark, if_absent, n_rows):
    entities_df = create_table_df(spark, "entities", [(1, "A"), (2, "A")])
    properties_df = create_table_df(spark, "entity_properties", [(1, 1, "p")])
    for _ in range(2):
        properties_df = add_property(
            entities_df, properties_df, "A", "p", "1", Kind.INTEGER, if_absent=if_absent
        )
    assert properties_df.count() == n_rows
