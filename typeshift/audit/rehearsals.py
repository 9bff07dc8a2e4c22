"""Trying a migration without publishing it, to find the harm that it would do."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_replace,
    struct,
)

from typeshift.migrations.entity import EntityMigration
from typeshift.operators.entities import final_type
from typeshift.operators.joins import lookup
from typeshift.operators.trials import changed_tasks
from typeshift.plans.actions import (
    AddProperty,
    Mapping,
    RenameProperty,
    RenameType,
    numbered,
)
from typeshift.plans.routes import type_routes
from typeshift.runtime import local_table, materialize, union_all
from typeshift.schema import ENTITIES, VALUE_COLUMNS, Repository, session_of


def path_collisions(entities: DataFrame, type_name: str, suffix: str) -> DataFrame:
    """The entities of a type whose clones would share a path with an entity or another clone."""
    new_path = concat("path", lit(suffix)).alias("new_path")
    sources = entities.filter(col("type") == type_name).select(
        expr("id AS source_id"), new_path
    )
    sources = sources.filter("new_path IS NOT NULL")
    existing = entities.filter(col("path").endswith(suffix)).selectExpr(
        "id", "path AS new_path"
    )
    contested = (
        union_all([sources, existing])
        .groupBy("new_path")
        .agg(
            expr("count(id) AS n_existing"),
            expr("min(id) AS first_existing_id"),
            expr("count(source_id) AS n_clones"),
        )
        .filter("n_clones > 0 AND n_clones + n_existing > 1")
    )
    return lookup(sources, contested, "new_path", row_id="source_id", how="inner")


def name_collisions(repo: Repository, mapping: Mapping) -> DataFrame:
    """The entities and property names on which ``mapping`` brings rows of several origins together.

    A row's origin is its stored name, or the step that adds it. A list that merely repeats its
    name is thus no collision.
    """
    migration = EntityMigration(repo, mapping)
    landing = [step.action.name for step in mapping.steps_of(AddProperty)]
    landing += [step.action.new_name for step in mapping.steps_of(RenameProperty)]
    collisions = (
        migration.properties_with_origin()
        .filter(col("name").isin(landing))
        .groupBy("entity_id", "name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT struct(_stored_name, _step)) AS n_origins"),
            count_distinct(struct(*VALUE_COLUMNS)).alias("n_values"),
        )
        .filter("n_origins > 1")
    )
    owners = migration.tables[ENTITIES].selectExpr("id AS entity_id", "type")
    return collisions.join(owners, "entity_id").select(
        "entity_id", "name", "type", "n_rows", "n_origins", "n_values"
    )


def broken_links(entities: DataFrame, mapping: Mapping) -> DataFrame:
    """The ``parent_id`` and ``secured_ci`` links to entities that ``mapping`` deletes.

    ``problem`` is ``dangling``, or ``rebound`` if a later copy gives the freed id out again, so
    that the link silently points at an unrelated entity.
    """
    doomed = [
        start for start, route in type_routes(mapping.steps).items() if route.deleted
    ]
    after = EntityMigration({ENTITIES: entities}, mapping).tables[ENTITIES]
    problem = "if(reused, 'rebound', 'dangling') AS problem"
    deleted = (
        entities.filter(col("type").isin(doomed))
        .join(after.selectExpr("id", "true AS reused"), "id", "left")
        .selectExpr("id AS target_id", "type AS target_type", problem)
    )
    links = after.unpivot(
        ["id", "type"], ["parent_id", "secured_ci"], "column_name", "target_id"
    )
    return lookup(links, materialize(deleted, "deleted"), "target_id", how="inner")


def near_misses(repo: Repository, mapping: Mapping) -> DataFrame:
    """Stored types that no action matches, though one would if case and padding did not count.

    A database with a lenient collation treats such rows as having the mapped type, so they are
    easy to overlook. Each needs an action of its own.
    """

    def loosely(column: str) -> Column:
        return lower(regexp_replace(column, r"^\s+|\s+$", "")).alias("loose")

    addressed = {
        (table, type_name)
        for action in mapping.actions
        for type_name in action.types
        for table in (action.tables if mapping.system == "document" else [ENTITIES])
    }
    mapped = local_table(
        session_of(repo), sorted(addressed), "table_name string, type string"
    )
    stored = union_all(
        rows.groupBy(lit(name).alias("table_name"), "type").agg(
            expr("count(*) AS n_rows")
        )
        for name, rows in repo.items()
    )
    intended = mapped.select("table_name", loosely("type"), expr("type AS mapped_type"))
    return (
        stored.join(broadcast(mapped), ["table_name", "type"], "left_anti")
        .select("*", loosely("type"))
        .join(broadcast(intended), ["table_name", "loose"])
        .select("table_name", "type", "mapped_type", "n_rows")
    )


def second_run_damage(
    releases: DataFrame, index: DataFrame, mapping: Mapping
) -> DataFrame:
    """The releases that running ``mapping`` a second time would change again.

    Key order does not count as a change. ``json_twice`` is the text after the second run.
    """
    twice = mapping.then(mapping)
    first_run = len(mapping.steps)
    damaged = changed_tasks(
        releases, index, twice, "sorted_json", since=first_run, with_text=True
    )
    return damaged.selectExpr(
        "release_id", "size(changes) AS n_tasks_changed", "json AS json_twice"
    )


def irreversible_renames(entities: DataFrame, mapping: Mapping) -> DataFrame:
    """The entities whose type does not come back when a mapping of renames is run in reverse."""
    mapping.require_only(RenameType)
    backwards = numbered(
        RenameType(a.new_type, a.type) for a in reversed(mapping.actions)
    )
    mentioned = [
        name for action in mapping.actions for name in (action.type, action.new_type)
    ]
    return (
        entities.filter(col("type").isin(mentioned))
        .selectExpr("id", "type AS original_type")
        .withColumn(
            "moved_type", final_type(type_routes(mapping.steps), "original_type")
        )
        .withColumn("restored_type", final_type(type_routes(backwards), "moved_type"))
        .filter("restored_type <> original_type")
    )
