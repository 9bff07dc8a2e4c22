"""Add, rename, delete and deduplicate entity properties."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, min_by, try_element_at

from typeshift.functions.values import Kind
from typeshift.operators.entities import get_entity_ids_by_type
from typeshift.operators.ids import assign_ids
from typeshift.operators.joins import lookup_join, materialize_lookup
from typeshift.plans.actions import (
    AddProperty,
    DeleteProperty,
    RenameProperty,
    Step,
    numbered,
)
from typeshift.plans.routes import (
    Route,
    resolve_property_route,
    build_property_routes,
    build_type_routes,
)
from typeshift.runtime import nested_literal, map_literal, quoted, union_all
from typeshift.schema import VALUE_COLUMNS

# Whether an entity is deleted, plus the outcome for each of its properties referenced by a step.
_OWNER_OUTCOME_SCHEMA = (
    "struct<deleted:boolean,named:map<string,struct<name:string,deleted:boolean>>>"
)


class PropertyOwners(NamedTuple):
    """Entities whose properties change. ``ids`` maps ``entity_id`` to an index into ``routes``."""

    ids: DataFrame
    routes: list[Route]

    @property
    def property_names(self) -> list[str]:
        """The existing property names that any step renames or deletes."""
        return sorted(
            {name for route in self.routes for name in build_property_routes(route)}
        )

    def cohort_tests(self) -> list[tuple[Column, Route]]:
        """Return ``(predicate, route)`` per property route, matching on ``_route`` and ``name``."""
        cases = []
        for route_index, owner_route in enumerate(self.routes):
            matches_owner, routes_by_name = col(
                "_route"
            ) == route_index, build_property_routes(owner_route)
            cases += [
                (matches_owner & (col("name") == name), route)
                for name, route in routes_by_name.items()
            ]
            if owner_route.deleted:
                is_unreferenced = (
                    ~col("name").isin(list(routes_by_name)).eqNullSafe(True)
                )
                cases.append(
                    (
                        matches_owner & is_unreferenced,
                        resolve_property_route(owner_route, None),
                    )
                )
        return cases


def add_properties(
    entities: DataFrame,
    properties: DataFrame,
    type_name: str,
    constants: Sequence[tuple[str, str, Kind]],
) -> DataFrame:
    """Append a property row per ``(name, text, kind)`` for every entity of the given type.

    Rows are added even if the entity already has a property with that name. New ids are ordered by
    constant, then by entity id, as if the constants had been added sequentially.
    """
    actions = [AddProperty(type_name, *constant) for constant in constants]
    return _append_properties(
        properties, get_entity_ids_by_type(entities, type_name), actions
    )


def add_property(
    entities: DataFrame,
    properties: DataFrame,
    type_name: str,
    name: str,
    text: str,
    kind: Kind,
    *,
    if_absent: bool = False,
) -> DataFrame:
    """Append one constant property to every entity of the given type.

    With ``if_absent``, entities that already have the property are skipped, which makes the call
    idempotent.
    """
    action = AddProperty(type_name, name, text, kind)
    entity_ids = get_entity_ids_by_type(entities, type_name)
    if if_absent:
        ids_with_property = (
            properties.filter(col("name") == name).select("entity_id").distinct()
        )
        entity_ids = entity_ids.join(ids_with_property, "entity_id", "left_anti")
    return _append_properties(properties, entity_ids, [action])


def rename_property(
    entities: DataFrame,
    properties: DataFrame,
    type_name: str,
    old_name: str,
    new_name: str,
) -> DataFrame:
    """Rename a property on entities of the given type, even if ``new_name`` already exists."""
    return apply_property_changes(
        entities, properties, numbered([RenameProperty(type_name, old_name, new_name)])
    )


def delete_property(
    entities: DataFrame, properties: DataFrame, type_name: str, name: str
) -> DataFrame:
    """Delete all rows of a property from entities of the given type."""
    return apply_property_changes(
        entities, properties, numbered([DeleteProperty(type_name, name)])
    )


def apply_property_changes(
    entities: DataFrame, properties: DataFrame, steps: Sequence[Step]
) -> DataFrame:
    """Apply all renames and deletes in ``steps`` to existing property rows with a single join."""
    return apply_marked_changes(
        mark_property_changes(properties, find_property_owners(entities, steps)), "name"
    )


def find_property_owners(entities: DataFrame, steps: Sequence[Step]) -> PropertyOwners:
    """Return the entities whose existing properties are renamed or deleted by ``steps``."""
    routes = {
        source_type: r
        for source_type, r in build_type_routes(steps).items()
        if r.changes_properties
    }
    route_index_by_type = map_literal(
        {source_type: i for i, source_type in enumerate(routes)}, "int"
    )
    ids = entities.filter(col("type").isin(list(routes))).select(
        expr("id AS entity_id"),
        try_element_at(route_index_by_type, "type").alias("_route"),
    )
    return PropertyOwners(
        materialize_lookup(ids, "owners") if routes else ids, list(routes.values())
    )


def mark_property_changes(properties: DataFrame, owners: PropertyOwners) -> DataFrame:
    """Add the ``_final`` name and a ``_deleted`` flag to each property row."""
    return resolve_property_routes(with_owner_routes(properties, owners), owners)


def with_owner_routes(properties: DataFrame, owners: PropertyOwners) -> DataFrame:
    """Join the owner's ``_route`` onto rows that a step may change. No-op without routes."""
    if not owners.routes:
        return properties
    deletes_owners = any(route.deleted for route in owners.routes)
    lookup_filter = None if deletes_owners else col("name").isin(owners.property_names)
    return lookup_join(
        properties, owners.ids, "entity_id", only=lookup_filter, screen=deletes_owners
    )


def resolve_property_routes(properties: DataFrame, owners: PropertyOwners) -> DataFrame:
    """Replace ``_route`` with the marker columns described in ``mark_property_changes``."""
    if not owners.routes:
        return properties.withColumns({"_final": col("name"), "_deleted": lit(False)})
    outcomes = []
    for owner_route in owners.routes:
        property_routes = build_property_routes(owner_route).items()
        outcomes_by_name = {
            name: {"name": route.end, "deleted": route.deleted}
            for name, route in property_routes
        }
        outcomes.append({"deleted": owner_route.deleted, "named": outcomes_by_name})
    return (
        properties.withColumn(
            "_owner",
            get(nested_literal(outcomes, f"array<{_OWNER_OUTCOME_SCHEMA}>"), "_route"),
        )
        .selectExpr("*", "try_element_at(_owner.named, name) AS _own")
        .selectExpr(
            "* EXCEPT (_route, _owner, _own)",
            "coalesce(_own.name, name) AS _final",
            "coalesce(_owner.deleted OR _own.deleted, false) AS _deleted",
        )
    )


def apply_marked_changes(marked_df: DataFrame, column: str) -> DataFrame:
    """Drop rows flagged ``_deleted``, set ``column`` to ``_final`` and remove both markers."""
    remaining_df = marked_df.filter("NOT _deleted")
    return remaining_df.withColumn(column, col("_final")).drop("_final", "_deleted")


def deduplicate_properties(properties: DataFrame) -> DataFrame:
    """Deduplicate on entity, name and values, keeping the row with the smallest id.

    Rows with a null ``entity_id`` are all kept. ``n_removed`` counts each row's dropped duplicates.
    """
    dedup_keys = ["entity_id", "name", *VALUE_COLUMNS]
    other_columns = [
        column for column in properties.columns if column not in ("id", *dedup_keys)
    ]
    return (
        properties.groupBy(*dedup_keys, expr("if(entity_id IS NULL, id, NULL)"))
        .agg(
            expr("min(id) AS id"),
            expr("count(*) - 1 AS n_removed"),
            *(min_by(quoted(column), "id").alias(column) for column in other_columns),
        )
        .select(*map(quoted, properties.columns), "n_removed")
    )


def with_property_counts(entities: DataFrame, properties: DataFrame) -> DataFrame:
    """Add each entity's ``n_properties`` and ``max_property_id`` (null if it has no properties)."""
    counts = properties.groupBy(expr("entity_id AS id")).agg(
        expr("count(*) AS n_properties"), expr("max(id) AS max_property_id")
    )
    return entities.join(counts, "id", "left").fillna(0, "n_properties")


def _append_properties(
    properties: DataFrame, owners: DataFrame, actions: list[AddProperty]
) -> DataFrame:
    owners = assign_ids(owners, properties, "entity_id")
    n_owners = owners.count() if len(actions) > 1 else 0
    column_types = dict(properties.dtypes)
    new_property_dfs = (
        owners.withColumns(
            {
                "id": expr(f"id + {position * n_owners}"),
                "name": lit(action.name),
                action.kind.value: lit(str(action.value)).cast(
                    column_types[action.kind.value]
                ),
            }
        )
        for position, action in enumerate(actions)
    )
    return union_all([properties, *new_property_dfs])
