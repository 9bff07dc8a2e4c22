"""Rename, copy and delete entities by type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, try_element_at

from typeshift.operators.ids import assign_ids
from typeshift.operators.joins import lookup_join, materialize_lookup
from typeshift.operators.renames import apply_renames
from typeshift.plans.routes import Route
from typeshift.runtime import map_literal, create_local_table

# Spark scans a map literal linearly, so longer rename lists use a join instead.
MAX_INLINE_RENAMES = 200


def rename_type(entities: DataFrame, old_type: str, new_type: str) -> DataFrame:
    """Replace ``old_type`` with ``new_type`` in the ``type`` column."""
    return entities.replace(old_type, new_type, subset="type")


def remap_types(
    entities: DataFrame, renames: Iterable[tuple[str, str]] | DataFrame
) -> DataFrame:
    """Apply ``(old_type, new_type)`` renames in order, using a single lookup per row.

    Renames chain: A to B followed by B to C maps both A and B to C. ``renames`` can also be a
    DataFrame (step, old_type, new_type), which is resolved with joins.
    """
    if isinstance(renames, DataFrame):
        return apply_renames(entities, renames, counted_in="_n_renames").drop(
            "_n_renames"
        )
    final_types = {}
    for old_type, new_type in reversed(list(renames)):
        final_types[old_type] = final_types.get(new_type, new_type)
    if len(final_types) <= MAX_INLINE_RENAMES:
        return entities.withColumn("type", _replace_values("type", final_types))
    type_lookup = create_local_table(
        entities.sparkSession, list(final_types.items()), "type string, _final string"
    )
    joined = lookup_join(entities, type_lookup, "type", screen=True)
    return joined.withColumn("type", coalesce("_final", "type")).drop("_final")


def final_type(routes: dict[str, Route], column: str = "type") -> Column:
    """Map the type in ``column`` to its route's final type. Types without a route are unchanged."""
    return _replace_values(
        column,
        {
            old_type: route.end
            for old_type, route in routes.items()
            if route.end != old_type
        },
    )


def copy_entities(
    entities: DataFrame, old_type: str, new_type: str, suffix: str
) -> DataFrame:
    """Append a clone of each entity of ``old_type``, without its properties or children."""
    return entities.unionByName(
        clone_entities(entities, old_type, new_type, suffix).drop("source_id")
    )


def clone_entities(
    entities: DataFrame, old_type: str, new_type: str, suffix: str
) -> DataFrame:
    """Return clones of the entities of ``old_type``, each with its original's id in ``source_id``.

    Each clone gets ``new_type``, a new id, and ``suffix`` appended to its name and path.
    """
    sources = entities.filter(col("type") == old_type).withColumn(
        "source_id", col("id")
    )
    return assign_ids(
        as_clones(sources, lit(new_type), lit(suffix)), entities, "source_id"
    )


def as_clones(sources: DataFrame, new_type: Column, suffix: Column) -> DataFrame:
    """Retype rows and append ``suffix`` to their names and paths. A null name or path stays null."""
    return sources.withColumns(
        {
            "type": new_type,
            "name": concat("name", suffix),
            "path": concat("path", suffix),
        }
    )


def clone_properties(properties: DataFrame, clones: DataFrame) -> DataFrame:
    """Return new property rows for ``clones``, copied from their source entities.

    Each row has a new id, and the id of the row it was copied from in ``source_id``.
    """
    clone_ids = clones.selectExpr("source_id AS entity_id", "id AS _clone_id")
    cloned_properties = (
        lookup_join(properties, clone_ids, "entity_id", how="inner")
        .withColumns({"entity_id": col("_clone_id"), "source_id": col("id")})
        .drop("_clone_id")
    )
    return assign_ids(cloned_properties, properties, "source_id")


def delete_entities(
    entities: DataFrame, properties: DataFrame, type_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return both tables without the entities of a type and their properties. Children are kept."""
    ids_to_delete = materialize_lookup(
        get_entity_ids_by_type(entities, type_name), "deleted"
    )
    return (
        entities.filter(~col("type").eqNullSafe(type_name)),
        lookup_join(
            properties, ids_to_delete, "entity_id", how="left_anti", screen=True
        ),
    )


def get_entity_ids_by_type(entities: DataFrame, type_name: str) -> DataFrame:
    """Return the ids of the entities of a type, in the column ``entity_id``."""
    return entities.filter(col("type") == type_name).selectExpr("id AS entity_id")


def _replace_values(column: str, replacements: dict[str, str]) -> Column:
    return coalesce(try_element_at(map_literal(replacements, "string"), column), column)
