"""Successor suggestions for entity types that the new plugins do not declare."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, row_number

from typeshift.operators.declarations import get_declared_types
from typeshift.operators.joins import lookup_join
from typeshift.runtime import materialize


def suggest_successors(
    entities: DataFrame, properties: DataFrame, plugin_types: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the declared types by property name similarity to each undeclared type.

    A type's common property names are those present in at least half of its entities.
    ``similarity`` is the Jaccard index of these and a candidate's declared names. Only types that
    share at least one name are compared.
    """
    retired_entities = entities.join(
        get_declared_types(plugin_types, "entity"), "type", "left_anti"
    )
    retired_entities = retired_entities.selectExpr(
        "id AS entity_id", "type AS old_type"
    ).dropna()
    property_names = properties.select("id", "entity_id", "name").filter(
        "name IS NOT NULL"
    )
    common_names = materialize(
        lookup_join(property_names, retired_entities, "entity_id", how="inner")
        .groupBy("old_type", "name")
        .agg(expr("count(DISTINCT entity_id) AS n_entities"))
        .join(retired_entities.groupBy("old_type").count(), "old_type")
        .filter("2 * n_entities >= count")
        .select("old_type", "name"),
        "usual-names",
    )
    candidates = (
        plugin_types.filter("category = 'entity'")
        .selectExpr(
            "type AS new_type", "array_distinct(array_compact(declared.name)) AS names"
        )
        .selectExpr("new_type", "size(names) AS n_declared", "explode(names) AS name")
    )
    rank_window = Window.partitionBy("old_type").orderBy(desc("similarity"), "new_type")
    return (
        common_names.join(broadcast(candidates), "name")
        .groupBy("old_type", "new_type", "n_declared")
        .agg(expr("int(count(*)) AS n_shared"))
        .join(
            common_names.groupBy("old_type").agg(expr("count(*) AS n_usual")),
            "old_type",
        )
        .withColumn("similarity", expr("n_shared / (n_usual + n_declared - n_shared)"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {top_n}")
        .select("old_type", "rank", "new_type", "n_shared", "similarity")
    )
