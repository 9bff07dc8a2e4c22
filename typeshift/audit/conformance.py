"""Validate stored records against the type declarations of the new plugins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
)

from typeshift.operators.declarations import (
    EXPECTED_JSON_KIND,
    explode_declarations,
    get_declared_types,
)
from typeshift.operators.joins import lookup_join
from typeshift.runtime import map_literal, union_all
from typeshift.schema import ENTITIES, VALUE_COLUMNS, Repository

# The plugin type category that each table's type column must reference.
CATEGORIES = {
    ENTITIES: "entity",
    "configurations": "configuration",
    "tasks": "task",
    "archive_tasks": "task",
}
SCRIPT_COLUMNS = ("script_type", "field_kinds")


def count_undeclared_types(
    before: Repository, after: Repository, plugin_types: DataFrame
) -> DataFrame:
    """Count rows per table and undeclared type (including null) before and after migration."""

    def count_for_table(table: str) -> DataFrame:
        return (
            before[table]
            .selectExpr("type", "false AS migrated")
            .union(after[table].selectExpr("type", "true"))
            .groupBy("type")
            .agg(
                expr("count_if(NOT migrated) AS rows_before"),
                expr("count_if(migrated) AS rows_after"),
            )
            .join(
                get_declared_types(plugin_types, CATEGORIES[table]), "type", "left_anti"
            )
            .selectExpr(f"'{table}' AS table_name", "*")
        )

    return union_all(count_for_table(table) for table in CATEGORIES if table in before)


def find_property_violations(
    entities: DataFrame, properties: DataFrame, plugin_types: DataFrame
) -> DataFrame:
    """Find properties that violate their entity type's declaration.

    ``problem`` is ``missing``, ``undeclared`` or ``wrong_kind``, and ``n_rows`` counts the
    invalid rows. Entities of undeclared types are skipped.
    """
    declarations = explode_declarations(plugin_types, "entity")
    declared_entities = entities.join(
        get_declared_types(plugin_types, "entity"), "type", "left_semi"
    )
    declared_entities = declared_entities.selectExpr("id AS entity_id", "type")
    flagged_properties = properties.selectExpr(
        "*", *(f"{c} IS NOT NULL AS has_{c}" for c in VALUE_COLUMNS)
    )
    kind_mismatch = " OR ".join(f"(has_{c} AND kind <> '{c}')" for c in VALUE_COLUMNS)
    # Valid rows of optional properties do not affect the result, so drop them before the shuffle.
    stored_properties = (
        lookup_join(flagged_properties, declared_entities, "entity_id", how="inner")
        .join(declarations, ["type", "name"], "left")
        .withColumn("offends", expr(f"kind IS NULL OR {kind_mismatch}"))
        .filter("offends OR required")
        .select("entity_id", "name", "type", "kind", "offends")
    )
    required_properties = declared_entities.join(
        declarations.filter("required"), "type"
    ).drop("required")
    problem_expr = """CASE WHEN n_stored = 0 THEN 'missing'
                      WHEN kind IS NULL THEN 'undeclared'
                      ELSE 'wrong_kind' END AS problem"""
    return (
        union_all([stored_properties, required_properties])
        .groupBy("entity_id", "name", "type", "kind")
        .agg(expr("count(offends) AS n_stored"), expr("count_if(offends) AS n_rows"))
        .filter("n_stored = 0 OR n_rows > 0")
        .selectExpr("entity_id", "name", "type", problem_expr, "n_rows")
    )


def find_script_violations(tasks: DataFrame, plugin_types: DataFrame) -> DataFrame:
    """Find fields that violate their task type's declaration and count the affected scripts.

    ``tasks`` has the ``SCRIPT_COLUMNS`` of stored or migrated releases, from ``flatten_tasks`` or
    ``migrated_tasks``. ``problem`` is ``missing``, ``undeclared`` or ``wrong_kind``. A field set
    to JSON null is treated as absent.
    """
    expected_kinds = map_literal(EXPECTED_JSON_KIND, "string")

    def build_rule(declaration: Column) -> Column:
        kind = try_element_at(expected_kinds, declaration["kind"])
        return struct(kind.alias("kind"), declaration["required"].alias("required"))

    rules = get_declared_types(plugin_types, "task").select(
        col("type").alias("script_type"),
        map_from_arrays("declared.name", transform("declared", build_rule)).alias(
            "rules"
        ),
    )
    validation_expr = """explode(map_zip_with(
        map_filter(field_kinds, (field, kind) -> field <> 'type' AND kind <> 'null'),
        rules,
        (field, kind, rule) -> CASE WHEN kind IS NULL THEN if(rule.required, 'missing', NULL)
                                    WHEN rule IS NULL THEN 'undeclared'
                                    WHEN NOT (kind <=> rule.kind) THEN 'wrong_kind' END
    )) AS (field, problem)"""
    return (
        tasks.join(rules, "script_type")
        .selectExpr("script_type AS type", "release_id", validation_expr)
        .filter("problem IS NOT NULL")
        .groupBy("type", "field", "problem")
        .agg(
            expr("count(*) AS n_scripts"),
            expr("count(DISTINCT release_id) AS n_releases"),
        )
    )
