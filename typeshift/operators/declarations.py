"""Lookup tables of the installed plugins' type declarations, for joining to stored rows.

``plugin_types`` has one row per declared type. Its size depends on the plugins rather than the
data volume, so these DataFrames are broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline

from typeshift.functions.values import Kind

# The JSON kind expected for each declared kind.
EXPECTED_JSON_KIND = {
    Kind.STRING: "string",
    Kind.BOOLEAN: "boolean",
    Kind.INTEGER: "number",
    Kind.DATE: "string",
    Kind.OBJECT: "object",
    Kind.LIST: "array",
}


def get_declared_types(plugin_types: DataFrame, category: str) -> DataFrame:
    """Return each ``type`` in a category with its ``declared`` array.

    Declarations without a name or kind are dropped. The rest are deduplicated by name, keeping
    the first.
    """
    drop_incomplete_sql = (
        "filter(declared, d -> d.name IS NOT NULL AND d.kind IS NOT NULL) AS declared"
    )
    deduplicate_sql = "filter(declared, (d, i) -> array_position(declared.name, d.name) = i + 1) AS declared"
    types = plugin_types.filter(col("category") == category)
    return broadcast(
        types.selectExpr("type", drop_incomplete_sql).selectExpr(
            "type", deduplicate_sql
        )
    )


def explode_declarations(plugin_types: DataFrame, category: str) -> DataFrame:
    """Return one row per declared property or field: ``type``, ``name``, ``kind``, ``required``."""
    declarations = get_declared_types(plugin_types, category).select(
        "type", inline("declared")
    )
    return broadcast(declarations.fillna(False, "required"))
