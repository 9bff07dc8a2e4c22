"""Collation-aware matching of type and property names in a mapping.

Names match exactly by default. Many databases ignore case, accents or trailing spaces, and a
mapping tested against one relies on that behavior. A single collated join finds the stored
spelling variants of each name. The migration itself still uses binary comparison, which preserves
predicate pushdown.
"""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collate, lit

from typeshift.errors import JVM_ERRORS, MappingError
from typeshift.plans.actions import Action, Mapping, Step
from typeshift.plans.routes import PROPERTY_CHANGES
from typeshift.runtime import create_local_table, union_all
from typeshift.schema import (
    ENTITIES,
    INDEX_TABLES,
    PROPERTIES,
    Repository,
    get_spark_session,
)

# Spelling variants are embedded in the mapping, so reject mappings that would exceed this limit.
MAX_SPELLINGS = 50_000

_MATCHED_COLUMNS = {
    "entity": {ENTITIES: "type", PROPERTIES: "name"},
    "document": dict.fromkeys(("configurations", *INDEX_TABLES), "type"),
}
_NAMING_FIELDS = ("type", "new_type", "name", "new_name")


def under_collation(mapping: Mapping, repo: Repository, collation: str) -> Mapping:
    """Return a copy of ``mapping`` that matches types and property names using ``collation``.

    ``collation`` is a Spark collation, such as ``UTF8_BINARY_RTRIM`` to ignore trailing spaces,
    ``UTF8_LCASE_RTRIM`` to also ignore case, or ``UNICODE_CI_AI`` to ignore case and accents. The
    result can be previewed, run or written back like any mapping. The collation applies both to
    names in ``repo`` and to names written by earlier steps. Rows that are not renamed keep their
    original spelling.

    As in a database, the collation only applies to columns, so types inside payloads still match
    exactly. Run ``repair_spellings`` first to handle misspelled types in payloads.
    """
    spark = get_spark_session(repo)
    action_attrs = (vars(action) for action in mapping.actions)
    names = {
        attrs[field]
        for attrs in action_attrs
        for field in _NAMING_FIELDS
        if field in attrs
    }
    names_df = create_local_table(spark, [(name,) for name in names], "name string")
    columns = _MATCHED_COLUMNS[mapping.system].items()
    stored_dfs = [
        repo[table].select(col(column).alias("spelling"))
        for table, column in columns
        if table in repo
        and (table != PROPERTIES or mapping.steps_of(*PROPERTY_CHANGES))
    ]
    variants = _find_equivalent_spellings(
        names_df, union_all([names_df.toDF("spelling"), *stored_dfs]), collation
    )

    def add_variants(action: Action) -> Action:
        name_variants = (
            variants[action.name] if isinstance(action, PROPERTY_CHANGES) else ()
        )
        return replace(
            action, alike_types=variants[action.type], alike_names=name_variants
        )

    steps = tuple(
        Step(number, add_variants(action)) for number, action in mapping.steps
    )
    return replace(mapping, steps=steps, collation=collation.upper())


def collated(spark: SparkSession, column: str, collation: str) -> Column:
    """Apply ``collation`` to ``column``, failing fast if Spark does not recognize it."""
    try:
        spark.range(0).select(collate(lit(""), collation))
    except JVM_ERRORS:
        raise MappingError(f"there is no collation {collation!r}") from None
    return collate(column, collation)


def _find_equivalent_spellings(
    names_df: DataFrame, spellings_df: DataFrame, collation: str
) -> dict[str, tuple[str, ...]]:
    """Map each name to its spelling variants, deduplicating spellings before the collated join."""
    spark = names_df.sparkSession
    variants = defaultdict(list)
    join_condition = collated(spark, "spelling", collation) == collated(
        spark, "name", collation
    )
    matches_df = (
        spellings_df.distinct()
        .join(broadcast(names_df), join_condition)
        .filter("spelling <> name")
    )
    rows = matches_df.limit(MAX_SPELLINGS + 1).collect()
    if len(rows) > MAX_SPELLINGS:
        raise MappingError(
            f"over {MAX_SPELLINGS} spellings match; repair the spellings first"
        )
    for spelling, name in sorted(rows):
        variants[name].append(spelling)
    return defaultdict(
        tuple, {name: tuple(spellings) for name, spellings in variants.items()}
    )
