"""Generate all clones and properties inserted by an entity mapping from a single ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from typeshift.operators.entities import as_clones
from typeshift.operators.ids import number_rows
from typeshift.plans.cohorts import Cohort
from typeshift.runtime import create_local_table
from typeshift.schema import ENTITIES, PROPERTIES, VALUE_SCHEMA, Repository


def new_rows(entities_df: DataFrame, cohorts: Sequence[Cohort]) -> Repository:
    """Build the rows of the inserted ``cohorts`` by table, tagged with the inserting ``_step``.

    Each new row is derived from one existing entity. Its id is the cohort's first id plus the rank
    of that entity among the cohort's source entities.
    """
    if not cohorts:
        return {}
    clone_cohorts = [cohort for cohort in cohorts if cohort.table == ENTITIES]
    property_cohorts = [cohort for cohort in cohorts if cohort.table == PROPERTIES]
    offsets = _compute_source_offsets(cohorts)
    sources_df = _rank_sources(
        entities_df if clone_cohorts else entities_df.select("id", "type"), offsets
    )

    def expand_cohorts(df: DataFrame, details: list[tuple], schema: str) -> DataFrame:
        """Return one row per cohort and source entity, including the cohort's ``details``."""
        inserts_df = create_local_table(
            df.sparkSession,
            [
                (offsets[c.source_types], c.added_by.number, c.first_id, *values)
                for c, *values in details
            ],
            f"_source bigint, _step int, _first_id bigint, {schema}",
        )
        expanded_df = df.join(broadcast(inserts_df), "_source")
        return expanded_df.withColumn("id", expr("_first_id + _rank")).drop(
            "_source", "_first_id"
        )

    tables = {}
    if clone_cohorts:
        details = [
            (cohort, cohort.route.end, cohort.suffix) for cohort in clone_cohorts
        ]
        df = expand_cohorts(sources_df, details, "_type string, _suffix string")
        df = as_clones(df, col("_type"), col("_suffix"))
        tables[ENTITIES] = df.drop("_type", "_suffix", "_rank")
    if property_cohorts:
        details = [
            (c, c.owner_first_id, c.route.end, *c.added_by.action.cells)
            for c in property_cohorts
        ]
        owners_df = sources_df.selectExpr("id AS entity_id", "_source", "_rank")
        df = expand_cohorts(
            owners_df, details, f"_first_clone bigint, name string, {VALUE_SCHEMA}"
        )
        df = df.withColumn(
            "entity_id", expr("coalesce(_first_clone + _rank, entity_id)")
        )
        tables[PROPERTIES] = df.drop("_first_clone", "_rank")
    return tables


def _compute_source_offsets(cohorts: Sequence[Cohort]) -> dict[frozenset, int]:
    """Return the starting row offset of each distinct source set when the sets are concatenated."""
    offsets, next_offset = {}, 0
    for cohort in cohorts:
        if cohort.source_types not in offsets:
            offsets[cohort.source_types] = next_offset
            next_offset += cohort.n_rows
    return offsets


def _rank_sources(entities_df: DataFrame, offsets: dict[frozenset, int]) -> DataFrame:
    """Return each source set's entities with its offset (``_source``) and their ``_rank`` by id."""
    type_offsets = [
        (name, offset) for names, offset in offsets.items() for name in names
    ]
    offsets_df = create_local_table(
        entities_df.sparkSession, type_offsets, "type string, _source bigint"
    )
    sources_df = entities_df.filter(
        col("type").isin([name for name, _ in type_offsets])
    )
    sources_df = sources_df.join(broadcast(offsets_df), "type")
    ranked_df = number_rows(sources_df, ["_source", "id"], "_rank")
    return ranked_df.withColumn("_rank", expr("_rank - _source"))
