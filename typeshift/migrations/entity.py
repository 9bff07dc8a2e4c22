"""Apply an entity mapping of any length in a fixed number of passes.

Each existing row is renamed or dropped with a single lookup. A census (row count and max id per
cohort) of both tables provides the report and the id range of every insert. Source entities for
all copy and add-property steps are ranked once. Query plan depth does not grow with the number of
actions.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from typeshift.migrations.inserts import new_rows
from typeshift.migrations.tally import WriteMetrics
from typeshift.operators.changes import diff_tables
from typeshift.operators.entities import final_type
from typeshift.operators.joins import (
    can_broadcast,
    materialize_lookup,
    split_by_bloom_filter,
)
from typeshift.operators.properties import (
    PropertyOwners,
    resolve_property_routes,
    find_property_owners,
    apply_marked_changes,
    mark_property_changes,
    with_owner_routes,
)
from typeshift.plans.actions import AddProperty, CopyEntities, Mapping
from typeshift.plans.cohorts import Cohort, rows_matched, with_inserted_cohorts
from typeshift.plans.routes import (
    Route,
    resolve_property_route,
    resolve_type_route,
    build_type_routes,
)
from typeshift.runtime import create_local_table, quoted, run_concurrently, union_all
from typeshift.schema import ENTITIES, PROPERTIES, Repository
from typeshift.sources.snapshots import Snapshot

# Rows are counted during the write only if the mapping references at most this many types.
MAX_COUNTERS = 100

# The only column that actions update in the existing rows of each table.
CHANGED_COLUMN_BY_TABLE = {ENTITIES: "type", PROPERTIES: "name"}
_REPORT_SCHEMA = "step int, table_name string, verb string, target string, rows_affected bigint, message string"


class EntityMigration:
    """The result of applying an entity mapping to ``entities`` and, if present, their properties.

    All results are computed lazily.
    """

    def __init__(self, repo: Repository, mapping: Mapping):
        mapping.require_system("entity")
        self.mapping = mapping
        self.spark = repo[ENTITIES].sparkSession
        self._input = {
            name: repo[name] for name in CHANGED_COLUMN_BY_TABLE if name in repo
        }
        self._routes = build_type_routes(mapping.steps)

    @cached_property
    def tables(self) -> Repository:
        """The migrated tables, with all steps applied."""
        return {
            name: self._with_new_rows(name, self._traced[name]) for name in self._input
        }

    @cached_property
    def report(self) -> DataFrame:
        """Counts of rows inserted, deleted or matched for update, per step and table."""
        return self._report_of(self._cohorts)

    @property
    def audit_tables(self) -> Repository:
        """The audit tables published alongside the migrated tables."""
        return {"migration_report": self.report}

    def stage(self, snapshot: Snapshot, incremental: bool = False) -> Snapshot:
        """Write the migrated tables and the report as the next version of ``snapshot``.

        If ``incremental`` is true, the snapshot already holds the input and the report of earlier
        steps. Tables with no updates or deletes only have their new rows appended.
        """
        if not incremental:
            return self._stage_counting(snapshot) or snapshot.stage(
                self.tables | self.audit_tables
            )
        needs_rewrite = {
            ENTITIES: any(
                r.deleted or r.end != source_type
                for source_type, r in self._routes.items()
            ),
            PROPERTIES: bool(self._owners.routes),
        }
        to_replace = {
            name: self.tables[name] for name in self._input if needs_rewrite[name]
        }
        to_append = {
            name: self._with_new_rows(name, self._traced[name].limit(0))
            for name in self._new_rows
            if not needs_rewrite[name]
        }
        return snapshot.stage(to_replace, to_append | self.audit_tables)

    def changeset(self, table: str) -> DataFrame:
        """Return a table's changes by key, comparing only the rows affected by a step."""
        changed_df = self._traced[table].filter(
            f"_deleted OR _final <> {CHANGED_COLUMN_BY_TABLE[table]}"
        )
        return diff_tables(
            changed_df.drop("_final", "_deleted"),
            self._with_new_rows(table, changed_df),
        )

    def journal(self, table: str) -> DataFrame:
        """Return each changed ``id`` with its full ``old`` and ``new`` rows, null where absent.

        ``same_row`` is true for a rename, but false when an inserted row reuses a deleted row's id.
        """
        column = CHANGED_COLUMN_BY_TABLE[table]
        row = struct(*map(quoted, self._input[table].columns))
        changed_df = self._traced[table].filter(f"_deleted OR _final <> {column}")
        renamed_df = changed_df.filter("NOT _deleted").select(
            "id", row.alias("old"), row.withField(column, col("_final")).alias("new")
        )
        deleted_df = changed_df.filter("_deleted").select("id", row.alias("old"))
        inserted_df = self._with_new_rows(table, changed_df.limit(0)).select(
            "id", row.alias("new")
        )
        replaced_df = deleted_df.join(inserted_df, "id", "full").withColumn(
            "same_row", lit(False)
        )
        return renamed_df.withColumn("same_row", lit(True)).unionByName(replaced_df)

    def properties_with_origin(self) -> DataFrame:
        """Return each migrated property with its ``_stored_name`` or the inserting ``_step``."""
        existing_df = self._traced[PROPERTIES].selectExpr(
            "*", "name AS _stored_name", "0 AS _step"
        )
        return self._assembled(PROPERTIES, existing_df)

    def _stage_counting(self, snapshot: Snapshot) -> Snapshot | None:
        """Stage the tables, counting cohorts during the write.

        Return None if a census is required or cheaper. Inserts require one to assign ids, and each
        counter adds per-row overhead that a census avoids.
        """
        if (
            self.mapping.steps_of(CopyEntities, AddProperty)
            or len(self._routes) > MAX_COUNTERS
        ):
            return None
        predicates = {
            ENTITIES: [
                (col("type") == name, route) for name, route in self._routes.items()
            ]
        }
        if PROPERTIES in self._input:
            predicates[PROPERTIES] = self._owners.cohort_tests()
        metrics = {
            table: WriteMetrics(
                {i: count_if(predicate) for i, (predicate, _) in enumerate(pairs)}
            )
            for table, pairs in predicates.items()
        }
        inputs = {ENTITIES: self._input[ENTITIES]}
        marked = {
            ENTITIES: self._trace_entities(metrics[ENTITIES].watch(inputs[ENTITIES]))
        }
        if PROPERTIES in self._input:
            inputs[PROPERTIES] = with_owner_routes(
                self._input[PROPERTIES], self._owners
            )
            observed_df = metrics[PROPERTIES].watch(inputs[PROPERTIES])
            marked[PROPERTIES] = resolve_property_routes(observed_df, self._owners)
        staged = snapshot.stage(
            {t: self._with_new_rows(t, df) for t, df in marked.items()}
        )
        cohorts = [
            Cohort(table, predicates[table][i][1], n_rows, max_id=-1)
            for table, collector in metrics.items()
            for i, n_rows in collector.figures(inputs[table]).items()
        ]
        return staged.stage({"migration_report": self._report_of(cohorts)})

    def _report_of(self, cohorts: list[Cohort]) -> DataFrame:
        match_counts, rows = rows_matched(cohorts), []
        for number, action in self.mapping.steps:
            for table in action.tables:
                n_rows = match_counts[
                    number, ENTITIES if isinstance(action, AddProperty) else table
                ]
                if table in self._input:
                    rows.append(
                        (
                            number,
                            table,
                            action.verb,
                            action.target,
                            n_rows,
                            action.message,
                        )
                    )
        return create_local_table(self.spark, rows, _REPORT_SCHEMA).coalesce(1)

    def _trace_entities(self, entities_df: DataFrame) -> DataFrame:
        deleted_types = [name for name, route in self._routes.items() if route.deleted]
        is_deleted = col("type").isin(deleted_types).eqNullSafe(True)
        return entities_df.withColumns(
            {"_final": final_type(self._routes), "_deleted": is_deleted}
        )

    @cached_property
    def _traced(self) -> Repository:
        """The existing rows, marked with their ``_final`` type or name and a ``_deleted`` flag."""
        marked = {ENTITIES: self._trace_entities(self._input[ENTITIES])}
        if PROPERTIES in self._input:
            marked[PROPERTIES] = mark_property_changes(
                self._input[PROPERTIES], self._owners
            )
        return marked

    @cached_property
    def _owners(self) -> PropertyOwners:
        """The entities whose existing properties change.

        These can include clones: an orphaned property row belongs to the first clone assigned the
        id it references, and subsequent steps treat it as a property of that clone.
        """
        entities_df = self._input[ENTITIES]
        steps = self.mapping.steps
        ids_df, routes = find_property_owners(entities_df, steps)
        clone_routes = {
            number: resolve_type_route(steps[i + 1 :], action.new_type)
            for i, (number, action) in enumerate(steps)
            if isinstance(action, CopyEntities)
        }
        if not any(route.changes_properties for route in clone_routes.values()):
            return PropertyOwners(ids_df, routes)
        inserted = [
            cohort
            for cohort in with_inserted_cohorts(steps, self._entity_census)
            if cohort.added_by
        ]
        range_dfs = [ids_df.limit(0)]
        for route_index, number in enumerate(clone_routes, len(routes)):
            if clones := [
                cohort for cohort in inserted if cohort.added_by.number == number
            ]:
                clone_ids_df = self.spark.range(
                    clones[0].first_id, clones[-1].max_id + 1
                )
                range_dfs.append(
                    clone_ids_df.selectExpr(
                        "id AS entity_id", f"{route_index} AS _route"
                    )
                )
        first_clones_df = (
            union_all(range_dfs).groupBy("entity_id").agg(expr("min(_route) AS _route"))
        )
        new_ids_df = first_clones_df.join(
            entities_df.selectExpr("id AS entity_id"), "entity_id", "left_anti"
        )
        return PropertyOwners(
            materialize_lookup(ids_df.union(new_ids_df), "owners"),
            [*routes, *clone_routes.values()],
        )

    @cached_property
    def _cohorts(self) -> list[Cohort]:
        """The existing and inserted cohorts of both tables.

        The census groups together all types and names that the mapping does not reference, so the
        number of rows collected to the driver is bounded by mapping size regardless of table size.
        """
        if PROPERTIES not in self._input:
            return with_inserted_cohorts(self.mapping.steps, self._entity_census)
        owners = self._owners
        entity_cohorts, property_cohorts = run_concurrently(
            self.spark,
            lambda: self._entity_census,
            lambda: self._property_census(owners),
        )
        return with_inserted_cohorts(
            self.mapping.steps, entity_cohorts + property_cohorts
        )

    @cached_property
    def _entity_census(self) -> list[Cohort]:
        referenced_type = when(col("type").isin(list(self._routes)), col("type"))
        stats_df = (
            self._input[ENTITIES].groupBy(referenced_type).agg(count("*"), F.max("id"))
        )
        return [
            Cohort(
                ENTITIES,
                resolve_type_route(self.mapping.steps, name),
                *stats,
                frozenset([name]),
            )
            for name, *stats in stats_df.collect()
        ]

    def _property_census(self, owners: PropertyOwners) -> list[Cohort]:
        referenced_name = when(col("name").isin(owners.property_names), col("name"))
        df = self._input[PROPERTIES].select(
            "id", "entity_id", referenced_name.alias("name")
        )
        df = df.withColumn("n", lit(1))
        aggregates = expr("sum(n) AS n"), expr("max(id) AS id")
        if not owners.routes:
            df = df.withColumn("_route", expr("int(NULL)"))
        elif can_broadcast(owners.ids):
            df = df.join(broadcast(owners.ids), "entity_id", "left")
        else:
            # Pre-aggregate to shuffle only a few counts per owner, regardless of its row count.
            candidates_df, unmatched_df = split_by_bloom_filter(
                df, owners.ids, "entity_id"
            )
            counts_df = candidates_df.groupBy("entity_id", "name").agg(*aggregates)
            df = union_all(
                [counts_df.join(owners.ids, "entity_id", "left"), unmatched_df]
            )
        stats_df = df.groupBy("_route", "name").agg(*aggregates)
        routes = {None: Route((), None)} | dict(enumerate(owners.routes))
        return [
            Cohort(
                PROPERTIES, resolve_property_route(routes[route_index], name), *stats
            )
            for route_index, name, *stats in stats_df.collect()
        ]

    @cached_property
    def _new_rows(self) -> Repository:
        """Inserted rows that no later step deletes, by table. Tables with none are omitted."""
        if not self.mapping.steps_of(CopyEntities, AddProperty):
            return {}
        retained = [c for c in self._cohorts if c.added_by and not c.route.deleted]
        return new_rows(
            self._input[ENTITIES], [c for c in retained if c.table in self._input]
        )

    def _assembled(self, table: str, marked_df: DataFrame) -> DataFrame:
        updated_df = apply_marked_changes(marked_df, CHANGED_COLUMN_BY_TABLE[table])
        return (
            union_all([updated_df, self._new_rows[table]])
            if table in self._new_rows
            else updated_df
        )

    def _with_new_rows(self, table: str, marked_df: DataFrame) -> DataFrame:
        return self._assembled(table, marked_df).drop("_step")
