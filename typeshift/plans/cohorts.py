"""Row counts and id ranges for the steps of an entity migration.

New ids continue from the table's maximum id at that step. Querying it each time would cost one
scan per insert. Instead, a single aggregation provides each cohort's row count and maximum id, and
the id range of every insert is computed from those.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from typeshift.plans.actions import AddProperty, CopyEntities, Step
from typeshift.plans.routes import Route, resolve_property_route, resolve_type_route
from typeshift.schema import ENTITIES, PROPERTIES


@dataclass(frozen=True)
class Cohort:
    """A group of rows in one table that every step treats identically.

    An inserted cohort has one row per existing entity of ``source_types``, ordered by entity id,
    and its own contiguous id range. For properties added to cloned entities, ``owner_first_id``
    is the id of the first clone.
    """

    table: str
    route: Route
    n_rows: int
    max_id: int
    source_types: frozenset[str | None] = frozenset()
    added_by: Step | None = None
    suffix: str = ""
    owner_first_id: int | None = None

    @property
    def first_id(self) -> int | None:
        """The first id of an inserted cohort, or None for existing rows, whose ids have gaps."""
        return self.max_id - self.n_rows + 1 if self.added_by else None


def with_inserted_cohorts(
    steps: Sequence[Step], existing_cohorts: Sequence[Cohort]
) -> list[Cohort]:
    """Return the existing cohorts, followed by those inserted by copy and add-property steps."""
    cohorts = list(existing_cohorts)
    for position, step in enumerate(steps):
        if not isinstance(step.action, (CopyEntities, AddProperty)):
            continue
        (table,) = step.action.tables
        active_cohorts = [
            c for c in cohorts if c.table == table and c.route.alive_at(step.number)
        ]
        max_id = max((cohort.max_id for cohort in active_cohorts), default=-1)
        for source in _find_source_cohorts(cohorts, step):
            max_id += source.n_rows
            cohorts.append(
                _build_inserted_cohort(source, step, steps[position + 1 :], max_id)
            )
    return cohorts


def rows_matched(cohorts: Sequence[Cohort]) -> Counter[tuple[int, str]]:
    """Count matched rows by step number and table."""
    counts = Counter()
    for cohort in cohorts:
        for step_number in cohort.route.numbers:
            counts[step_number, cohort.table] += cohort.n_rows
    return counts


def _find_source_cohorts(cohorts: Sequence[Cohort], step: Step) -> list[Cohort]:
    """Return the entity cohorts matched by ``step``, in id order.

    Existing entities come first, merged into one cohort because their ids interleave. Clones follow
    in creation order, with each cohort's ids greater than all preceding ones.
    """
    matched = [
        c for c in cohorts if c.table == ENTITIES and step.number in c.route.numbers
    ]
    existing = [cohort for cohort in matched if not cohort.added_by]
    clones = [cohort for cohort in matched if cohort.added_by]
    if not existing:
        return clones
    source_types = frozenset().union(*(cohort.source_types for cohort in existing))
    n_rows = sum(cohort.n_rows for cohort in existing)
    return [replace(existing[0], source_types=source_types, n_rows=n_rows), *clones]


def _build_inserted_cohort(
    source: Cohort, step: Step, remaining_steps: Sequence[Step], max_id: int
) -> Cohort:
    action = step.action
    inserted = replace(source, added_by=step, max_id=max_id)
    if isinstance(action, CopyEntities):
        route = resolve_type_route(remaining_steps, action.new_type)
        return replace(inserted, route=route, suffix=source.suffix + action.suffix)
    route = resolve_property_route(
        resolve_type_route(remaining_steps, action.type), action.name
    )
    return replace(
        inserted, table=PROPERTIES, route=route, owner_first_id=source.first_id
    )
