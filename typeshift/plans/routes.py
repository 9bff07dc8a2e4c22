"""Resolve the effect of a list of steps on a single type or property name.

Actions match on names only, so all rows with the same initial type, or the same type and property
name, match the same steps and have the same outcome. This lets a job apply any number of steps
with one lookup per row, in a single pass over each table.
"""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from typeshift.plans.actions import (
    DeleteEntities,
    DeleteProperty,
    MigrateTasks,
    RenameProperty,
    RenameType,
    RetypeDocuments,
    Step,
)

PROPERTY_CHANGES = (RenameProperty, DeleteProperty)


class Route(NamedTuple):
    """The steps that match a row, its final type or name, and whether the last step deletes it."""

    steps: tuple[Step, ...]
    end: str | None
    deleted: bool = False

    @property
    def numbers(self) -> list[int]:
        return [step.number for step in self.steps]

    @property
    def changes_properties(self) -> bool:
        """Whether this route renames or deletes any of an entity's stored properties."""
        return self.deleted or any(
            isinstance(step.action, PROPERTY_CHANGES) for step in self.steps
        )

    def alive_at(self, step_number: int) -> bool:
        """Return whether the row still exists at the start of the given step."""
        return not self.deleted or self.steps[-1].number >= step_number


def resolve_type_route(steps: Sequence[Step], type_name: str | None) -> Route:
    """Return the route through ``steps`` for a record of the given type."""
    return _trace_route(steps, _index_steps_by_type(steps), type_name)


def resolve_property_route(entity_route: Route, name: str | None) -> Route:
    """Return the route of a property row through the steps that match its entity."""
    matched_steps = []
    for step in entity_route.steps:
        action = step.action
        matches_name = isinstance(action, PROPERTY_CHANGES) and name in action.names
        if matches_name or isinstance(action, DeleteEntities):
            matched_steps.append(step)
            if not isinstance(action, RenameProperty):
                return Route(tuple(matched_steps), name, deleted=True)
            name = action.new_name
    return Route(tuple(matched_steps), name)


def build_type_routes(steps: Sequence[Step]) -> dict[str, Route]:
    """Build a route for each type matched by a step. All other types are unaffected."""
    indices_by_type = _index_steps_by_type(steps)
    return {
        type_name: _trace_route(steps, indices_by_type, type_name)
        for type_name in indices_by_type
    }


def build_property_routes(entity_route: Route) -> dict[str, Route]:
    """Build a route for each property that the entity's steps rename or delete by name."""
    changes = [
        action
        for _, action in entity_route.steps
        if isinstance(action, PROPERTY_CHANGES)
    ]
    return {
        name: resolve_property_route(entity_route, name)
        for action in changes
        for name in action.names
    }


def _index_steps_by_type(steps: Sequence[Step]) -> dict[str, list[int]]:
    """Map each type to the indices of the steps that match it."""
    indices_by_type = {}
    for index, step in enumerate(steps):
        for type_name in step.action.types:
            indices_by_type.setdefault(type_name, []).append(index)
    return indices_by_type


def _trace_route(
    steps: Sequence[Step], indices_by_type: dict[str, list[int]], type_name: str | None
) -> Route:
    matched_steps, index = [], -1
    while (indices := indices_by_type.get(type_name)) and indices[-1] > index:
        index = indices[bisect_right(indices, index)]
        matched_steps.append(step := steps[index])
        if isinstance(step.action, DeleteEntities):
            return Route(tuple(matched_steps), type_name, deleted=True)
        if isinstance(step.action, (RenameType, RetypeDocuments, MigrateTasks)):
            type_name = step.action.new_type
    return Route(tuple(matched_steps), type_name)
