"""The eight migration actions and the mapping that orders them."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple

from typeshift.errors import MappingError
from typeshift.functions.edits import Edit
from typeshift.functions.tasktree import SCRIPT_KEY
from typeshift.functions.values import PROPERTY_KINDS, Kind, parse_kind, parse_constant
from typeshift.schema import (
    DOCUMENT_TABLES,
    ENTITIES,
    ENTITY_TABLES,
    PROPERTIES,
    TASK_TABLES,
)

SYSTEM_TABLES = {"entity": ENTITY_TABLES, "document": DOCUMENT_TABLES}


@dataclass
class Action:
    """A change to records whose type is exactly ``type``. ``message`` is included in reports.

    Under a collation, columns also match the equivalent values in ``alike_types`` and, for actions
    that reference an existing property, ``alike_names``.
    """

    system: ClassVar[str] = "entity"
    verb: ClassVar[str]
    target: ClassVar[str]
    tables: ClassVar[tuple[str, ...]]

    type: str
    message: str | None = field(default=None, kw_only=True)
    alike_types: tuple[str, ...] = field(default=(), kw_only=True, repr=False)
    alike_names: tuple[str, ...] = field(default=(), kw_only=True, repr=False)

    @property
    def types(self) -> tuple[str, ...]:
        return self.type, *self.alike_types


@dataclass
class RenameType(Action):
    """Rename an entity type to ``new_type``, merging the two types if it already exists."""

    verb, target, tables = "update", "ci", (ENTITIES,)

    new_type: str


@dataclass
class CopyEntities(Action):
    """Clone the entities, without properties, as ``new_type`` with a suffixed name and path."""

    verb, target, tables = "copy", "ci", (ENTITIES,)

    new_type: str
    suffix: str


@dataclass
class DeleteEntities(Action):
    """Delete the entities and their properties. Does not cascade to child entities."""

    verb, target, tables = "delete", "ci", ENTITY_TABLES


@dataclass
class AddProperty(Action):
    """Add a constant property, parsed from text, to each entity even if the name already exists."""

    verb, target, tables = "create", "ci_property", (PROPERTIES,)

    name: str
    text: str
    kind: Kind

    def __post_init__(self) -> None:
        self.kind = parse_kind(self.kind, PROPERTY_KINDS)
        self.value = parse_constant(self.text, self.kind)

    @property
    def cells(self) -> tuple:
        """The four value columns of the new rows."""
        return tuple(
            self.value if kind is self.kind else None for kind in PROPERTY_KINDS
        )


@dataclass
class PropertyChange(Action):
    """A change to existing properties named ``name``."""

    name: str

    @property
    def names(self) -> tuple[str, ...]:
        return self.name, *self.alike_names


@dataclass
class RenameProperty(PropertyChange):
    """Rename a property of the entities, keeping its values."""

    verb, target, tables = "update", "ci_property", (PROPERTIES,)

    new_name: str


@dataclass
class DeleteProperty(PropertyChange):
    """Delete all rows of a property from the entities."""

    verb, target, tables = "delete", "ci_property", (PROPERTIES,)


@dataclass
class RetypeDocuments(Action):
    """Set configurations to ``new_type`` in both the type column and the payload."""

    system = "document"
    verb, target, tables = "update", "ci", ("configurations",)

    new_type: str


@dataclass
class MigrateTasks(Action):
    """Retype and edit the tasks' objects under ``parent_key``, then rename the type in the index.

    Only releases indexed under ``type`` are parsed. Subtasks are left unchanged unless
    ``subtasks`` is set. Set ``new_type`` equal to ``type`` to edit fields only.
    """

    system = "document"
    verb, target, tables = "update", "task", TASK_TABLES

    new_type: str
    edits: Sequence[Edit] = ()
    parent_key: str = SCRIPT_KEY
    subtasks: bool = False

    def __post_init__(self) -> None:
        self.edits = tuple(self.edits)


class Step(NamedTuple):
    """An action and its 1-based position in the run."""

    number: int
    action: Action


@dataclass(frozen=True)
class Mapping:
    """The steps of one migration, all targeting the same system (``entity`` or ``document``)."""

    system: str
    steps: tuple[Step, ...]
    collation: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        for number, action in self.steps:
            if action.system != self.system:
                raise MappingError(
                    f"step {number} is no action of the {self.system} system"
                )

    @classmethod
    def of(cls, first_action: Action, *other_actions: Action) -> "Mapping":
        """Build a mapping that runs the given actions in order."""
        return cls(first_action.system, numbered([first_action, *other_actions]))

    @property
    def actions(self) -> list[Action]:
        return [step.action for step in self.steps]

    @property
    def fingerprint(self) -> str:
        """A SHA-256 digest of the mapping, independent of the source file's formatting."""
        return hashlib.sha256((ascii(self) + self.collation).encode()).hexdigest()

    def then(self, other: "Mapping") -> "Mapping":
        """Return a mapping that applies this one followed by ``other`` in a single pass."""
        if self.collation or other.collation:
            raise MappingError(
                "join the mappings first, and then put them under a collation"
            )
        return Mapping(self.system, numbered(self.actions + other.actions))

    def between(self, first: int, last: int) -> "Mapping":
        """Return a mapping of steps ``first`` to ``last`` inclusive, preserving step numbers."""
        return replace(
            self, steps=tuple(s for s in self.steps if first <= s.number <= last)
        )

    def steps_of(self, *action_classes: type[Action]) -> tuple[Step, ...]:
        """Return the steps whose action is an instance of any of ``action_classes``."""
        return tuple(
            step for step in self.steps if isinstance(step.action, action_classes)
        )

    def types(self, action_class: type[Action] = Action) -> list[str]:
        """Return the types matched by ``action_class`` actions, including collation equivalents."""
        return sorted(
            {name for _, action in self.steps_of(action_class) for name in action.types}
        )

    def require_system(self, system: str) -> None:
        """Raise ``MappingError`` if the mapping targets a different system."""
        if self.system != system:
            raise MappingError(
                f"expected a mapping for the {system} system, not {self.system}"
            )

    def require_only(self, *action_classes: type[Action]) -> None:
        """Raise ``MappingError`` if the mapping has an action the calling job does not support."""
        for number, action in self.steps:
            if not isinstance(action, action_classes):
                raise MappingError(
                    f"step {number}: this job cannot {action.verb} {action.target}"
                )


def numbered(actions: Iterable[Action]) -> tuple[Step, ...]:
    """Convert actions into steps numbered from 1."""
    return tuple(Step(number, action) for number, action in enumerate(actions, 1))
