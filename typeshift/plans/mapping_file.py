"""Validate a JSON mapping file and parse it into actions.

The whole mapping is validated up front, so an error in its last action cannot leave a
repository partially migrated.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from typeshift.errors import MappingError
from typeshift.functions.edits import (
    AddField,
    DropField,
    Edit,
    RenameField,
    SetValue,
    StringToList,
)
from typeshift.functions.jsontext import JsonValue, Number, parse
from typeshift.functions.values import (
    PROPERTY_KINDS,
    Kind,
    parse_kind,
    convert,
    parse_constant,
)
from typeshift.plans.actions import (
    SYSTEM_TABLES,
    Action,
    AddProperty,
    CopyEntities,
    DeleteEntities,
    DeleteProperty,
    Mapping,
    MigrateTasks,
    RenameProperty,
    RenameType,
    RetypeDocuments,
    numbered,
)

log = logging.getLogger(__name__)

# Mapping file schema: the allowed keys of each object, then the required parameters of each
# action and edit, mapped to the attributes they populate.
MAPPING_KEYS = ("systemType", "name", "description", "actions")
ACTION_KEYS = (
    "order",
    "action",
    "type",
    "description",
    "message",
    "properties",
    "contentActions",
)
EDIT_KEYS = ("order", "action", "description", "properties")
ACTION_PARAMETERS = {
    RenameType: {"oldValue": "type", "newValue": "new_type"},
    CopyEntities: {
        "oldValue": "type",
        "newValue": "new_type",
        "newNameSuffix": "suffix",
    },
    DeleteEntities: {"ciName": "type"},
    AddProperty: {"ciName": "type", "propertyName": "name"},
    RenameProperty: {"ciName": "type", "oldValue": "name", "newValue": "new_name"},
    DeleteProperty: {"ciName": "type", "propertyName": "name"},
    RetypeDocuments: {"oldValue": "type", "newValue": "new_type"},
    MigrateTasks: {
        "oldValue": "type",
        "newValue": "new_type",
        "taskParentType": "parent_key",
    },
}
EDIT_PARAMETERS = {
    AddField: {"name": "name", "value": "text", "valueDataType": "kind"},
    DropField: {"name": "name"},
    RenameField: {"name": "name", "newName": "new_name", "valueDataType": "kind"},
    SetValue: {"name": "name", "newValue": "text", "valueDataType": "kind"},
    StringToList: {
        "name": "name",
        "oldKindType": "old_kind",
        "newKindType": "new_kind",
    },
}

_ACTIONS = {(cls.system, cls.verb, cls.target): cls for cls in ACTION_PARAMETERS}
_EDITS = {cls.verb.lower(): cls for cls in EDIT_PARAMETERS}


def parse_mapping(text: str, aliases: dict[str, str] | None = None) -> Mapping:
    """Parse and validate a mapping file's text. Unknown keys are logged as warnings and ignored.

    Actions run by ascending ``order``, which defaults to the list position; ties keep the list
    order. ``aliases`` maps another tool's system types and action keys to ours, so files written
    for that tool can be used unchanged.
    """
    aliases = aliases or {}
    try:
        body = parse(text)
    except ValueError as error:
        raise MappingError(f"the mapping is not valid JSON: {error}") from None
    body = _object(body, "the mapping", MAPPING_KEYS)
    system = _get_required_text(body, "systemType").lower()
    system = aliases.get(system, system)
    if system not in SYSTEM_TABLES:
        raise MappingError(f"unknown systemType {system!r}")
    parsed_actions = []
    for position, entry in enumerate(_array(body.get("actions"), "actions"), 1):
        with _error_context(f"action {position}"):
            entry = _object(entry, "an action", (*ACTION_KEYS, *aliases))
            entry = {aliases.get(key, key): value for key, value in entry.items()}
            order = (
                _get_required_text(entry, "order")
                if "order" in entry
                else str(position)
            )
            parsed_actions.append(
                (
                    parse_constant(order, Kind.INTEGER),
                    position,
                    _parse_action(entry, system),
                )
            )
    return Mapping(system, numbered(action for _, _, action in sorted(parsed_actions)))


def _parse_action(entry: dict, system: str) -> Action:
    verb = _get_required_text(entry, "action").lower()
    target = _get_required_text(entry, "type").lower()
    cls = _ACTIONS.get((system, verb, target))
    if cls is None:
        raise MappingError(f"the {system} system has no action '{verb} {target}'")
    value_kinds = PROPERTY_KINDS if cls is AddProperty else ()
    params = _object(
        entry.get("properties"), "properties", (*ACTION_PARAMETERS[cls], *value_kinds)
    )
    kwargs = {
        attribute: _get_required_text(params, key)
        for key, attribute in ACTION_PARAMETERS[cls].items()
    }
    if value_kinds:
        kind = next((kind for kind in value_kinds if kind.value in params), None)
        if kind is None:
            raise MappingError(f"one of {', '.join(value_kinds)} is required")
        kwargs.update(text=_get_required_text(params, kind.value), kind=kind)
    if "message" in entry:
        kwargs["message"] = _get_required_text(entry, "message")
    edits = _parse_edits(entry.get("contentActions", []))
    if cls is MigrateTasks:
        kwargs["edits"] = edits
    elif edits:
        log.warning(
            "ignoring the field edits of '%s %s': only tasks take edits", verb, target
        )
    return cls(**kwargs)


def _parse_edits(entries: JsonValue) -> list[Edit]:
    """Parse field edits. They apply in list order, regardless of their ``order`` key."""
    edits = []
    for position, entry in enumerate(_array(entries, "contentActions"), 1):
        with _error_context(f"edit {position}"):
            edits.append(_parse_edit(_object(entry, "an edit", EDIT_KEYS)))
    return edits


def _parse_edit(entry: dict) -> Edit:
    verb = _get_required_text(entry, "action")
    cls = _EDITS.get(verb.lower())
    if cls is None:
        raise MappingError(f"there is no edit {verb!r}")
    params = _object(entry.get("properties"), "properties", EDIT_PARAMETERS[cls])
    kwargs = {
        attribute: _get_required_text(params, key)
        for key, attribute in EDIT_PARAMETERS[cls].items()
    }
    if cls is StringToList:
        parse_kind(kwargs.pop("old_kind"), (Kind.STRING,))
        parse_kind(kwargs.pop("new_kind"), (Kind.LIST,))
    return cls(**kwargs)


def _object(value: JsonValue, label: str, allowed_keys: Collection[str]) -> dict:
    """Validate a JSON object and filter it to ``allowed_keys``. Null values count as missing."""
    if not isinstance(value, dict):
        raise MappingError(f"{label} must be a JSON object")
    for key in value:
        if key not in allowed_keys:
            log.warning("ignoring unknown key %r in %s", key, label)
    return {
        key: item
        for key, item in value.items()
        if key in allowed_keys and item is not None
    }


def _array(value: JsonValue, label: str) -> list:
    if not isinstance(value, list):
        raise MappingError(f"{label} must be an array")
    return value


def _get_required_text(obj: dict, key: str) -> str:
    """Return a required parameter as a string. Numbers and booleans are converted to text."""
    if key not in obj:
        raise MappingError(f"{key} is required")
    if not isinstance(obj[key], (str, Number, bool)):
        raise MappingError(f"{key} must be text")
    return convert(obj[key], Kind.STRING)


@contextmanager
def _error_context(place: str) -> Iterator[None]:
    try:
        yield
    except MappingError as error:
        raise MappingError(f"{place}: {error}") from None
