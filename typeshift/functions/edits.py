"""The five JSON field edits, validated on construction so that bad edits fail before any job."""

from dataclasses import dataclass, field
from typing import ClassVar

from typeshift.functions.jsontext import JsonValue, Number
from typeshift.functions.values import (
    FIELD_KINDS,
    Kind,
    parse_kind,
    convert,
    is_blank,
    parse_constant,
)


class ConversionFailed(Exception):
    """An edit could not convert a stored value."""

    def __init__(self, name: str, value: JsonValue):
        super().__init__(name)
        self.name = name
        self.value = value


@dataclass
class Edit:
    """Base class for edits to the key ``name``, optionally nested under the key path ``within``.

    Names are literal: a dot is not a path separator. Setting a key moves it to the object's end.
    """

    verb: ClassVar[str]
    skip_reason: ClassVar[str] = "missing"

    name: str
    within: tuple[str, ...] = field(default=(), kw_only=True)

    def apply(self, fields: dict) -> bool:
        """Edit ``fields`` in place. Return False if the edit is skipped.

        Nested objects are copied before modification, so a shallow copy of ``fields`` is enough
        to roll back an edit.
        """
        for key in self.within:
            if not isinstance(fields.get(key), dict):
                return False
            fields[key] = dict(fields[key])
            fields = fields[key]
        if not self._applies_to(fields):
            return False
        self._change(fields)
        return True

    def _applies_to(self, fields: dict) -> bool:
        return self.name in fields

    def _change(self, fields: dict) -> None:
        raise NotImplementedError

    def _take(self, fields: dict, kind: Kind) -> JsonValue:
        value = fields.pop(self.name)
        try:
            return convert(value, kind)
        except ValueError:
            raise ConversionFailed(self.name, value) from None


@dataclass
class AddField(Edit):
    """Add a constant parsed from ``text``. Skipped if the key exists, even with a null value."""

    verb = "create"
    skip_reason = "exists"

    text: str
    kind: Kind

    def __post_init__(self) -> None:
        self.kind = parse_kind(self.kind, FIELD_KINDS)
        self.value = _parse_json_constant(self.text, self.kind)

    def _applies_to(self, fields: dict) -> bool:
        return self.name not in fields

    def _change(self, fields: dict) -> None:
        fields[self.name] = self.value


@dataclass
class DropField(Edit):
    """Remove the key, regardless of its value."""

    verb = "delete"

    def _change(self, fields: dict) -> None:
        del fields[self.name]


@dataclass
class RenameField(Edit):
    """Rename the key to ``new_name`` and convert its value to ``kind``.

    If ``new_name`` already exists, it is overwritten and keeps its position.
    """

    verb = "updateName"

    new_name: str
    kind: Kind

    def __post_init__(self) -> None:
        self.kind = parse_kind(self.kind, FIELD_KINDS)

    def _change(self, fields: dict) -> None:
        fields[self.new_name] = self._take(fields, self.kind)


@dataclass
class SetValue(Edit):
    """Replace the value with a constant. For objects and lists, blank text means an empty one."""

    verb = "updateValue"

    text: str
    kind: Kind

    def __post_init__(self) -> None:
        self.kind = parse_kind(self.kind, FIELD_KINDS)
        if is_blank(self.text):
            self.text = {Kind.OBJECT: "{}", Kind.LIST: "[]"}.get(self.kind, self.text)
        self.value = _parse_json_constant(self.text, self.kind)

    def _change(self, fields: dict) -> None:
        del fields[self.name]
        fields[self.name] = self.value


@dataclass
class StringToList(Edit):
    """Convert a string to a single-element list, or to an empty list if it is blank."""

    verb = "updateKind"

    def _change(self, fields: dict) -> None:
        text = self._take(fields, Kind.STRING)
        fields[self.name] = [] if is_blank(text) else [text]


def _parse_json_constant(text: str, kind: Kind) -> JsonValue:
    value = parse_constant(text, kind)
    return Number(str(value)) if kind is Kind.INTEGER else value
